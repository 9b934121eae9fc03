"""Decode, filter, de-duplicate and validate topic readings.

The daily batch turns topic messages into the *clean* table: decode each
payload against the reading schema, keep readings that have both a speed and
a timestamp, and keep one reading per ``(vehicle_id, timestamp)``. Range
violations are copied aside but stay in the clean table.

De-duplication keeps the copy with the lowest ``(partition, offset)``. It is
a ``row_number() == 1`` filter, which Spark plans as a group limit on both
sides of one shuffle: each map task already keeps a single row per key, so a
key repeated millions of times never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.payload import parse_readings, reading_schema

READING_KEY = ("vehicle_id", "timestamp")
MESSAGE_ID = ("partition", "offset")



def range_rules() -> dict[str, Column]:
    """Range rules on a clean reading, by name.

    Bounds themselves are valid and speed has no upper bound. A NULL value
    never breaks a rule.
    """
    return {
        "speed_negative": F.col("speed_kmph") < 0,
        "fuel_negative": F.col("fuel_level_percentage") < 0,
        "fuel_over_100": F.col("fuel_level_percentage") > 100,
        "passengers_negative": F.col("passenger_count") < 0,
    }


def decode_readings(
    messages: DataFrame, keep: Sequence[str] = MESSAGE_ID, fields: Sequence[str] | None = None
) -> DataFrame:
    """One typed reading per message, carrying the ``keep`` envelope columns first.

    A payload that is NULL, not UTF-8 JSON or not a JSON object gives a row
    whose reading fields are all NULL. ``fields`` limits decoding to those
    top-level fields.
    """
    return parse_readings(messages, "value", keep, fields)


def require_fields(df: DataFrame, cols: Sequence[str] = ("speed_kmph", "timestamp")) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (NaN is kept)."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def dedupe_readings(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order_by: Sequence[str | Column] = MESSAGE_ID,
) -> DataFrame:
    """Keep the first row per key by ``order_by``; NULL keys equal each other."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stamp_processing_date(df: DataFrame, as_of=None) -> DataFrame:
    """Add the run date as ``processing_date`` (``as_of`` pins it for repeatable runs)."""
    date = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return df.withColumn("processing_date", date)


def violation_flag(rules: dict[str, Column] | None = None) -> Column:
    """True when a row breaks any rule; never NULL."""
    rules = range_rules() if rules is None else rules
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules.values()])


def clean_readings(messages: DataFrame, as_of=None, fields: Sequence[str] | None = None) -> DataFrame:
    """The clean table: the 17 reading fields in schema order, then ``processing_date``.

    ``fields`` keeps only those reading fields (the key, speed and timestamp
    are always decoded): a query that reads four fields of a wide reading
    then parses and shuffles only those. The rows kept do not change.
    """
    if fields is not None:
        fields = sorted(set(fields) | set(READING_KEY) | {"speed_kmph"})
    schema = reading_schema(fields)
    decoded = decode_readings(messages, fields=fields)
    kept = dedupe_usable(decoded)
    return stamp_processing_date(kept.select(*[f.name for f in schema.fields]), as_of)


def dedupe_usable(
    decoded: DataFrame,
    keys: Sequence[str] = READING_KEY,
    required: Sequence[str] = ("speed_kmph", "timestamp"),
    order_by: Sequence[str] = MESSAGE_ID,
) -> DataFrame:
    """``require_fields`` then ``dedupe_readings``, as one ranking.

    Usable rows (all ``required`` fields present) rank before unusable ones
    within a key, so the first row is the lowest usable ``order_by`` when one
    exists; keys without a usable row are then dropped. The result equals
    filtering first.
    """
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    w = Window.partitionBy(*keys).orderBy(F.col("_usable").desc(), *order_by)
    return (
        decoded.withColumn("_usable", usable)
        .withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") == 1) & F.col("_usable"))
        .drop("_rn", "_usable")
    )


def range_violations(clean: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Clean rows that break a range rule; they stay in the clean table too."""
    return clean.filter(violation_flag(rules))


def valid_only(clean: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Clean rows that break no rule; a NULL fuel or passenger count is kept."""
    return clean.filter(~violation_flag(rules))


def clean_and_validate(messages: DataFrame, as_of=None, drop_invalid: bool = False):
    """``(clean, violations)`` of a batch of messages.

    With ``drop_invalid`` the clean table leaves the violations out.
    """
    clean = clean_readings(messages, as_of)
    violations = range_violations(clean)
    if drop_invalid:
        clean = valid_only(clean)
    return clean, violations


def violation_counts(clean: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """``(rule, violations)``: clean rows meeting each rule, one row per rule, zeros included."""
    rules = range_rules() if rules is None else rules
    sums = [F.sum(F.when(r, 1).otherwise(0)).alias(name) for name, r in rules.items()]
    pairs = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in rules)
    return clean.agg(*sums).selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def without_owners(clean: DataFrame, secret: str) -> DataFrame:
    """Clean readings to share with partners: no owner, and a keyed digest in place of the vehicle id.

    ``vehicle_key`` is the SHA-256 of ``secret``, character 31 and the id, so
    one vehicle's readings can be linked but not traced without the secret.
    """
    key = F.sha2(F.concat(F.lit(f"{secret}\x1f"), F.col("vehicle_id")), 256)
    return clean.select(key.alias("vehicle_key"), *[c for c in clean.columns if c not in ("vehicle_id", "owner", "processing_date")])
