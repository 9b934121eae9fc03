"""The daily aggregates over the clean table, and the alert events they rest on.

All of them are single ``groupBy`` aggregations with map-side partial
aggregation, so a hot group (one vehicle type, one busy district) is
combined inside every map task before the shuffle. Means are rounded half
away from zero; ids are derived from the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.keys import with_key_id
from fleetlens.functions.time import readable_time, seconds_between, strict_time, utc_hour
from fleetlens.operators.common import null_safe_join
from fleetlens.operators.quality import normalized_spelling


def rounded_mean(col: Column | str, scale: int) -> Column:
    """Mean rounded half away from zero to ``scale`` places, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(c), scale)


def trip_duration(eta: Column | None = None, ts: Column | None = None, strict: bool = False) -> Column:
    """Seconds from the reading time to the ETA (time remaining); negatives kept.

    NULL when either time is unreadable. ``strict`` accepts only the exact
    ``yyyy-MM-dd HH:mm:ss`` spelling.
    """
    eta = F.col("estimated_time_of_arrival.eta") if eta is None else eta
    ts = F.col("timestamp") if ts is None else ts
    parse = strict_time if strict else readable_time
    return seconds_between(parse(ts), parse(eta))


def reading_hour(ts: Column | None = None) -> Column:
    """The reading's readable time truncated to its UTC hour; NULL when unreadable."""
    return utc_hour(readable_time(F.col("timestamp") if ts is None else ts))


def trip_durations(clean: DataFrame) -> DataFrame:
    return clean.select(
        "vehicle_id", "timestamp", "vehicle_type", trip_duration().alias("trip_duration")
    )


def vehicle_metrics(clean: DataFrame, strict_time: bool = False) -> DataFrame:
    """Per vehicle type: mean speed, mean remaining trip time and reading count."""
    out = clean.groupBy("vehicle_type").agg(
        rounded_mean("speed_kmph", 2).alias("avg_speed"),
        rounded_mean(trip_duration(strict=strict_time), 0).alias("avg_trip_duration"),
        F.count(F.lit(1)).alias("total_trips"),
    )
    return with_key_id(out, ["vehicle_type"])


def vehicle_metrics_normalized_type(clean: DataFrame) -> DataFrame:
    """:func:`vehicle_metrics` with vehicle types that differ in case or outer spaces taken together.

    Sums are built per spelling first, so only distinct spellings are folded.
    """
    speed, duration = F.col("speed_kmph").cast("double"), trip_duration()
    spelled = clean.groupBy("vehicle_type").agg(
        F.sum(speed).alias("_speed"),
        F.count(speed).alias("_speeds"),
        F.sum(duration).alias("_duration"),
        F.count(duration).alias("_durations"),
        F.count(F.lit(1)).alias("_trips"),
    )
    folded = spelled.withColumn("vehicle_type", normalized_spelling(F.col("vehicle_type")))
    out = folded.groupBy("vehicle_type").agg(
        F.round(F.try_divide(F.sum("_speed"), F.sum("_speeds")), 2).alias("avg_speed"),
        F.round(F.try_divide(F.sum("_duration").cast("double"), F.sum("_durations")), 0).alias("avg_trip_duration"),
        F.sum("_trips").alias("total_trips"),
    )
    return with_key_id(out, ["vehicle_type"])


def hourly_traffic(clean: DataFrame) -> DataFrame:
    """Per UTC hour, district and city: reading count and mean speed."""
    out = clean.groupBy(
        reading_hour().alias("hour"),
        F.col("road.district").alias("district"),
        F.col("road.city").alias("city"),
    ).agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        rounded_mean("speed_kmph", 2).alias("avg_speed"),
    )
    return with_key_id(out, ["hour", "district", "city"])


def alert_events(clean: DataFrame) -> DataFrame:
    """One row per alert element, stamped with the reading's vehicle and time."""
    return clean.select("vehicle_id", "timestamp", F.explode("alerts").alias("_a")).select(
        "vehicle_id",
        "timestamp",
        F.col("_a.type").alias("type"),
        F.col("_a.severity").alias("severity"),
        F.col("_a.description").alias("description"),
    )


def _description_counts(events: DataFrame) -> DataFrame:
    """Alerts per (type, severity, description): repeats collapse before the shuffle."""
    return events.groupBy("type", "severity", "description").agg(F.count(F.lit(1)).alias("_n"))


def alert_summary(events: DataFrame) -> DataFrame:
    """Per type and severity: alert count and every non-NULL description, sorted, repeats kept.

    Descriptions are first counted per distinct text, so the final
    aggregation holds one entry per distinct description, not per alert;
    the list is expanded only when the row is built.
    """
    return summary_from_counts(_description_counts(events))


def summary_from_counts(per_text: DataFrame) -> DataFrame:
    """Alert summary from ``(type, severity, description, _n)`` counts."""
    listed = F.when(F.col("description").isNotNull(), F.struct("description", "_n"))
    out = per_text.groupBy("type", "severity").agg(
        F.sum("_n").alias("alert_count"),
        F.sort_array(F.collect_list(listed)).alias("_d"),
    )
    out = out.select(
        "type",
        "severity",
        F.col("alert_count").cast("long").alias("alert_count"),
        F.flatten(F.transform("_d", lambda d: F.array_repeat(d["description"], d["_n"].cast("int")))).alias(
            "descriptions"
        ),
    )
    return with_key_id(out, ["type", "severity"])


def alert_summary_capped(events: DataFrame, max_descriptions: int = 100) -> DataFrame:
    """Alert summary whose lists hold at most the first ``max_descriptions`` sorted descriptions.

    Only the smallest ``max_descriptions`` distinct texts of a group are
    ranked through (a group limit applied in every map task), so no group is
    ever gathered whole. ``description_total`` counts the non-NULL
    descriptions before the cap.
    """
    per_text = _description_counts(events)
    totals = per_text.groupBy("type", "severity").agg(
        F.sum("_n").cast("long").alias("alert_count"),
        F.coalesce(F.sum(F.when(F.col("description").isNotNull(), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("description_total"),
    )
    w = Window.partitionBy("type", "severity").orderBy("description")
    smallest = (
        per_text.filter(F.col("description").isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= max_descriptions)
        .groupBy("type", "severity")
        .agg(F.sort_array(F.collect_list(F.struct("description", "_n"))).alias("_d"))
    )
    expanded = F.flatten(
        F.transform("_d", lambda d: F.array_repeat(d["description"], d["_n"].cast("int")))
    )
    out = null_safe_join(totals, smallest, ["type", "severity"], "left").select(
        "type",
        "severity",
        "alert_count",
        F.coalesce(F.slice(expanded, 1, max_descriptions), F.array().cast("array<string>")).alias(
            "descriptions"
        ),
        "description_total",
    )
    return with_key_id(out, ["type", "severity"])


def alert_daily_trend(events: DataFrame) -> DataFrame:
    """Alerts per UTC reading date, type and severity (unreadable times under a NULL date)."""
    from fleetlens.functions.time import utc_date

    return events.groupBy(
        utc_date(readable_time(F.col("timestamp"))).alias("reading_date"), "type", "severity"
    ).agg(F.count(F.lit(1)).alias("alerts"))
