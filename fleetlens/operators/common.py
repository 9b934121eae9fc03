"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; each key appears once in the result."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left", "inner", "left_outer", "semi", "left_semi", "anti", "left_anti"):
        merged = [left[k] for k in keys]
    elif how in ("right", "right_outer"):
        merged = [r[f"_r_{k}"] for k in keys]
    else:
        merged = [F.coalesce(left[k], r[f"_r_{k}"]) for k in keys]
    if how in ("semi", "left_semi", "anti", "left_anti"):
        return joined
    rest = [c for c in joined.columns if c not in keys and not (c.startswith("_r_") and c[3:] in keys)]
    return joined.select(*[m.alias(k) for m, k in zip(merged, keys)], *rest)


def ranked(df: DataFrame, order: Sequence[Column], limit: int, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order``, numbered from 1 in ``name``.

    Spark plans a top-k (no global sort); the numbering then runs over at
    most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w))


# DuckDB twin of ``fleetlens.functions.time.readable_time`` for the SQL
# twins: ISO-8601 text as an instant, no offset meaning UTC.
_READABLE_SQL = (
    "CASE WHEN regexp_full_match(X, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?') "
    "THEN TRY_CAST(CASE WHEN regexp_matches(X, '(Z|[+-]\\d{2}:\\d{2})$') THEN X ELSE X || 'Z' END AS TIMESTAMPTZ) END"
)


def twin_sql(name: str) -> str:
    """The DuckDB SQL twin ``<name>.sql`` beside the operators, with shared parts filled in.

    Twins run over the source tables registered as views under their names
    and state in plain SQL what the Spark query of the same name returns.
    """
    folder = Path(__file__).parent
    text = (folder / f"{name}.sql").read_text(encoding="utf-8")
    parts = {
        "{clean_readings}": (folder / "clean_readings.sql").read_text(encoding="utf-8"),
        "{readable_timestamp}": _READABLE_SQL.replace("X", '"timestamp"'),
        "{readable_eta}": _READABLE_SQL.replace("X", "eta"),
        "{readable_hour}": _READABLE_SQL.replace("X", "hour_text"),
    }
    if "{hourly_traffic}" in text:
        text = text.replace("{hourly_traffic}", (folder / "hourly_traffic.sql").read_text(encoding="utf-8"))
    for key, value in parts.items():
        text = text.replace(key, value)
    return text
