"""Stable row ids for aggregate rows.

An aggregate row's id is derived from its group key, so it is the same on
every run and on any partition layout: the key's parts as text, NULL written
as character 30, joined by character 31; the first 15 hex digits of the MD5
of that text, read as a number (a 60-bit non-negative long).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fleetlens.functions.time import utc_text

NULL_MARK = "\x1e"
SEPARATOR = "\x1f"


def key_text(part: Column) -> Column:
    return F.coalesce(part.cast("string"), F.lit(NULL_MARK))


def key_id(*parts: Column) -> Column:
    """The 60-bit id of a group key given as text-able columns (format timestamps with ``utc_text``)."""
    joined = F.concat_ws(SEPARATOR, *[key_text(p) for p in parts])
    return F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("long")


def with_key_id(df, keys: list[str], name: str = "id"):
    """Add the key-derived id of each row; timestamp keys are written as UTC text."""
    parts = []
    for k in keys:
        if isinstance(df.schema[k].dataType, TimestampType):
            parts.append(utc_text(F.col(k)))
        else:
            parts.append(F.col(k))
    return df.withColumn(name, key_id(*parts))
