"""Feed health: bad payloads, time text, late and repeated messages, spellings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from fleetlens.functions.payload import payload_problem
from fleetlens.functions.time import readable_time, utc_date
from fleetlens.operators.cleaning import decode_readings


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not one JSON object, with the first reason that applies."""
    return (
        messages.select("partition", "offset", payload_problem(F.col("value")).alias("reason"), "value")
        .filter(F.col("reason").isNotNull())
    )


def data_quality_report(messages: DataFrame) -> DataFrame:
    """Per UTC arrival date: messages, non-objects, NULL speeds and times, unreadable time text."""
    decoded = messages.select(
        "partition",
        "offset",
        utc_date(F.col("timestamp")).alias("arrival_date"),
        payload_problem(F.col("value")).isNull().alias("_obj"),
        "value",
    )
    readings = decode_readings(decoded, keep=("arrival_date", "_obj"), fields=("speed_kmph", "timestamp"))

    def among_objects(cond):
        return F.sum(F.when(F.col("_obj") & cond, 1).otherwise(0)).cast("long")

    ts = F.col("timestamp")
    return readings.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(~F.col("_obj"), 1).otherwise(0)).cast("long").alias("not_object"),
        among_objects(F.col("speed_kmph").isNull()).alias("null_speed"),
        among_objects(ts.isNull()).alias("null_timestamp"),
        among_objects(ts.isNotNull() & readable_time(ts).isNull()).alias("bad_time_text"),
    )


def late_arrivals(messages: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages that arrived more than ``max_lag_seconds`` after their readable reading time."""
    decoded = decode_readings(
        messages.withColumnRenamed("timestamp", "arrival"),
        keep=("partition", "offset", "arrival"),
        fields=("vehicle_id", "timestamp"),
    )
    lag_us = F.unix_micros("arrival") - F.unix_micros("reading_time")
    return (
        decoded.select("partition", "offset", "vehicle_id", readable_time(F.col("timestamp")).alias("reading_time"), "arrival")
        .filter(F.col("reading_time").isNotNull() & (lag_us > F.lit(max_lag_seconds * 1_000_000)))
        .withColumn("lag_seconds", F.floor(lag_us / F.lit(1_000_000)).cast("long"))
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads stored at two or more messages: copies, first copy and arrival span.

    Payloads are grouped by their SHA-256 digest, so the shuffle carries 64
    characters per message instead of the payload itself.
    """
    first = F.min(F.struct("partition", "offset"))
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            first.alias("_first"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "copies",
            "first_arrival",
            "last_arrival",
        )
    )


def unparseable_timestamps(clean: DataFrame) -> DataFrame:
    """Clean readings whose timestamp text is not a readable ISO-8601 date-time."""
    return clean.filter(readable_time(F.col("timestamp")).isNull()).select(
        "vehicle_id", "timestamp", "vehicle_type"
    )


@pandas_udf(StringType())
def normalized_spelling(text: pd.Series) -> pd.Series:
    """Unicode white space stripped and full case folding, as Python's ``str`` does it."""
    return text.map(lambda s: None if s is None else s.strip().casefold())


def vehicle_type_spellings(clean: DataFrame) -> DataFrame:
    """Every raw vehicle type spelling, its normalised form and its reading count.

    Counting happens first in Spark; only the distinct spellings are folded.
    """
    counts = (
        clean.filter(F.col("vehicle_type").isNotNull())
        .groupBy(F.col("vehicle_type").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return counts.select("spelling", normalized_spelling(F.col("spelling")).alias("normalized"), "readings")


def topic_partition_stats(messages: DataFrame) -> DataFrame:
    """Per partition: messages, offset range, offsets missing inside it, arrival span, NULL values."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
    ).select(
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_arrival",
        "last_arrival",
        "null_values",
    )
