"""The sensor topic: batch and streaming reads, snapshots and appends.

Two transports share one envelope (key, value, topic, partition, offset,
timestamp, timestampType):

* a **file topic**: a Parquet folder (or file) of messages, one row per
  message, appended to in segments;
* **Kafka**, through Spark's own ``kafka`` source and sink, used when Kafka
  options are passed. The connector jar must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.schema import DEFAULT_TOPIC, ENVELOPE_FIELDS, ENVELOPE_SCHEMA


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    kafka_options: dict[str, str] | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Bounded read of every message the topic holds, earliest to latest offset.

    A file topic may hold several topics; only the messages of ``topic`` are read.
    ``parallelism`` deals the messages of a file topic out to so many tasks,
    for a topic stored as fewer row groups than there are cores. By default
    the scan stays as it is and nothing is shuffled.
    """
    if kafka_options is not None:
        return (
            spark.read.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**kafka_options)
            .load()
            .select(*ENVELOPE_FIELDS)
        )
    if path is None:
        raise ValueError("a file topic needs a path")
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).where(F.col("topic") == topic).select(*ENVELOPE_FIELDS)
    return messages.repartition(parallelism) if parallelism else messages


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    topic: str = DEFAULT_TOPIC,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow the topic from its earliest message as a streaming DataFrame."""
    if kafka_options is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**kafka_options)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*ENVELOPE_FIELDS)
    if path is None:
        raise ValueError("a file topic needs a path")
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).where(F.col("topic") == topic).select(*ENVELOPE_FIELDS)


def _given_offset(offsets: dict[str, dict[int, int]] | None) -> Column:
    """The offset named for a message's topic and partition, else NULL."""
    pairs = [
        F.lit(x) for topic, own in (offsets or {}).items() for partition, at in own.items() for x in (f"{partition} {topic}", at)
    ]
    named = F.create_map(*pairs)[F.concat_ws(" ", "partition", "topic")] if pairs else F.lit(None)
    return named.cast("long")


def topic_window(
    messages: DataFrame,
    topics: Sequence[str],
    start_time: str | None = None,
    end_time: str | None = None,
    start_offsets: dict[str, dict[int, int]] | None = None,
    end_offsets: dict[str, dict[int, int]] | None = None,
) -> DataFrame:
    """The messages of ``topics`` between two moments or offsets, envelopes unchanged.

    A partition is read from its lowest offset that arrived at or after
    ``start_time`` (none: not at all) up to, but without, its lowest offset that
    arrived at or after ``end_time`` (none: to the end). What lies between
    counts whatever its own arrival time. A time left out means the earliest or
    latest message. Times are ISO-8601 with an offset or ``Z``. Offsets, as
    ``{topic: {partition: offset}}``, replace the times where given.
    """
    chosen = messages.where(F.col("topic").isin(*topics))
    since = F.col("timestamp") >= F.lit(start_time).cast("timestamp") if start_time else F.lit(True)
    until = F.col("timestamp") >= F.lit(end_time).cast("timestamp") if end_time else F.lit(False)
    bounds = chosen.groupBy("topic", "partition").agg(
        F.min(F.when(since, F.col("offset"))).alias("_first"), F.min(F.when(until, F.col("offset"))).alias("_end")
    )
    bounds = bounds.select(
        "topic",
        "partition",
        F.coalesce(_given_offset(start_offsets), "_first").alias("_first"),
        F.coalesce(_given_offset(end_offsets), "_end").alias("_end"),
    )
    # One row per partition of a topic.
    inside = (F.col("offset") >= F.col("_first")) & (F.col("_end").isNull() | (F.col("offset") < F.col("_end")))
    return chosen.join(F.broadcast(bounds), ["topic", "partition"]).where(inside).select(*messages.columns)


def snapshot_raw_topic(messages: DataFrame, out_path: str) -> DataFrame:
    """Save the envelope unchanged as the raw stage, replacing any previous snapshot."""
    messages.select(*ENVELOPE_FIELDS).write.mode("overwrite").parquet(out_path)
    return messages.sparkSession.read.parquet(out_path)


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next free offset of every partition: ``(partition, next_offset)``."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))


def number_messages(
    rows: DataFrame,
    ends: DataFrame,
    *,
    partitions: int,
    unit_cols: tuple[str, ...],
    unit_order: tuple[str, ...],
    position: str,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Give new messages a partition and consecutive offsets after each partition's end.

    A *unit* (for example one dropped file) goes to one partition, chosen by a
    hash of ``unit_cols``; units follow ``unit_order`` and rows within a unit
    follow ``position`` (0-based). Offsets are assigned from per-unit counts,
    so no task ever sorts all the rows of a partition.
    """
    part = F.pmod(F.xxhash64(*[F.col(c) for c in unit_cols]), F.lit(partitions)).cast("int")
    placed = rows.withColumn("partition", part)
    units = placed.groupBy("partition", *unit_cols, *[c for c in unit_order if c not in unit_cols]).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    w = Window.partitionBy("partition").orderBy(*unit_order, *unit_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    units = (
        units.withColumn("_before", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
        .join(ends, "partition", "left")
        .withColumn("_base", F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("_before"))
        .select("partition", *unit_cols, "_base")
    )
    return (
        placed.join(units, ["partition", *unit_cols])
        .withColumn("offset", (F.col("_base") + F.col(position)).cast("long"))
        .withColumn("topic", F.lit(topic))
        .drop("_base")
    )


def append_to_file_topic(messages: DataFrame, topic_path: str) -> None:
    """Append messages (envelope columns) to a file topic as one new segment."""
    messages.select(*ENVELOPE_FIELDS).write.mode("append").parquet(topic_path)


def publish_to_kafka(messages: DataFrame, kafka_options: dict[str, str], topic: str = DEFAULT_TOPIC) -> None:
    """Send unkeyed messages to Kafka with Spark's sink; the write returns once flushed."""
    (
        messages.select(F.col("key"), F.col("value"))
        .write.format("kafka")
        .option("topic", topic)
        .options(**kafka_options)
        .save()
    )
