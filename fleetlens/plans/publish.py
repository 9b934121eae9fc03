"""Send the readings of dropped files to the topic, one unkeyed JSON message each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.files import file_elements
from fleetlens.sources.topic import append_to_file_topic, end_offsets, number_messages, publish_to_kafka
from fleetlens.schema import DEFAULT_TOPIC


def publish_readings(
    files: DataFrame,
    topic_messages: DataFrame,
    out_topic: str | None = None,
    *,
    partitions: int | None = None,
    kafka_options: dict[str, str] | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Append every element of ``files`` to the topic; return the appended messages.

    A file's elements go to one partition in array order, with offsets
    continuing from the partition's previous end. With ``kafka_options`` the
    messages go to Kafka (which assigns offsets itself) instead of a file
    topic segment; the write returns only once the producer has flushed.
    """
    if partitions is None:
        partitions = max(1, topic_messages.select("partition").distinct().count())
    msgs = number_messages(
        file_elements(files),
        end_offsets(topic_messages),
        partitions=partitions,
        unit_cols=("file_path",),
        unit_order=("modified_at",),
        position="element_index",
        topic=topic,
    ).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("element").alias("value"),
        "topic",
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if kafka_options is not None:
        publish_to_kafka(msgs, kafka_options, topic)
        return msgs.select("key", "value", "topic", "partition", "offset")
    if out_topic is None:
        raise ValueError("a file topic needs out_topic")
    append_to_file_topic(msgs.withColumn("value", F.col("value").cast("binary")), out_topic)
    spark = files.sparkSession
    return spark.read.parquet(out_topic).select(
        "key", F.col("value").cast("string").alias("value"), "topic", "partition", "offset"
    )
