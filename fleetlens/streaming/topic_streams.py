"""Streams straight off the topic: a message log and an exactly-once landing table.

Both follow the topic from its earliest offset and keep their position in a
checkpoint, so a restart continues after the last processed message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.payload import is_json_value, parse_readings


def topic_log_records(stream: DataFrame) -> DataFrame:
    """One record per message: position, arrival, whether it is JSON, and the vehicle it names.

    ``vehicle_id`` is the top-level field only when the payload is a JSON
    object and that field is a JSON string; a bad message yields a record
    instead of stopping the stream.
    """
    records = stream.select("partition", "offset", F.col("timestamp").alias("arrival"), is_json_value("value").alias("is_json"), "value")
    return parse_readings(records, "value", ["partition", "offset", "arrival", "is_json"], ["vehicle_id"])


def consume_topic_log(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a log record per message to a Parquet table (exactly once via the file sink log)."""
    writer = (
        topic_log_records(stream)
        .writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_messages(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land every message in a table exactly once, whatever the stops and restarts.

    Each micro-batch overwrites its own ``batch_id=`` folder, so a batch that
    is replayed after a failure replaces its earlier attempt instead of
    adding to it. Byte-equal payloads at different offsets stay separate.
    """
    rows = stream.select(
        "partition", "offset", "key", "value", "topic", F.col("timestamp").alias("arrival")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landed(spark, table_path: str) -> DataFrame:
    """The landed messages without the batch folders."""
    return spark.read.parquet(table_path).drop("batch_id")
