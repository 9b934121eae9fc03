"""Conform the aggregates to the serving shapes and load them into the store.

The store is a folder of typed Parquet tables, one per index, plus the
documents themselves as compact JSON (NULL fields left out, ``hour`` as
``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC). Executors write everything; nothing
passes through the driver. Loading overwrites by default, so a second
identical load changes nothing; ``mode="append"`` accumulates copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import iso_millis_text, readable_time, utc_date
from fleetlens.schema import ALERTS_INDEX, METRICS_INDEX, TRAFFIC_INDEX


def metrics_table(metrics: DataFrame) -> DataFrame:
    """The metrics index shape: exact-match type, two averages, an integer count, the id."""
    return metrics.select(
        F.col("vehicle_type").cast("string"),
        F.col("avg_speed").cast("double"),
        F.col("avg_trip_duration").cast("double"),
        F.col("total_trips").cast("long"),
        F.col("id").cast("long"),
    )


def traffic_table(traffic: DataFrame, nested_road: bool = False) -> DataFrame:
    """The traffic index shape: flat district and city, or a nested ``road`` struct."""
    road = [F.struct("district", "city").alias("road")] if nested_road else ["district", "city"]
    return traffic.select(
        F.col("hour").cast("timestamp"),
        *road,
        F.col("vehicle_count").cast("long"),
        F.col("avg_speed").cast("double"),
        F.col("id").cast("long"),
    )


def alert_events_table(events: DataFrame) -> DataFrame:
    """Event-level alerts with the reading time as an instant and its UTC date for partitioning."""
    t = readable_time(F.col("timestamp"))
    return events.select(
        "vehicle_id",
        t.alias("timestamp"),
        "type",
        "severity",
        "description",
        utc_date(t).alias("reading_date"),
    )


def alert_summary_table(summary: DataFrame) -> DataFrame:
    return summary.select(
        F.col("type").cast("string"),
        F.col("severity").cast("string"),
        F.col("alert_count").cast("long"),
        F.col("descriptions").cast("array<string>"),
        F.col("id").cast("long"),
    )


def to_documents(table: DataFrame, index_name: str) -> DataFrame:
    """``index_name, id, document``: each row as one compact JSON object, NULL fields left out."""
    fields = [
        iso_millis_text(F.col(c)).alias(c) if c == "hour" else F.col(c)
        for c in table.columns
    ]
    return table.select(
        F.lit(index_name).alias("index_name"),
        F.col("id"),
        F.to_json(F.struct(*fields)).alias("document"),
    )


def load_serving_tables(
    metrics: DataFrame,
    traffic: DataFrame,
    summary: DataFrame,
    events: DataFrame | None,
    store_dir: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Write the typed index tables and their documents under ``store_dir``; return the documents.

    Documents are made from the written tables, so each aggregate is computed
    once. With ``mode="append"`` the tables keep earlier rows, and so do the
    documents.
    """
    spark = metrics.sparkSession
    tables = {METRICS_INDEX: metrics_table(metrics), ALERTS_INDEX: alert_summary_table(summary)}
    for name, table in tables.items():
        table.write.mode(mode).parquet(f"{store_dir}/{name}")
    shaped = traffic_table(traffic)
    write_by_date(shaped.withColumn("hour_date", utc_date("hour")), "hour_date", f"{store_dir}/{TRAFFIC_INDEX}", mode)
    if events is not None:
        write_by_date(alert_events_table(events), "reading_date", f"{store_dir}/alert_events", mode)
    columns = {name: table.columns for name, table in (tables | {TRAFFIC_INDEX: shaped}).items()}
    docs = [
        to_documents(spark.read.parquet(f"{store_dir}/{name}").select(*own), name) for name, own in columns.items()
    ]
    reduce(DataFrame.unionByName, docs).write.mode("overwrite").partitionBy("index_name").parquet(f"{store_dir}/documents")
    return spark.read.parquet(f"{store_dir}/documents").select("index_name", "id", "document")


def write_by_date(table: DataFrame, date: str, path: str, mode: str = "overwrite", partitions: str = "static") -> None:
    """Write ``table`` partitioned by its column ``date``, in few files per date.

    Overwriting replaces the whole table, or with ``partitions="dynamic"`` only the dates that ``table`` holds.

    Rows are first gathered by date; Spark splits dates that are too large for one task.
    """
    writer = table.hint("rebalance", F.col(date)).write.mode(mode).option("partitionOverwriteMode", partitions)
    writer.partitionBy(date).parquet(path)


def publish_traffic_index(traffic: DataFrame, path: str) -> DataFrame:
    """Replace the traffic index at ``path``, with nested places and one partition per UTC date; return it."""
    shaped = traffic_table(traffic, nested_road=True).withColumn("hour_date", utc_date("hour"))
    write_by_date(shaped, "hour_date", path)
    return traffic.sparkSession.read.schema(shaped.schema).parquet(path).select(
        "id", "hour", "road", "vehicle_count", "avg_speed", "hour_date"
    )
