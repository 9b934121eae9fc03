"""The daily batch as one Spark application.

Extract the topic once, clean and validate it, write clean and violations,
then compute the aggregates and alert events from the *written* clean table
(computed once, lineage cut) and load the serving tables. Any failing step
raises, so a failed run never looks successful.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.operators.aggregates import alert_events, alert_summary, hourly_traffic, vehicle_metrics
from fleetlens.operators.cleaning import clean_and_validate, range_violations
from fleetlens.plans.serving import load_serving_tables
from fleetlens.sources.topic import snapshot_raw_topic

TABLES = [
    "raw",
    "clean",
    "violations",
    "vehicle_metrics",
    "hourly_traffic",
    "alert_events",
    "alert_summary",
]


def daily_vehicle_etl(messages: DataFrame, out_dir: str, as_of=None, load_mode: str = "overwrite") -> DataFrame:
    """Run the daily batch into ``out_dir``; return ``(table_name, row_count)`` per written table.

    Rows are counted on their way into the files, so no table is read again for that.
    """
    spark = messages.sparkSession
    seen = {name: Observation() for name in TABLES}

    def counted(name: str, rows: DataFrame) -> DataFrame:
        return rows.observe(seen[name], F.count(F.lit(1)).alias("row_count"))

    def write(name: str, rows: DataFrame) -> DataFrame:
        counted(name, rows).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    raw = snapshot_raw_topic(counted("raw", messages), f"{out_dir}/raw")
    clean = write("clean", clean_and_validate(raw, as_of)[0])
    write("violations", range_violations(clean))
    metrics = write("vehicle_metrics", vehicle_metrics(clean))
    traffic = write("hourly_traffic", hourly_traffic(clean))
    events = write("alert_events", alert_events(clean))
    summary = write("alert_summary", alert_summary(events))
    load_serving_tables(metrics, traffic, summary, events, f"{out_dir}/store", mode=load_mode)
    counts = [
        F.struct(F.lit(name).alias("table_name"), F.lit(seen[name].get["row_count"]).cast("long").alias("row_count"))
        for name in TABLES
    ]
    return spark.range(1).select(F.inline(F.array(*counts)))
