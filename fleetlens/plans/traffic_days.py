"""Hourly traffic kept up to date day by day, and what it said on any earlier day.

Readings arrive up to days late, so each day's messages touch several dates.
`land_days` decodes every message once and keeps the few fields that traffic
needs, partitioned by the date of arrival and the date of the reading. A
refresh then reads only the touched dates there and replaces only those in
the traffic table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import readable_time, utc_date
from fleetlens.operators.aggregates import hourly_traffic, reading_hour
from fleetlens.operators.cleaning import MESSAGE_ID, READING_KEY, decode_readings, dedupe_readings, require_fields
from fleetlens.plans.serving import write_by_date

TRAFFIC_COLUMNS = ["hour", "district", "city", "vehicle_count", "avg_speed", "id"]
LANDED = (
    "vehicle_id string, timestamp string, speed_kmph float, road struct<district: string, city: string>, "
    "partition int, offset long, arrival_date date, reading_date date"
)


def _start(day: dt.date) -> Column:
    """Midnight UTC at which ``day`` begins."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def traffic_readings(messages: DataFrame) -> DataFrame:
    """Readings with speed and timestamp, repeats included, in the few fields that traffic needs."""
    decoded = decode_readings(messages, keep=(*MESSAGE_ID, "arrival"), fields=[*READING_KEY, "speed_kmph", "road"])
    return require_fields(decoded).select(
        *READING_KEY,
        "speed_kmph",
        F.struct("road.district", "road.city").alias("road"),
        *MESSAGE_ID,
        utc_date("arrival").alias("arrival_date"),
        utc_date(readable_time("timestamp")).alias("reading_date"),
    )


def land_days(messages: DataFrame, path: str, day: dt.date) -> DataFrame:
    """Bring the landed readings up to the end of ``day``; return those that had arrived by then.

    Only messages that arrived after the last landed day are decoded, and
    those of ``day`` itself, whose partition is replaced.
    """
    spark = messages.sparkSession
    try:
        last = spark.read.schema(LANDED).parquet(path).agg(F.max("arrival_date")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise  # nothing has landed yet
        last = None
    new = messages.withColumnRenamed("timestamp", "arrival").where(F.col("arrival") < _start(day + dt.timedelta(days=1)))
    if last:
        new = new.where(F.col("arrival") >= _start(min(day, last + dt.timedelta(days=1))))
    rows = traffic_readings(new).hint("rebalance", F.col("arrival_date"), F.col("reading_date"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date", "reading_date").parquet(path)
    return spark.read.schema(LANDED).parquet(path).where(F.col("arrival_date") <= F.lit(day))


def _on_dates(column: str, dates: list[dt.date | None]) -> Column:
    """Whether a partition column is one of ``dates``, NULL included if listed."""
    known = F.col(column).isin([d for d in dates if d])
    return known | F.col(column).isNull() if None in dates else known


def refresh_traffic_days(messages: DataFrame, landed_path: str, traffic_path: str, day: dt.date) -> DataFrame:
    """Replace the dates that the arrivals of ``day`` touch in the traffic table; return their rows.

    A date is touched when a message that arrived on ``day`` carries a reading
    of it, be it a repeat. The new rows count all that had arrived by the end
    of the day. Files of all other dates stay as they are. Refreshing every
    day in turn leaves the hourly traffic of all messages.
    """
    landed = land_days(messages, landed_path, day)
    # Dates of one day's readings: a handful, whatever the number of readings.
    touched = [r.reading_date for r in landed.where(F.col("arrival_date") == F.lit(day)).select("reading_date").distinct().collect()]
    readings = dedupe_readings(landed.where(_on_dates("reading_date", touched)))
    traffic = hourly_traffic(readings).select(*TRAFFIC_COLUMNS).withColumn("hour_date", utc_date("hour"))
    write_by_date(traffic, "hour_date", traffic_path, partitions="dynamic")
    return read_traffic_days(messages.sparkSession, traffic_path).where(_on_dates("hour_date", touched)).select(*TRAFFIC_COLUMNS)


def read_traffic_days(spark: SparkSession, traffic_path: str) -> DataFrame:
    """The traffic table that refreshes keep, with its partition column ``hour_date``."""
    columns = "hour timestamp, district string, city string, vehicle_count long, avg_speed double, id long, hour_date date"
    return spark.read.schema(columns).parquet(traffic_path)


def traffic_history(messages: DataFrame) -> DataFrame:
    """Hourly traffic as it stood at the end of every day, as runs of days with the same values.

    Returns ``hour, district, city, valid_from, valid_to, vehicle_count,
    avg_speed``; ``valid_to`` is NULL while the values still stand. A later
    copy of a reading with a lower position takes the place of the one that
    counted. So each copy counts from its arrival to the day before such a
    copy arrives: it adds to its hour once and is taken off once, and running
    sums of these changes give every day's values without computing any day
    again.
    """
    readings = traffic_readings(messages.withColumnRenamed("timestamp", "arrival"))
    first_of_day = dedupe_readings(readings, keys=[*READING_KEY, "arrival_date"])
    by_day = Window.partitionBy(*READING_KEY).orderBy("arrival_date")
    position = F.struct(*MESSAGE_ID)
    lowest_before = F.min(position).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    counting = first_of_day.withColumn("_before", lowest_before).where(F.col("_before").isNull() | (position < F.col("_before")))
    counting = counting.select(
        reading_hour().alias("hour"),
        "road.district",
        "road.city",
        F.col("speed_kmph").cast("double").alias("_speed"),
        F.col("arrival_date").alias("_since"),
        F.lead("arrival_date").over(by_day).alias("_until"),
    )
    added = F.struct(F.col("_since").alias("valid_from"), F.lit(1).alias("_n"), F.col("_speed").alias("_sum"))
    removed = F.struct(F.col("_until").alias("valid_from"), F.lit(-1).alias("_n"), (-F.col("_speed")).alias("_sum"))
    key = ["hour", "district", "city"]
    changes = counting.select(*key, F.inline(F.array(added, removed))).where("valid_from IS NOT NULL")
    daily = changes.groupBy(*key, "valid_from").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    in_time = Window.partitionBy(*key).orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    states = daily.select(*key, "valid_from", F.sum("_n").over(so_far).alias("vehicle_count"), F.sum("_sum").over(so_far).alias("_sum"))
    states = states.withColumn("avg_speed", F.round(F.try_divide("_sum", "vehicle_count"), 2))
    state = F.struct("vehicle_count", "avg_speed")
    runs = states.withColumn("_last", F.lag(state).over(in_time)).where(~state.eqNullSafe(F.col("_last")))
    return runs.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(in_time), 1)).where("vehicle_count > 0").select(
        *key, "valid_from", "valid_to", "vehicle_count", "avg_speed"
    )
