"""Per-vehicle views of the clean table: activity, last state, trips and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import epoch_seconds, readable_time, utc_date
from fleetlens.operators.aggregates import rounded_mean
from fleetlens.operators.common import null_safe_join, ranked


def _timed(clean: DataFrame) -> DataFrame:
    """Clean rows with a vehicle id and a readable time, with that time as ``_t``."""
    return clean.withColumn("_t", readable_time(F.col("timestamp"))).filter(
        F.col("vehicle_id").isNotNull() & F.col("_t").isNotNull()
    )


def vehicle_daily_activity(clean: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, mean and top speed, and alerts carried."""
    return (
        _timed(clean)
        .groupBy("vehicle_id", utc_date(F.col("_t")).alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            rounded_mean("speed_kmph", 2).alias("avg_speed"),
            F.max("speed_kmph").alias("max_speed"),
            F.sum(F.coalesce(F.size("alerts"), F.lit(0))).cast("long").alias("alerts"),
        )
    )


def vehicle_last_known_state(clean: DataFrame) -> DataFrame:
    """Latest reading of every vehicle: among equal times the one whose text sorts first.

    A ``row_number() == 1`` filter: each map task keeps one row per vehicle
    before the shuffle, so a vehicle sending a third of all readings costs
    no more than any other.
    """
    w = Window.partitionBy("vehicle_id").orderBy(F.col("_t").desc(), F.col("timestamp").asc())
    return (
        _timed(clean)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(
            "vehicle_id",
            F.col("_t").alias("last_time"),
            "speed_kmph",
            "fuel_level_percentage",
            F.col("road.district").alias("district"),
            F.col("road.city").alias("city"),
            F.col("coordinates.latitude").alias("latitude"),
            F.col("coordinates.longitude").alias("longitude"),
        )
    )


def low_fuel_vehicles(state: DataFrame, threshold: int = 15) -> DataFrame:
    """Vehicles whose latest reading shows fuel at least 0 and below ``threshold``."""
    fuel = F.col("fuel_level_percentage")
    return state.filter((fuel >= 0) & (fuel < threshold)).select(
        "vehicle_id", "last_time", "fuel_level_percentage", "district", "city"
    )


def vehicle_trips(clean: DataFrame, gap_minutes: float = 30, bucket_seconds: int = 86400) -> DataFrame:
    """Split each vehicle's readings into trips at gaps longer than ``gap_minutes``.

    Readings are ordered per vehicle *and time bucket* (a day by default), so
    a vehicle with a huge share of the readings is spread over many tasks.
    Trip boundaries inside a bucket come from ``lag``; whether a bucket's
    first reading starts a trip comes from the previous bucket's last
    reading, found on a per-bucket summary (one row per vehicle and bucket).
    Trip numbers are then the running count of trip starts.
    """
    gap_us = F.lit(int(gap_minutes * 60 * 1_000_000))
    rows = _timed(clean).select(
        "vehicle_id",
        "timestamp",
        "speed_kmph",
        "_t",
        F.unix_micros("_t").alias("_us"),
        F.floor(epoch_seconds("_t") / F.lit(bucket_seconds)).alias("_b"),
    )
    in_bucket = Window.partitionBy("vehicle_id", "_b").orderBy("_us", "timestamp")
    rows = rows.withColumn("_prev", F.lag("_us").over(in_bucket))
    rows = rows.withColumn(
        "_inner", F.when(F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap_us), 1).otherwise(0)
    ).withColumn("_inner_cum", F.sum("_inner").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = rows.groupBy("vehicle_id", "_b").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_inner").alias("_inner_starts")
    )
    by_bucket = Window.partitionBy("vehicle_id").orderBy("_b")
    buckets = (
        buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket))
        .withColumn(
            "_head",
            F.when(
                F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_us), 1
            ).otherwise(0),
        )
        .withColumn(
            "_prior",
            F.coalesce(
                F.sum(F.col("_head") + F.col("_inner_starts")).over(
                    by_bucket.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("vehicle_id", "_b", "_head", "_prior")
    )
    numbered = rows.join(buckets, ["vehicle_id", "_b"]).withColumn(
        "trip_no", (F.col("_prior") + F.col("_head") + F.col("_inner_cum")).cast("int")
    )
    return numbered.groupBy("vehicle_id", "trip_no").agg(
        F.min("_t").alias("start_time"),
        F.max("_t").alias("end_time"),
        F.count(F.lit(1)).alias("readings"),
        rounded_mean("speed_kmph", 2).alias("avg_speed"),
        F.max("speed_kmph").alias("max_speed"),
    )


def alert_incidents(events: DataFrame, quiet_minutes: float = 60, bucket_seconds: int = 86400) -> DataFrame:
    """Alerts of one vehicle and type that follow each other closely, taken together as one incident.

    An incident ends when more than ``quiet_minutes`` pass without such an
    alert. Incidents are first built per day, which spreads a vehicle with
    many alerts over tasks, and those that go on at midnight are then joined;
    ``worst_severity`` ignores case and outer spaces.
    """
    quiet = F.lit(int(quiet_minutes * 60_000_000))
    who = ["vehicle_id", "type"]
    severity = F.lower(F.trim("severity"))
    rank = F.when(severity == "high", 3).when(severity == "medium", 2).when(severity == "low", 1)
    alerts = _timed(events).where("type IS NOT NULL").select(
        *who, F.unix_micros("_t").alias("_us"), F.floor(epoch_seconds("_t") / bucket_seconds).alias("_b"), rank.alias("_rank")
    )

    def runs(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        """``rows`` with ``_run``, which grows by one wherever quiet lies between a row and the one before."""
        order = Window.partitionBy(*keys).orderBy(first, last)
        starts = F.when(F.col(first) - F.lag(last).over(order) <= quiet, 0).otherwise(1)
        return rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    daily = runs(alerts, [*who, "_b"], "_us", "_us").groupBy(*who, "_b", "_run").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_alerts"), F.max("_rank").alias("_rank")
    )
    whole = runs(daily.drop("_run"), who, "_first", "_last").groupBy(*who, F.col("_run").cast("int").alias("incident_no"))
    worst = F.max("_rank")
    return whole.agg(
        F.timestamp_micros(F.min("_first")).alias("start_time"),
        F.timestamp_micros(F.max("_last")).alias("end_time"),
        F.sum("_alerts").alias("alerts"),
        F.when(worst == 3, "High").when(worst == 2, "Medium").when(worst == 1, "Low").alias("worst_severity"),
    )


def engine_off_moving(clean: DataFrame) -> DataFrame:
    """Readings with speed above 0 while the engine is reported off."""
    return clean.filter(
        (F.col("engine_status.is_running") == F.lit(False)) & (F.col("speed_kmph") > 0)
    ).select("vehicle_id", "timestamp", "speed_kmph", F.col("engine_status.rpm").alias("rpm"))


def top_speeding_vehicles(events: DataFrame, k: int = 10, alert_type: str = "Speeding") -> DataFrame:
    """Vehicles with the most alerts of ``alert_type`` (exact text), ranked from 1."""
    counts = (
        events.filter((F.col("type") == alert_type) & F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("speeding_alerts"))
    )
    out = ranked(counts, [F.col("speeding_alerts").desc(), F.col("vehicle_id").asc()], k)
    return out.select(F.col("rank").cast("int"), "vehicle_id", "speeding_alerts")


def speed_statistics(clean: DataFrame) -> DataFrame:
    """Mean and population deviation of the speed per vehicle type."""
    return clean.groupBy("vehicle_type").agg(
        F.avg("speed_kmph").alias("_mean"), F.stddev_pop("speed_kmph").alias("_std")
    )


def speed_anomaly_readings(clean: DataFrame, stats: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings whose speed lies more than ``threshold`` population deviations from their type's mean.

    ``stats`` is what :func:`speed_statistics` gives. Read from a written
    table, its size is known when the join is planned: a small one is
    broadcast, and no vehicle type gathers its readings in one task.
    """
    z = (F.col("speed_kmph") - F.col("_mean")) / F.col("_std")
    return (
        null_safe_join(clean.select("vehicle_id", "timestamp", "vehicle_type", "speed_kmph"), stats, ["vehicle_type"])
        .filter((F.col("_std") > 0) & (F.abs(z) > threshold))
        .select("vehicle_id", "timestamp", "vehicle_type", "speed_kmph", z.alias("z_score"))
    )
