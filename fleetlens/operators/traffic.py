"""Traffic views by place and hour: rollups, rolling means, busiest places and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import SECONDS_PER_HOUR, epoch_seconds
from fleetlens.operators.aggregates import reading_hour, rounded_mean
from fleetlens.operators.search import utc_instant


def congested_road_hours(traffic: DataFrame, max_speed: float = 20, min_vehicle_count: int = 1) -> DataFrame:
    """Hourly traffic rows with mean speed at or below ``max_speed`` (the jam the search meant)."""
    return traffic.filter(
        (F.col("avg_speed") <= max_speed) & (F.col("vehicle_count") >= min_vehicle_count)
    ).select("hour", "district", "city", "vehicle_count", "avg_speed")


def busiest_district_per_hour(traffic: DataFrame, start_time=None, end_time=None) -> DataFrame:
    """For each hour in range, every (district, city) with that hour's largest reading count."""
    rows = traffic.filter(F.col("hour").isNotNull())
    if start_time is not None:
        rows = rows.filter(F.col("hour") >= utc_instant(start_time))
    if end_time is not None:
        rows = rows.filter(F.col("hour") <= utc_instant(end_time))
    w = Window.partitionBy("hour").orderBy(F.col("vehicle_count").desc())
    return (
        rows.withColumn("_r", F.rank().over(w))
        .filter(F.col("_r") == 1)
        .select("hour", "district", "city", "vehicle_count", "avg_speed")
    )


def city_hourly_traffic_rollup(clean: DataFrame) -> DataFrame:
    """Readings and mean speed per (hour, city), per hour and overall, in one rollup.

    ``level`` (city, hour, all) tells a NULL group value from a rolled-up one.
    """
    rolled = clean.rollup(reading_hour().alias("hour"), F.col("road.city").alias("city")).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean("speed_kmph", 2).alias("avg_speed"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "hour").otherwise("all")
    return rolled.select(level.alias("level"), "hour", "city", "readings", "avg_speed")


def district_rolling_speed(clean: DataFrame, hours: int = 3) -> DataFrame:
    """Hourly traffic with the mean speed over the hour and the ``hours - 1`` before it.

    Readings are first summed per (hour, district, city); the moving window
    then runs over those hourly rows, whose number per district is bounded
    by the time span, not by the readings.
    """
    hourly = clean.groupBy(
        reading_hour().alias("hour"),
        F.col("road.district").alias("district"),
        F.col("road.city").alias("city"),
    ).agg(
        F.count(F.lit(1)).alias("vehicle_count"),
        F.count("speed_kmph").alias("_n"),
        F.sum(F.col("speed_kmph").cast("double")).alias("_sum"),
    ).filter(F.col("hour").isNotNull())
    w = (
        Window.partitionBy("district", "city")
        .orderBy(epoch_seconds("hour"))
        .rangeBetween(-(hours - 1) * SECONDS_PER_HOUR, 0)
    )
    return hourly.select(
        "hour",
        "district",
        "city",
        "vehicle_count",
        F.sum("vehicle_count").over(w).alias("rolling_readings"),
        F.round(F.sum("_sum").over(w) / F.sum("_n").over(w), 2).alias("rolling_avg_speed"),
    )


def congestion_delay_by_district(clean: DataFrame) -> DataFrame:
    """Readings, mean reported delay and mean speed per district, city and congestion level."""
    return clean.groupBy(
        F.col("road.district").alias("district"),
        F.col("road.city").alias("city"),
        F.col("traffic_status.congestion_level").alias("congestion_level"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean("traffic_status.estimated_delay_minutes", 2).alias("avg_delay_minutes"),
        rounded_mean("speed_kmph", 2).alias("avg_speed"),
    )


def weather_speed_impact(clean: DataFrame) -> DataFrame:
    """Readings and mean speed per weather condition and vehicle type."""
    return clean.groupBy(
        F.col("weather_condition.condition").alias("condition"), "vehicle_type"
    ).agg(F.count(F.lit(1)).alias("readings"), rounded_mean("speed_kmph", 2).alias("avg_speed"))


def destination_flows(clean: DataFrame) -> DataFrame:
    """Readings and distinct vehicles per origin (road) and destination district and city."""
    return clean.groupBy(
        F.col("road.district").alias("from_district"),
        F.col("road.city").alias("from_city"),
        F.col("estimated_time_of_arrival.destination.district").alias("to_district"),
        F.col("estimated_time_of_arrival.destination.city").alias("to_city"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("vehicle_id").alias("vehicles"),
    )
