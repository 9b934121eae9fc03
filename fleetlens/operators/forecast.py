"""Forecast a district's mean speed by hour from past traffic.

The model adds up effects: the overall mean speed, how far a place lies from
it, how far an hour of the day does at all places, and what is special to
that hour at that place. Each effect is a mean of what the ones before leave
unexplained, drawn toward zero when few readings support it, so a place or
hour that was never seen simply has no effect of its own. The effects are one
small table, learned with one aggregation per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.common import null_safe_join

PLACE = ["district", "city"]
#: The keys of each effect, and how many readings count against it.
EFFECTS = {"place": (PLACE, 10), "hour": (["hour_of_day"], 10), "place_hour": ([*PLACE, "hour_of_day"], 100)}


def _keyed(traffic: DataFrame) -> DataFrame:
    return traffic.withColumn("hour_of_day", F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24)).cast("int"))


def fit_speed_model(traffic: DataFrame) -> DataFrame:
    """The effects learned from hourly traffic: ``effect, district, city, hour_of_day, speed``; the overall mean is ``all``.

    Rows weigh as many readings as they count; rows without an hour or speed
    teach nothing.
    """
    rows = _keyed(traffic).where("hour IS NOT NULL AND avg_speed IS NOT NULL AND NOT isnan(avg_speed)")
    # Hours of a day are all that the model tells apart.
    rows = rows.groupBy(*PLACE, "hour_of_day").agg(F.sum(F.col("avg_speed") * F.col("vehicle_count")).alias("_sum"), F.sum("vehicle_count").alias("_n"))
    mean = rows.agg((F.sum("_sum") / F.sum("_n")).alias("speed")).first().speed or 0.0
    session = traffic.sparkSession
    model = [session.range(1).select(F.lit("all").alias("effect"), F.lit(float(mean)).alias("speed"))]
    rows = rows.withColumn("_sum", F.col("_sum") - F.col("_n") * mean)
    for name, (keys, prior) in EFFECTS.items():
        effect = rows.groupBy(*keys).agg((F.sum("_sum") / (F.sum("_n") + prior)).alias("_effect"))
        model.append(effect.select(F.lit(name).alias("effect"), *keys, F.col("_effect").alias("speed")))
        rows = null_safe_join(rows, effect, keys).withColumn("_sum", F.col("_sum") - F.col("_n") * F.col("_effect")).drop("_effect")
    whole = model[0]
    for part in model[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole.select("effect", *[F.col(k).cast("string").alias(k) for k in PLACE], F.col("hour_of_day").cast("int").alias("hour_of_day"), "speed")


def predict_speed(traffic: DataFrame, model: DataFrame) -> DataFrame:
    """``traffic`` with ``predicted_speed``, made from hour, district and city alone; never NULL for a fitted model."""
    rows, predicted = _keyed(traffic), F.lit(model.where("effect = 'all'").first().speed)
    for name, (keys, _) in EFFECTS.items():
        effect = model.where(F.col("effect") == name).select(*keys, F.col("speed").alias(f"_{name}"))
        rows = null_safe_join(rows, effect, keys, "left")
        predicted += F.coalesce(f"_{name}", F.lit(0.0))
    return rows.select(*traffic.columns, predicted.alias("predicted_speed"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: ``hours`` scored, and the mean absolute ``error`` weighted by readings."""
    off = F.abs(F.col("predicted_speed") - F.col("avg_speed")) * F.col("vehicle_count")
    return forecast.agg(F.count("avg_speed").alias("hours"), F.try_divide(F.sum(off), F.sum(F.when(off.isNotNull(), F.col("vehicle_count")))).alias("error"))
