"""Predict a reading's reported congestion level with Spark ML.

A random forest is trained on readings before a split date and scores the
readings from that date on. Features: speed, hour of day, vehicle type,
district, city and weather condition; categorical NULLs get their own index.
Training and scoring are distributed Spark ML jobs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import readable_time, utc_date

log = logging.getLogger(__name__)

CATEGORICAL = ["vehicle_type", "district", "city", "condition"]
NUMERIC = ["speed", "hour_of_day"]


def congestion_features(clean: DataFrame) -> DataFrame:
    """Labelled rows: a readable time and a reported congestion level, with feature columns."""
    t = readable_time(F.col("timestamp"))
    return (
        clean.select(
            "vehicle_id",
            "timestamp",
            t.alias("_t"),
            F.col("traffic_status.congestion_level").alias("label_text"),
            F.col("speed_kmph").cast("double").alias("speed"),
            "vehicle_type",
            F.col("road.district").alias("district"),
            F.col("road.city").alias("city"),
            F.col("weather_condition.condition").alias("condition"),
        )
        .filter(F.col("_t").isNotNull() & F.col("label_text").isNotNull())
        .withColumn("hour_of_day", F.pmod(F.floor(F.unix_seconds("_t") / 3600), F.lit(24)).cast("double"))
        .withColumn("reading_date", utc_date(F.col("_t")))
        .fillna({"speed": 0.0})
    )


def category_indexer() -> StringIndexer:
    """Numbers the values of all categorical columns in one pass."""
    return StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")


def congestion_pipeline(indexer, num_trees: int = 40, max_depth: int = 10, seed: int = 7, max_bins: int = 32) -> Pipeline:
    """The stages after and with ``indexer``; ``max_bins`` must exceed the number of values of every categorical column."""
    label = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="error")
    assembler = VectorAssembler(
        inputCols=NUMERIC + [f"{c}_idx" for c in CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed
    )
    return Pipeline(stages=[indexer, label, assembler, forest])


def train_congestion_model(clean: DataFrame, split_date=dt.date(2024, 3, 25), **params) -> PipelineModel:
    rows = congestion_features(clean)
    train = rows.filter(F.col("reading_date") < F.lit(str(split_date)).cast("date"))
    indexer = category_indexer().fit(train)
    # One more bin than values, for those that first occur in later readings.
    max_bins = max(32, *(len(values) + 1 for values in indexer.labelsArray))
    return congestion_pipeline(indexer, max_bins=max_bins, **params).fit(train)


def score_congestion(model: PipelineModel, clean: DataFrame, split_date=dt.date(2024, 3, 25)) -> DataFrame:
    """``vehicle_id, timestamp, actual, predicted`` for readings on or after ``split_date``."""
    rows = congestion_features(clean).filter(F.col("reading_date") >= F.lit(str(split_date)).cast("date"))
    labels = model.stages[1].labels
    scored = model.transform(rows)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored).select(
        "vehicle_id", "timestamp", F.col("label_text").alias("actual"), "predicted"
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: scored rows, correct predictions and their share."""
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), 1).otherwise(0)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("scored"))


def congestion_level_classifier(clean: DataFrame, model_path: str, split_date=dt.date(2024, 3, 25), **params) -> DataFrame:
    """Train, save the model to ``model_path``, write the scored rows and the accuracy beside it and return the rows."""
    model = train_congestion_model(clean, split_date, **params)
    model.write().overwrite().save(model_path)
    score_congestion(model, clean, split_date).write.mode("overwrite").parquet(model_path + "_scored")
    scored = clean.sparkSession.read.parquet(model_path + "_scored")
    acc = accuracy(scored)
    acc.write.mode("overwrite").json(model_path + "_accuracy")
    log.info("congestion classifier accuracy written to %s_accuracy", model_path)
    return scored
