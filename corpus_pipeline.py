"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mix.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before kept. `run` writes every stage's result to the shared folder and reads
it back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.common import stored, table
from fleetlens.llm.decontaminate import drop_contaminated
from fleetlens.llm.exact_dedup import drop_exact_duplicates
from fleetlens.llm.mixing import mixed_texts
from fleetlens.llm.quality import drop_low_quality
from fleetlens.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds implausible."""
    return drop_low_quality(docs, table(spark, data_dir, "labels"))


def dedup_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits at most."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into the pieces of the training mix, each with its slot."""
    return mixed_texts(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
