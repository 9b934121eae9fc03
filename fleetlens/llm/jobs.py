"""One job per operator over the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import (
    alignment,
    decontaminate,
    divergence,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    passages,
    personal_data,
    quality,
    simhash,
    toxicity,
    warc,
)
from fleetlens.llm.common import table


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_report(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as archives and read back, repeated payloads stored once."""
    return warc.archive_report(table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is accepted."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return passages.repeat_report(table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predict_languages(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names."""
    return licenses.license_report(table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.align_tokenizers(table(spark, data_dir, "documents"))
