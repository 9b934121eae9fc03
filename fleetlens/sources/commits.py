"""Committed consumer positions: the next offset a group will read per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schema import DEFAULT_TOPIC


def latest_commits(commits: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per group and partition, the latest commit: greatest committed_at, ties to the greater offset.

    A commit that went backwards still counts when it is the latest; repeated
    commit rows change nothing.
    """
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return (
        commits.filter(F.col("topic") == topic)
        .groupBy("group_id", "partition")
        .agg(latest.alias("_c"))
        .select(
            "group_id",
            "partition",
            F.col("_c.committed_offset").alias("committed_offset"),
            F.col("_c.committed_at").alias("committed_at"),
        )
    )
