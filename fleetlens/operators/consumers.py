"""Consumer groups over the topic: lag per partition and resuming from commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.commits import latest_commits
from fleetlens.schema import DEFAULT_TOPIC

# Offsets are counted in blocks of this size: whole blocks above a commit are
# summed from a per-block histogram, only the block holding the commit is
# matched message by message.
OFFSET_BLOCK = 1 << 16


def _pending(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or above each start, per (group_id, partition) of ``starts``.

    ``starts`` has ``group_id, partition, committed_offset`` (NULL counts all).
    """
    block = F.floor(F.col("offset") / F.lit(OFFSET_BLOCK))
    hist = messages.groupBy("partition", block.alias("_blk")).agg(F.count(F.lit(1)).alias("_n"))
    s = starts.withColumn("_start", F.coalesce(F.col("committed_offset"), F.lit(-(1 << 62))))
    s = s.withColumn("_sblk", F.floor(F.col("_start") / F.lit(OFFSET_BLOCK)))
    whole = (
        s.join(hist, "partition")
        .filter(F.col("_blk") > F.col("_sblk"))
        .groupBy("group_id", "partition")
        .agg(F.sum("_n").alias("_whole"))
    )
    edge = (
        s.join(
            messages.select("partition", "offset", block.alias("_sblk")),
            ["partition", "_sblk"],
        )
        .filter(F.col("offset") >= F.col("_start"))
        .groupBy("group_id", "partition")
        .agg(F.count(F.lit(1)).alias("_edge"))
    )
    return (
        s.join(whole, ["group_id", "partition"], "left")
        .join(edge, ["group_id", "partition"], "left")
        .select(
            "group_id",
            "partition",
            (F.coalesce("_whole", F.lit(0)) + F.coalesce("_edge", F.lit(0))).cast("long").alias("pending"),
        )
    )


def consumer_lag_report(messages: DataFrame, commits: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per consumer group and topic partition: latest commit, end offset, pending messages, lag.

    Every group that ever committed is paired with every partition of the
    topic, also one that committed on other topics only; both sides are one
    row per group or partition.
    """
    parts = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    groups = commits.select("group_id").distinct().withColumn("topic", F.lit(topic))
    pairs = groups.join(parts, "topic").drop("topic")
    latest = latest_commits(commits, topic).select("group_id", "partition", "committed_offset")
    with_commit = pairs.join(latest, ["group_id", "partition"], "left")
    pending = _pending(messages, with_commit.select("group_id", "partition", "committed_offset"))
    return with_commit.join(pending, ["group_id", "partition"], "left").select(
        "group_id",
        "partition",
        "committed_offset",
        "end_offset",
        "pending",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
    )


def uncommitted_messages(
    messages: DataFrame, commits: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Messages at or above the group's latest committed offset in their partition.

    A partition without a commit is read from its earliest offset. The start
    table holds one row per partition and is joined as a broadcast.
    """
    starts = latest_commits(commits, topic).filter(F.col("group_id") == group_id).select(
        "partition", F.col("committed_offset").alias("_start")
    )
    return (
        messages.join(F.broadcast(starts), "partition", "left")
        .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .select("partition", "offset", "value")
    )


def next_commits(read: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Commit rows for what was read: per partition, the highest offset read plus one."""
    return read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int"),
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


def commit_history_anomalies(commits: DataFrame) -> DataFrame:
    """Commits below (``backwards``) or at (``repeat``) the offset of the commit just before them.

    The commits of a group, topic and partition are taken by time, then
    offset, and numbered from 1 in ``position``; repeated rows are separate
    commits.
    """
    history = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    offset, previous = F.col("committed_offset"), F.col("previous_offset")
    return (
        commits.select("group_id", "topic", "partition", "committed_at", "committed_offset")
        .withColumns({
            "position": F.row_number().over(history).cast("long"),
            "previous_offset": F.lag("committed_offset").over(history),
        })
        .filter(offset <= previous)
        .select(
            "group_id", "topic", "partition", "position", "committed_at", "committed_offset", "previous_offset",
            F.when(offset < previous, "backwards").otherwise("repeat").alias("anomaly"),
        )
    )
