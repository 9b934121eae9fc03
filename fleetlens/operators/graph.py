"""Rank districts by the traffic heading toward them (PageRank on the flow graph).

Nodes are (district, city) pairs; each clean reading with both its road and
its destination known adds weight 1 to the edge from road to destination.
Ranks solve ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_dangling r(u) / N)``
and are found by power iteration expressed as DataFrame joins. Lineage is
cut with ``checkpoint()`` every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.workspace import ensure_checkpoint_dir


def flow_edges(clean: DataFrame) -> DataFrame:
    """``src_district, src_city, dst_district, dst_city, w``: readings per origin-destination pair."""
    cols = {
        "src_district": F.col("road.district"),
        "src_city": F.col("road.city"),
        "dst_district": F.col("estimated_time_of_arrival.destination.district"),
        "dst_city": F.col("estimated_time_of_arrival.destination.city"),
    }
    rows = clean.select(*[c.alias(n) for n, c in cols.items()]).dropna()
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("w"))


def district_transition_rank(
    clean: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300
) -> DataFrame:
    """``district, city, rank`` with ranks summing to 1."""
    ensure_checkpoint_dir(clean.sparkSession)
    edges = flow_edges(clean).checkpoint()
    src = edges.select(F.col("src_district").alias("district"), F.col("src_city").alias("city"))
    dst = edges.select(F.col("dst_district").alias("district"), F.col("dst_city").alias("city"))
    nodes = src.unionByName(dst).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy(F.col("src_district").alias("district"), F.col("src_city").alias("city")).agg(
        F.sum("w").alias("_W")
    )
    probs = (
        edges.join(
            out_w.withColumnRenamed("district", "src_district").withColumnRenamed("city", "src_city"),
            ["src_district", "src_city"],
        )
        .select("src_district", "src_city", "dst_district", "dst_city", (F.col("w") / F.col("_W")).alias("p"))
        .checkpoint()
    )
    dangling = nodes.join(out_w, ["district", "city"], "left_anti").withColumn("_dangling", F.lit(True))
    node_flags = nodes.join(dangling, ["district", "city"], "left").select(
        "district", "city", F.coalesce("_dangling", F.lit(False)).alias("_dangling")
    ).checkpoint()
    ranks = node_flags.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    base = (1.0 - damping) / n
    mass = 0.0
    if ranks.filter("_dangling").limit(1).count():
        mass = ranks.filter("_dangling").agg(F.sum("rank")).first()[0] or 0.0

    def step(r: DataFrame, dangling_mass: float) -> DataFrame:
        contrib = (
            probs.join(
                r.select(F.col("district").alias("src_district"), F.col("city").alias("src_city"), "rank"),
                ["src_district", "src_city"],
            )
            .groupBy(F.col("dst_district").alias("district"), F.col("dst_city").alias("city"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        spread_mass = damping * dangling_mass / n
        return node_flags.join(contrib, ["district", "city"], "left").select(
            "district",
            "city",
            "_dangling",
            (F.lit(base + spread_mass) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
        )

    for _ in range(max_iter):
        prev = ranks
        # Checkpointing every step keeps the plan from growing with the
        # iteration count; the change and the next dangling mass are two
        # scalars from one aggregate.
        ranks = step(prev, mass).checkpoint()
        stats = (
            ranks.join(prev.select("district", "city", F.col("rank").alias("_prev")), ["district", "city"])
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
                F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank"))), F.lit(0.0)).alias("mass"),
            )
            .first()
        )
        mass = stats.mass
        if stats.delta is not None and stats.delta < tol:
            break
    return ranks.select("district", "city", "rank")
