"""Approximate and sampled answers that stay cheap on very large fleets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_vehicles_per_district(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact readings and a HyperLogLog++ estimate of distinct vehicles per district and city."""
    return clean.groupBy(
        F.col("road.district").alias("district"), F.col("road.city").alias("city")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
    )


def approx_speed_quantiles_by_type(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile speed per vehicle type (rank error at most n/accuracy)."""
    q = F.percentile_approx("speed_kmph", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "vehicle_type",
        "readings",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def sample_clean_readings(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each clean reading kept independently with probability ``fraction``.

    The draw is a hash of the reading key and the seed, so the same seed and
    input give the same sample whatever the partitioning.
    """
    unit = F.pmod(F.xxhash64("vehicle_id", "timestamp", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return clean.filter(unit < F.lit(fraction)).select(
        "vehicle_id",
        "timestamp",
        "vehicle_type",
        "speed_kmph",
        F.col("road.district").alias("district"),
        F.col("road.city").alias("city"),
    )


def _misra_gries(counters: int):
    """Per-partition frequent-items summary (Misra-Gries, merged batch by batch).

    Keeps at most ``2 * counters`` entries; whenever it grows past that, the
    ``counters + 1``-th largest count is subtracted from all and non-positive
    entries are dropped. Every count is then an underestimate by at most
    ``n / (counters + 1)`` for the ``n`` items the partition saw. The
    partition's ``n`` is emitted too, as a row with a NULL description.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["description"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > 2 * counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame(
            {
                "description": [*summary.index.astype(str), None],
                "est_count": [*summary.values.tolist(), seen],
            }
        )

    return run


def approx_frequent_alert_descriptions(
    events: DataFrame, support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Descriptions making up at least ``support`` of all non-NULL descriptions.

    One pass over the events: each partition keeps a bounded Misra-Gries
    summary of about ``2 / error`` counters plus its item count; summaries
    are summed by description and materialised (a few counters per
    partition). An estimate undercounts by at most ``error * N`` and never
    overcounts, so keeping estimates of at least ``(support - error) * N``
    returns every description at or above ``support`` and none below
    ``support - error``.
    """
    from fleetlens.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(events.sparkSession)
    counters = int(math.ceil(1.0 / error))
    described = events.select("description").filter(F.col("description").isNotNull())
    summaries = described.mapInPandas(_misra_gries(counters), "description string, est_count long")
    merged = summaries.groupBy("description").agg(F.sum("est_count").alias("est_count")).checkpoint()
    total = merged.filter(F.col("description").isNull()).select("est_count").first()
    n = 0 if total is None or total[0] is None else total[0]
    return merged.filter(
        F.col("description").isNotNull() & (F.col("est_count") >= F.lit((support - error) * n))
    )
