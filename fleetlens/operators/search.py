"""Searches over the stored serving documents.

Every stored copy counts as the store holds it; nothing is merged. Text
matches are exact and case-sensitive (``high`` does not match ``High``).
Filters on ``index_name`` reach the Parquet scan; top-k searches are planned
as ``TakeOrderedAndProject`` rather than a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import utc_date
from fleetlens.operators.common import ranked
from fleetlens.sources.store import alert_documents, metrics_documents, traffic_documents


def utc_instant(value) -> Column:
    """A search bound as an instant: naive times and text without an offset are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def alerts_by_severity(store: DataFrame, severity: str = "High") -> DataFrame:
    """Stored alert summaries whose severity equals ``severity`` exactly."""
    return alert_documents(store).filter(F.col("severity") == severity).select(
        "doc_id", "type", "severity", "alert_count", "descriptions"
    )


def metrics_by_vehicle_type(store: DataFrame, vehicle_type: str = "Car") -> DataFrame:
    """Stored vehicle metrics whose vehicle type equals ``vehicle_type`` exactly."""
    return metrics_documents(store).filter(F.col("vehicle_type") == vehicle_type).select(
        "doc_id", "vehicle_type", "avg_speed", "avg_trip_duration", "total_trips"
    )


def potential_traffic_jams(
    store: DataFrame, min_speed: float = 20, min_vehicle_count: int = 1, max_speed: float | None = None
) -> DataFrame:
    """Stored road hours with mean speed at or above ``min_speed`` and enough readings.

    This keeps the original search's predicate; ``max_speed`` adds an upper
    bound (both inclusive). A NULL compared field never matches.
    """
    cond = (F.col("avg_speed") >= min_speed) & (F.col("vehicle_count") >= min_vehicle_count)
    if max_speed is not None:
        cond = cond & (F.col("avg_speed") <= max_speed)
    return traffic_documents(store).filter(cond).select(
        "doc_id", "hour", "district", "city", "vehicle_count", "avg_speed"
    )


def busy_roads(store: DataFrame, start_time, end_time, limit: int = 10) -> DataFrame:
    """The stored road hours in ``[start_time, end_time]`` with the most readings."""
    docs = traffic_documents(store).filter(
        F.col("hour").between(utc_instant(start_time), utc_instant(end_time))
    )
    order = [
        F.col("vehicle_count").desc_nulls_last(),
        F.col("hour").asc_nulls_first(),
        F.col("district").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
        F.col("doc_id").asc(),
    ]
    return ranked(docs, order, limit).select(
        F.col("rank").cast("int"), "doc_id", "hour", "district", "city", "vehicle_count", "avg_speed"
    )


def search_traffic_index(index: DataFrame, start_time, end_time, limit: int = 10) -> DataFrame:
    """The busiest road hours in ``[start_time, end_time]`` of the published traffic index.

    The range also bounds the partition column ``hour_date``, so only the
    dates asked for are read.
    """
    start, end = utc_instant(start_time), utc_instant(end_time)
    inside = F.col("hour_date").between(utc_date(start), utc_date(end)) & F.col("hour").between(start, end)
    rows = index.where(inside).select("hour", "road.district", "road.city", "vehicle_count", "avg_speed")
    order = [F.desc("vehicle_count"), *map(F.asc_nulls_first, ("hour", "district", "city"))]
    return ranked(rows, order, limit).select(F.col("rank").cast("int"), *rows.columns)


def top_alert_types(store: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stored alert summaries with the most alerts; a type can appear more than once."""
    order = [
        F.col("alert_count").desc_nulls_last(),
        F.col("type").asc_nulls_first(),
        F.col("severity").asc_nulls_first(),
        F.col("doc_id").asc(),
    ]
    return ranked(alert_documents(store), order, k).select(
        F.col("rank").cast("int"), "doc_id", "type", "severity", "alert_count"
    )


def browse_index(store: DataFrame, index_name: str, limit: int = 10) -> DataFrame:
    """The first page of one index by ``seq_no`` then ``doc_id``, source text unchanged."""
    docs = store.filter(F.col("index_name") == index_name)
    order = [F.col("seq_no").asc(), F.col("doc_id").asc()]
    return ranked(docs, order, limit).select(F.col("rank").cast("int"), "doc_id", "seq_no", "source")


def high_priority_alerts(events: DataFrame, severity: str = "High", limit: int = 10) -> DataFrame:
    """The newest alert events of ``severity`` (exact), by readable reading time."""
    from fleetlens.functions.time import readable_time

    rows = events.filter(F.col("severity") == severity).withColumn(
        "event_time", readable_time(F.col("timestamp"))
    )
    order = [
        F.col("event_time").desc_nulls_last(),
        F.col("vehicle_id").asc_nulls_first(),
        F.col("type").asc_nulls_first(),
        F.col("description").asc_nulls_first(),
    ]
    return ranked(rows, order, limit).select(
        F.col("rank").cast("int"), "vehicle_id", "timestamp", "event_time", "type", "severity", "description"
    )
