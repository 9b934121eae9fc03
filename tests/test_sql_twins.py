"""Spark queries against their DuckDB SQL twins on the sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from fleetlens import jobs
from fleetlens.operators.common import twin_sql

TABLES = ["sensor_messages", "reading_files", "index_documents", "consumer_commits"]


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return round(value.timestamp() * 1_000_000)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_key(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sample_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sample_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "name",
    [
        "vehicle_metrics",
        "hourly_traffic",
        "alert_summary",
        "topic_partition_stats",
        "consumer_lag_report",
        "quarantine_bad_messages",
        "top_alert_types",
        "busy_roads",
        "weather_speed_impact",
        "trip_durations",
        "vehicle_daily_activity",
        "range_violations",
        "late_arrivals",
        "duplicate_payloads",
        "alerts_by_severity",
        "metrics_by_vehicle_type",
        "potential_traffic_jams",
        "resume_consumer_from_commits",
        "alert_daily_trend",
        "top_speeding_vehicles",
        "unparseable_timestamps",
        "engine_off_moving",
        "congestion_delay_by_district",
        "destination_flows",
        "congested_road_hours",
        "busiest_district_per_hour",
        "city_hourly_traffic_rollup",
        "data_quality_report",
        "high_priority_alerts",
        "speed_anomaly_readings",
    ],
)
def test_query_equals_sql_twin(spark, duck, sample_dir, name):
    df = getattr(jobs, name)(spark, sample_dir)
    if name == "range_violations":
        df = df.select("vehicle_id", "timestamp", "speed_kmph", "fuel_level_percentage", "passenger_count")
    got = rows_key(df.collect())
    want = rows_key(duck.execute(twin_sql(name)).fetchall())
    assert len(got) == len(want)
    assert got == want
