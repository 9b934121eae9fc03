"""Traffic kept day by day, its history, versioned tables and the search of the published index."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import aggregates, cleaning, search
from fleetlens.plans import traffic_days
from fleetlens.schema import ENVELOPE_SCHEMA

COLUMNS = traffic_days.TRAFFIC_COLUMNS
FIRST = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_topic(spark, n=500, days=6, seed=6):
    """Made-up messages of few vehicles, so that later copies replace earlier ones, with late, unreadable and broken ones."""
    rng, rows = np.random.default_rng(seed), []
    for offset in range(n):
        arrival = FIRST + dt.timedelta(days=int(rng.choice([0, 1, 2, 4, days - 1])), hours=int(rng.integers(0, 24)))
        taken = arrival - dt.timedelta(hours=int(rng.choice([0, 1, 30, 50])))
        reading = {
            "vehicle_id": str(rng.choice(["v1", "v2", "v3"])),
            "speed_kmph": float(rng.integers(0, 2000)) / 16 if rng.random() > 0.05 else None,
            "timestamp": taken.strftime("%Y-%m-%d %H:00:00") if rng.random() > 0.05 else "junk",
            "road": {"district": str(rng.choice(["A", "B"])), "city": "X"} if rng.random() > 0.1 else None,
        }
        value = json.dumps(reading).encode() if rng.random() > 0.03 else b"ping"
        rows.append((None, value, "sensor_data", int(rng.integers(0, 3)), offset, arrival, 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame(made_up_topic(spark).collect(), ENVELOPE_SCHEMA)


def as_of(topic, day):
    """Hourly traffic over all that had arrived by the end of ``day``, computed whole."""
    arrived = topic.where(F.col("timestamp") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)))
    return aggregates.hourly_traffic(cleaning.clean_readings(arrived, fields=["road"]))


def rows_of(df, columns=COLUMNS):
    return sorted(map(str, df.select(*columns).collect()))


def test_refreshing_every_day_leaves_hourly_traffic_and_other_dates_alone(spark, topic, scratch_dir):
    landed, traffic = f"{scratch_dir}/landed", f"{scratch_dir}/traffic"
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(traffic).rglob("*.parquet")}
    before = {}
    for day in (FIRST.date() + dt.timedelta(days=i) for i in range(6)):
        changed = traffic_days.refresh_traffic_days(topic, landed, traffic, day)
        dates = {r.hour and r.hour.date() for r in changed.collect()}
        whole = as_of(topic, day)
        wanted = [r for r in whole.select(*COLUMNS).collect() if (r.hour and r.hour.date()) in dates]
        assert rows_of(changed) == sorted(map(str, wanted))
        names = {f"hour_date={d or '__HIVE_DEFAULT_PARTITION__'}" for d in dates}
        now = files()
        assert all(now.get(p) == t for p, t in before.items() if p.parent.name not in names)
        before = now
    final = rows_of(aggregates.hourly_traffic(cleaning.clean_readings(topic, fields=["road"])))
    table = traffic_days.read_traffic_days(spark, traffic)
    assert rows_of(table) == final
    traffic_days.refresh_traffic_days(topic, landed, traffic, day)
    assert rows_of(traffic_days.read_traffic_days(spark, traffic)) == final


def test_refresh_reads_only_touched_dates_and_new_messages(spark, topic, scratch_dir):
    landed = f"{scratch_dir}/landed"
    first = traffic_days.land_days(topic, landed, FIRST.date())
    plan = first.where(traffic_days._on_dates("reading_date", [FIRST.date(), None]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_date" in plan and "reading_date" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    # Messages that have landed are not read again: here they are gone from the topic.
    later = topic.where(F.col("timestamp") >= F.lit(FIRST + dt.timedelta(days=1)))
    both = traffic_days.land_days(later, landed, FIRST.date() + dt.timedelta(days=1))
    assert both.count() == traffic_days.land_days(topic, f"{scratch_dir}/again", FIRST.date() + dt.timedelta(days=1)).count()


def test_refresh_on_sample_equals_whole_recomputation(spark, small_dir):
    day = dt.date(2024, 3, 15)
    found = jobs.refresh_traffic_days(spark, small_dir, day)
    dates = {r.hour and r.hour.date() for r in found.collect()}
    whole = as_of(jobs.messages(spark, small_dir), day).select(*COLUMNS).collect()
    assert rows_of(found) == sorted(str(r) for r in whole if (r.hour and r.hour.date()) in dates) and len(dates) > 1


def test_history_gives_every_day_as_it_stood(spark, topic):
    history = traffic_days.traffic_history(topic).collect()
    columns = ["hour", "district", "city", "vehicle_count", "avg_speed"]
    for day in (FIRST.date() + dt.timedelta(days=i) for i in range(6)):
        valid = [r for r in history if r.valid_from <= day and (r.valid_to is None or day <= r.valid_to)]
        assert sorted(str([r[c] for c in columns]) for r in valid) == sorted(str(list(r)) for r in as_of(topic, day).select(*columns).collect())
    # Neighbouring runs of an hour differ, or the hour was gone between them.
    runs = {}
    for r in sorted(history, key=lambda r: r.valid_from):
        last = runs.get((r.hour, r.district, r.city))
        assert last is None or last.valid_to + dt.timedelta(days=1) < r.valid_from or last[5:] != r[5:]
        runs[r.hour, r.district, r.city] = r
    assert any(r.valid_to for r in history)


def test_history_job_keeps_versions(spark, small_dir):
    found = jobs.hourly_traffic_history(spark, small_dir)
    current = found.where("valid_to IS NULL").select("hour", "district", "city", "vehicle_count", "avg_speed")
    assert rows_of(current, current.columns) == rows_of(jobs.hourly_traffic(spark, small_dir), current.columns)


def test_index_search_equals_a_plain_search_and_reads_only_its_dates(spark, small_dir):
    index = jobs.publish_traffic_index(spark, small_dir)
    start, end = "2024-03-04 05:00:00", "2024-03-05 20:00:00"
    found = search.search_traffic_index(index, start, end, 7)
    rows = [r for r in index.collect() if r.hour and dt.datetime(2024, 3, 4, 5) <= r.hour <= dt.datetime(2024, 3, 5, 20)]
    key = lambda r: (-r.vehicle_count, r.hour, r.road.district is not None, r.road.district or "", r.road.city is not None, r.road.city or "")
    assert [(r.hour, r.district, r.city) for r in found.collect()] == [(r.hour, *r.road) for r in sorted(rows, key=key)[:7]]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "(hour_date" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert jobs.search_traffic_index(spark, small_dir).count() == 10
