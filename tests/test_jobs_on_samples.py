"""Jobs over the sf0.001 sample tables, checked by brute force, round trips or held-out accuracy."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import ml


def test_snapshot_round_trip(spark, small_dir):
    snap = jobs.snapshot_raw(spark, small_dir)
    src = spark.read.parquet(f"{small_dir}/sensor_messages.parquet")
    assert snap.columns == src.columns
    assert snap.exceptAll(src).count() == 0 and src.exceptAll(snap).count() == 0


def test_vehicle_type_spellings_brute_force(spark, small_dir):
    clean = jobs.clean(spark, small_dir, fields=["vehicle_type"])
    raw = Counter(r.vehicle_type for r in clean.collect() if r.vehicle_type is not None)
    got = {r.spelling: (r.normalized, r.readings) for r in jobs.vehicle_type_spellings(spark, small_dir).collect()}
    assert got == {s: (s.strip().casefold(), n) for s, n in raw.items()}


def test_approx_distinct_within_five_percent(spark, small_dir):
    rows = jobs.clean(spark, small_dir, fields=["road"]).collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        key = (r.road.district if r.road else None, r.road.city if r.road else None)
        counts[key] += 1
        if r.vehicle_id is not None:
            exact[key].add(r.vehicle_id)
    got = jobs.approx_distinct_vehicles_per_district(spark, small_dir).collect()
    assert len(got) == len(counts)
    for r in got:
        key = (r.district, r.city)
        assert r.readings == counts[key]
        want = len(exact[key])
        assert abs(r.approx_vehicles - want) <= 0.05 * want


def test_file_topic_reconciliation_brute_force(spark, small_dir):
    readings = jobs.ingest_reading_files(spark, small_dir).collect()
    decoded = {(r.vehicle_id, r.timestamp) for r in jobs.decode_readings(spark, small_dir).collect()}
    want = sorted(
        (r.file_path, r.element_index)
        for r in readings
        if r.vehicle_id is not None and r.timestamp is not None and (r.vehicle_id, r.timestamp) not in decoded
    )
    got = sorted((r.file_path, r.element_index) for r in jobs.file_topic_reconciliation(spark, small_dir).collect())
    assert got == want


def test_publish_round_trip_matches_ingested_elements(spark, small_dir):
    msgs = jobs.publish_readings_to_topic(spark, small_dir).collect()
    elements = jobs.ingest_reading_files(spark, small_dir)
    assert len(msgs) == elements.count()
    ids = Counter(json.loads(m.value).get("vehicle_id") for m in msgs)
    assert ids == Counter(r.vehicle_id for r in elements.select("vehicle_id").collect())


def test_classifier_beats_majority_on_held_out_days(spark, data_root):
    sample = f"{data_root}/sf0.01"
    scored = jobs.congestion_level_classifier(spark, sample)
    acc = ml.accuracy(scored).first()
    majority = scored.groupBy("actual").count().agg(F.max("count")).first()[0] / acc.scored
    assert acc.scored > 0
    assert acc.accuracy >= 0.85 and acc.accuracy > majority


def test_hotspots_cover_every_located_reading(spark, small_dir):
    clusters = jobs.vehicle_hotspot_clusters(spark, small_dir, k=4).collect()
    located = jobs.clean(spark, small_dir, fields=["coordinates"]).filter(
        F.col("coordinates.latitude").isNotNull() & F.col("coordinates.longitude").isNotNull()
    )
    assert sum(r.readings for r in clusters) == located.count()
    assert len(clusters) <= 4


def test_classifier_scores_later_readings_once(spark, scratch_dir):
    row = "('v{0}', '2024-03-{1} 08:00:00', named_struct('congestion_level', '{2}'), {3}, 'Car', named_struct('district', 'd{4}', 'city', 'c'), named_struct('condition', 'clear'))"
    rows = [row.format(i, 20 + i % 10, *(("high", 5) if i % 3 else ("low", 90)), i % 40) for i in range(200)]
    columns = "vehicle_id, timestamp, traffic_status, speed_kmph, vehicle_type, road, weather_condition"
    clean = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t({columns})")
    scored = ml.congestion_level_classifier(clean, f"{scratch_dir}/model", num_trees=3, max_depth=3)
    # The rows are read back, not predicted again.
    assert scored.inputFiles() and all("/model_scored/" in path for path in scored.inputFiles())
    assert {(r.vehicle_id, r.actual, r.predicted) for r in scored.collect()} == {
        (f"v{i}", level, level) for i in range(200) if i % 10 >= 5 for level in ["high" if i % 3 else "low"]
    }
