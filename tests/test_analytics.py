import json
import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import clean_and_validate
from fleetlens.operators.ml import score_congestion, train_congestion_model
from fleetlens.operators import activity, approx, graph, traffic
from fleetlens.operators.cleaning import clean_readings

from conftest import at, reading, topic_frame


def clean_of(spark, readings):
    return clean_readings(topic_frame(spark, [json.dumps(r).encode() for r in readings]))


def brute_trips(times_by_vehicle, gap_minutes):
    out = {}
    for v, times in times_by_vehicle.items():
        trip, last = 0, None
        for t in sorted(times):
            if last is None or (t - last) > timedelta(minutes=gap_minutes):
                trip += 1
            out.setdefault((v, trip), []).append(t)
            last = t
    return {k: (min(ts), max(ts), len(ts)) for k, ts in out.items()}


def test_vehicle_trips_match_brute_force_across_day_buckets(spark):
    rnd = random.Random(5)
    base = datetime(2024, 3, 1, 22, 0)
    times = {"A": [], "B": []}
    rows = []
    for v in times:
        t = base
        for _ in range(40):
            t = t + timedelta(minutes=rnd.choice([5, 10, 30, 31, 45, 200]))
            times[v].append(t)
            rows.append(reading(v, t.strftime("%Y-%m-%d %H:%M:%S"), "Car", 10.0))
    rows.append(reading(None, "2024-03-01 10:00:00", "Car", 1.0))
    rows.append(reading("A", "junk", "Car", 1.0))
    got = {
        (r.vehicle_id, r.trip_no): (r.start_time.replace(tzinfo=None), r.end_time.replace(tzinfo=None), r.readings)
        for r in activity.vehicle_trips(clean_of(spark, rows), gap_minutes=30, bucket_seconds=3 * 3600).collect()
    }
    assert got == brute_trips(times, 30)


def test_last_known_state_ties_to_first_text(spark):
    rows = [
        reading("A", "2024-03-01 09:00:00", "Car", 10.0, fuel=5),
        reading("A", "2024-03-01T09:00:00Z", "Car", 20.0, fuel=50),
        reading("A", "2024-03-01 08:00:00", "Car", 30.0, fuel=1),
        reading("B", "2024-03-01 07:00:00", "Car", 1.0, fuel=None),
    ]
    state = activity.vehicle_last_known_state(clean_of(spark, rows))
    got = {r.vehicle_id: (r.speed_kmph, r.fuel_level_percentage) for r in state.collect()}
    assert got == {"A": (10.0, 5), "B": (1.0, None)}
    assert [r.vehicle_id for r in activity.low_fuel_vehicles(state).collect()] == ["A"]


def test_frequent_descriptions_bounds(spark):
    rnd = random.Random(3)
    words = [f"d{i}" for i in range(3000)]
    heavy = ["hot"] * 400 + ["warm"] * 60
    descs = heavy + [rnd.choice(words) for _ in range(20000)]
    rnd.shuffle(descs)
    events = spark.createDataFrame([(d,) for d in descs] + [(None,)], "description string").repartition(6)
    support, error = 0.002, 0.001
    got = {r.description: r.est_count for r in approx.approx_frequent_alert_descriptions(events, support, error).collect()}
    truth = Counter(descs)
    n = len(descs)
    for d, c in truth.items():
        if c >= support * n:
            assert d in got
    for d, est in got.items():
        assert truth[d] >= (support - error) * n
        assert truth[d] - error * n <= est <= truth[d]


def test_speed_quantile_ranks(spark):
    speeds = [float(i % 97) - 3 for i in range(5000)]
    rows = [reading(f"V{i}", "2024-03-01 08:00:00", "Car", s) for i, s in enumerate(speeds)]
    q = approx.approx_speed_quantiles_by_type(clean_of(spark, rows)).first()
    srt = sorted(speeds)
    n = len(srt)
    for value, frac in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i + 1 for i, s in enumerate(srt) if s == value]
        assert min(abs(r - math.ceil(frac * n)) for r in ranks) <= 0.01 * n


def test_sample_is_reproducible(spark):
    rows = [reading(f"V{i}", "2024-03-01 08:00:00", "Car", 1.0) for i in range(3000)]
    clean = clean_of(spark, rows)
    a = sorted(r.vehicle_id for r in approx.sample_clean_readings(clean, 0.1, 9).collect())
    b = sorted(r.vehicle_id for r in approx.sample_clean_readings(clean.repartition(7), 0.1, 9).collect())
    assert a == b
    assert abs(len(a) - 300) <= 4 * math.sqrt(3000 * 0.1 * 0.9) + 1


def test_transition_rank_matches_power_iteration(spark):
    flows = [("A", "B")] * 3 + [("B", "C")] * 2 + [("C", "A")] + [("A", "A")] + [("B", "D")]
    rows = []
    for i, (src, dst) in enumerate(flows):
        r = reading(f"V{i}", "2024-03-01 08:00:00", "Car", 1.0, road=(src, "X"))
        r["estimated_time_of_arrival"]["destination"] = {"street": "s", "district": dst, "city": "X"}
        rows.append(r)
    got = {r.district: r.rank for r in graph.district_transition_rank(clean_of(spark, rows)).collect()}
    nodes = sorted({n for f in flows for n in f})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d in flows:
        w[idx[s], idx[d]] += 1
    n, d = len(nodes), 0.85
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                contrib += r[u] * w[u] / out[u]
        r = (1 - d) / n + d * (contrib + dangling / n)
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_rolling_speed_skips_missing_hours(spark):
    rows = [
        reading("A", "2024-03-01 08:10:00", "Car", 10.0, road=("D", "C")),
        reading("B", "2024-03-01 09:10:00", "Car", 20.0, road=("D", "C")),
        reading("C", "2024-03-01 11:10:00", "Car", 30.0, road=("D", "C")),
    ]
    got = {r.hour.hour: (r.rolling_readings, r.rolling_avg_speed) for r in traffic.district_rolling_speed(clean_of(spark, rows)).collect()}
    assert got == {8: (1, 10.0), 9: (2, 15.0), 11: (2, 25.0)}


def test_congestion_training_takes_any_number_of_places(spark):
    payloads = [
        json.dumps(reading(f"V{i}", at(f"08:{i % 60:02d}:00"), "Car", float(i % 90), (f"District {i // 2}", "Alpha"))).encode()
        for i in range(600)
    ]
    clean, _ = clean_and_validate(topic_frame(spark, payloads), as_of="2024-03-31")
    model = train_congestion_model(clean, num_trees=2, max_depth=3)
    assert score_congestion(model, clean, "2024-03-01").count() == 600
