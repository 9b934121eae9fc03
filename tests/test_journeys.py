"""Routes, arrivals, incidents and forecasts against plain Python, on small made-up readings and the sample tables."""

import datetime as dt
import heapq
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import activity, cleaning, forecast, journeys

PLACES = [("A", "X"), ("B", "X"), ("A", "Y"), ("C", "Z"), (None, "X")]
EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def made_up_readings(spark, n=600, seed=4):
    """Made-up clean readings of few vehicles over three days, with ties, unreadable times and missing places."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        minute = int(rng.choice([rng.integers(0, 4320), 1439, 1440, 1500]))
        text = (EPOCH + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
        time = rng.choice([text, text.replace(" ", "T") + "Z", "junk"], p=[0.8, 0.17, 0.03])
        eta = (EPOCH + dt.timedelta(minutes=minute + int(rng.integers(0, 200)))).strftime("%Y-%m-%d %H:%M:%S")
        place, goal = (PLACES[i] for i in rng.integers(0, len(PLACES), 2))
        rows.append((str(rng.choice(["v1", "v2", "v3"])) if rng.random() > 0.02 else None, str(time), 50.0, ("s", *place), (("s", *goal), eta if rng.random() > 0.05 else None)))
    road = "struct<street: string, district: string, city: string>"
    schema = f"vehicle_id string, timestamp string, speed_kmph float, road {road}, estimated_time_of_arrival struct<destination: {road}, eta: string>"
    return spark.createDataFrame(rows, schema).dropDuplicates(["vehicle_id", "timestamp"])


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(made_up_readings(spark).collect())


def instant(text):
    try:
        return dt.datetime.fromisoformat((text or "").replace("Z", "")).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def brute_legs(rows, gap):
    legs, by_vehicle = defaultdict(list), defaultdict(list)
    for r in rows:
        if r.vehicle_id and instant(r.timestamp) and r.road and r.road.district and r.road.city:
            by_vehicle[r.vehicle_id].append((instant(r.timestamp), r.timestamp, (r.road.district, r.road.city)))
    for seen in by_vehicle.values():
        seen.sort()
        for (t, _, a), (u, _, b) in zip(seen, seen[1:]):
            if a != b and u - t <= dt.timedelta(minutes=gap):
                legs[a, b].append((u - t).total_seconds() / 60)
    return {k: sum(v) / len(v) for k, v in legs.items()}


def dijkstra(legs, start):
    done, waiting = {}, [(0.0, start)]
    while waiting:
        minutes, place = heapq.heappop(waiting)
        if place not in done:
            done[place] = minutes
            for (a, b), leg in legs.items():
                if a == place:
                    heapq.heappush(waiting, (minutes + leg, b))
    return done


@pytest.mark.parametrize("gap", [30, 180, 2000])
def test_leg_times_equal_brute_force_across_day_borders(readings, gap):
    found = {((r.from_district, r.from_city), (r.district, r.city)): r.minutes for r in journeys.leg_times(readings, gap).collect()}
    assert found == pytest.approx(brute_legs(readings.collect(), gap))


def test_fastest_routes_equal_dijkstra_with_ties_and_unreachable_places(spark):
    # A made-up network: two equally fast ways from a to d, a long chain, and a part that cannot be reached.
    legs = {("a", "b"): 1.0, ("a", "c"): 1.0, ("b", "d"): 2.0, ("c", "d"): 2.0, ("a", "d"): 9.0, ("d", "e"): 1.0, ("e", "f"): 0.0, ("f", "a"): 1.0, ("x", "a"): 1.0, ("x", "y"): 1.0}
    frame = spark.createDataFrame([(a, "T", b, "T", m) for (a, b), m in legs.items()], "from_district string, from_city string, district string, city string, minutes double")
    start = spark.createDataFrame([("a", "T"), ("a", "T")], "district string, city string")
    found = {r.district: r for r in journeys.fastest_routes(frame, start).collect()}
    expected = dijkstra(legs, "a")
    assert {k: r.minutes for k, r in found.items()} == expected
    assert found["a"].previous_district is None
    assert all(expected[r.previous_district] + legs[r.previous_district, k] == r.minutes for k, r in found.items() if k != "a")
    assert journeys.fastest_routes(frame, start.where("false")).isEmpty()


def test_routes_on_sample_readings(spark, small_dir):
    rows = jobs.clean(spark, small_dir, fields=["road"]).collect()
    expected = dijkstra(brute_legs(rows, 180), ("Market", "Oxdale"))
    found = {(r.district, r.city): r.minutes for r in jobs.fastest_district_routes(spark, small_dir).collect()}
    assert found == pytest.approx(expected) and len(found) > 5


@pytest.mark.parametrize("hours", [1, 6])
def test_arrivals_equal_brute_force(readings, hours):
    rows, expected = readings.collect(), {}
    for r in rows:
        goal, t, eta = r.estimated_time_of_arrival.destination, instant(r.timestamp), instant(r.estimated_time_of_arrival.eta)
        if r.vehicle_id and t and eta and goal.district and goal.city:
            later = [
                u for o in rows for u in [instant(o.timestamp)]
                if u and o.vehicle_id == r.vehicle_id and o.road[1:] == goal[1:] and t < u <= t + dt.timedelta(hours=hours)
            ]
            expected[r.vehicle_id, r.timestamp] = (goal.district, goal.city, min(later, default=None) and int((min(later) - eta).total_seconds()))
    found = journeys.arrival_errors(readings, hours).collect()
    assert len(found) == len(expected)
    assert {(r.vehicle_id, r.timestamp): (r.destination_district, r.destination_city, r.error_seconds) for r in found} == expected
    assert any(r.error_seconds is None for r in found) and any(r.error_seconds is not None for r in found)


def test_a_gap_of_exactly_the_limit_is_an_arrival(spark):
    road = "struct<street: string, district: string, city: string>"
    rows = [("v", f"2024-03-01 {t}", ("s", "A", "X"), (("s", "A", "X"), "2024-03-01 07:00:00")) for t in ("06:00:00", "12:00:00", "18:00:01")]
    clean = spark.createDataFrame(rows, f"vehicle_id string, timestamp string, road {road}, estimated_time_of_arrival struct<destination: {road}, eta: string>")
    found = {r.timestamp[11:]: r.error_seconds for r in journeys.arrival_errors(clean, 6).collect()}
    assert found == {"06:00:00": 5 * 3600, "12:00:00": None, "18:00:01": None}


def test_incidents_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    times = [EPOCH + dt.timedelta(minutes=int(m)) for m in rng.integers(1200, 3000, 150)] + [EPOCH + dt.timedelta(minutes=m) for m in (0, 60, 121)]
    severities = [" high", "Medium", "LOW", "odd", None]
    rows = [(str(rng.choice(["v", "w"])), t.strftime("%Y-%m-%d %H:%M:%S"), str(rng.choice(["S", "T"])), severities[rng.integers(5)], "d") for t in times]
    rows += [("v", "junk", "S", "High", "d"), (None, "2024-03-01 00:00:00", "S", "High", "d"), ("v", "2024-03-01 00:00:00", None, "High", "d")]
    events = spark.createDataFrame(rows, "vehicle_id string, timestamp string, type string, severity string, description string")
    order, groups, expected = {"low": 1, "medium": 2, "high": 3}, defaultdict(list), []
    for v, t, kind, severity, _ in rows[:-3]:
        groups[v, kind].append((instant(t), order.get((severity or "").strip().lower(), 0)))
    for key, seen in groups.items():
        incidents = []
        for t, rank in sorted(seen):
            if incidents and t - incidents[-1][-1][0] <= dt.timedelta(hours=1):
                incidents[-1].append((t, rank))
            else:
                incidents.append([(t, rank)])
        names = [None, "Low", "Medium", "High"]
        expected += [(*key, i, x[0][0].timestamp(), x[-1][0].timestamp(), len(x), names[max(r for _, r in x)]) for i, x in enumerate(incidents, 1)]
    found = activity.alert_incidents(events).withColumns({c: F.unix_seconds(c).cast("double") for c in ("start_time", "end_time")})
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_forecast_beats_the_place_mean_and_ignores_later_speeds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.forecast_district_speed(spark, folder).toPandas()
    hours = jobs.hourly_traffic(spark, folder).where("hour IS NOT NULL").toPandas()
    split = dt.datetime(2024, 3, 25)
    train, later = hours[hours.hour < split].copy(), hours[hours.hour >= split]
    assert len(found) == len(later) and found.predicted_speed.notna().all()
    train["total"] = train.avg_speed * train.vehicle_count
    sums = train.groupby(["district", "city"], dropna=False)[["total", "vehicle_count"]].sum()
    mean = (sums.total / sums.vehicle_count).rename("mean").reset_index()
    scored = later.merge(mean, on=["district", "city"], how="left").fillna({"mean": train.total.sum() / train.vehicle_count.sum()})
    scored = scored.merge(found, on=["hour", "district", "city"])
    error = lambda column: ((scored[column] - scored.avg_speed).abs() * scored.vehicle_count).sum()
    assert error("predicted_speed") <= 0.97 * error("mean")


def test_forecast_has_an_answer_for_unseen_places_and_no_data(spark):
    schema = "hour timestamp, district string, city string, vehicle_count long, avg_speed double"
    hour = dt.datetime(2024, 3, 1, 8)
    seen = spark.createDataFrame([(hour, "A", "X", 100, 40.0), (hour, None, None, 100, 60.0), (None, "A", "X", 5, 1.0)], schema)
    asked = spark.createDataFrame([(hour, "A", "X", 1, None), (hour, None, None, 1, None), (hour, "new", "X", 1, None)], schema)
    speeds = {r.district: r.predicted_speed for r in forecast.predict_speed(asked, forecast.fit_speed_model(seen)).collect()}
    assert speeds["A"] < speeds["new"] == 50.0 < speeds[None]
    nothing = forecast.predict_speed(asked, forecast.fit_speed_model(seen.where("false"))).collect()
    assert all(r.predicted_speed == 0 for r in nothing)


def test_shared_readings_can_be_linked_but_name_no_one(spark, edge_topic):
    import hashlib

    clean = cleaning.clean_readings(edge_topic)
    shared = cleaning.without_owners(clean, "made-up secret")
    assert not {"owner", "vehicle_id", "processing_date"} & set(shared.columns)
    expected = {(r.vehicle_id and hashlib.sha256(f"made-up secret\x1f{r.vehicle_id}".encode()).hexdigest(), r.timestamp) for r in clean.collect()}
    assert {(r.vehicle_key, r.timestamp) for r in shared.collect()} == expected
