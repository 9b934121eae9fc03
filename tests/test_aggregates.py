from datetime import datetime, timezone

import pytest

from fleetlens.operators import aggregates, cleaning


@pytest.fixture()
def edge_clean(edge_topic):
    return cleaning.clean_readings(edge_topic, as_of="2024-03-02")


def utc(h, m=0):
    return datetime(2024, 3, 1, h, m, tzinfo=timezone.utc)


def test_vehicle_metrics_golden(edge_clean):
    got = {
        r.vehicle_type: (r.avg_speed, r.avg_trip_duration, r.total_trips)
        for r in aggregates.vehicle_metrics(edge_clean).collect()
    }
    assert got == {
        None: (60.0, None, 1),
        "Bus": (20.0, -60.0, 2),
        "Car": (30.13, 1201.0, 2),
        "Truck": (40.0, 1200.0, 2),
        "Van": (15.0, None, 1),
    }


def test_vehicle_metrics_strict_time(edge_clean):
    got = {r.vehicle_type: r.avg_trip_duration for r in aggregates.vehicle_metrics(edge_clean, strict_time=True).collect()}
    assert got["Truck"] == 600.0
    assert got["Car"] == 1201.0


def test_hourly_traffic_golden(edge_clean):
    rows = aggregates.hourly_traffic(edge_clean).collect()
    got = {
        (None if r.hour is None else r.hour.astimezone(timezone.utc), r.district, r.city): (r.vehicle_count, r.avg_speed)
        for r in rows
    }
    assert got == {
        (None, "South", "Alpha"): (1, 15.0),
        (utc(8), "North", "Alpha"): (2, 30.13),
        (utc(9), "North", "Alpha"): (2, 20.0),
        (utc(9), "North", "Beta"): (2, 40.0),
        (utc(10), None, None): (1, 60.0),
    }
    assert len({r.id for r in rows}) == len(rows)


def test_alert_events_and_summary_golden(edge_clean):
    events = aggregates.alert_events(edge_clean)
    assert events.count() == 5
    got = {
        (r.type, r.severity): (r.alert_count, list(r.descriptions))
        for r in aggregates.alert_summary(events).collect()
    }
    assert got == {
        ("Engine", "High"): (1, []),
        ("Low Fuel", "Low"): (1, ["f1"]),
        ("Speeding", "High"): (2, ["s1", "s1"]),
        ("Speeding", "Low"): (1, ["s2"]),
    }


def test_alert_summary_capped(spark):
    rows = [("V", "t", "T", "S", d) for d in ["b", "a", "c", "a", None, "d"]] + [("V", "t", None, None, "z")]
    events = spark.createDataFrame(rows, "vehicle_id string, timestamp string, type string, severity string, description string")
    got = {
        (r.type, r.severity): (r.alert_count, list(r.descriptions), r.description_total)
        for r in aggregates.alert_summary_capped(events, max_descriptions=3).collect()
    }
    assert got == {("T", "S"): (6, ["a", "a", "b"], 5), (None, None): (1, ["z"], 1)}
    full = {(r.type, r.severity): list(r.descriptions) for r in aggregates.alert_summary(events).collect()}
    assert full[("T", "S")] == ["a", "a", "b", "c", "d"]


def test_trip_durations_keep_negatives(edge_clean):
    got = {(r.vehicle_id, r.timestamp): r.trip_duration for r in aggregates.trip_durations(edge_clean).collect()}
    assert got[("V3", "2024-03-01 09:00:00")] == -60
    assert got[("V7", "2024-03-01T09:20:00Z")] == 1800
    assert got[("V8", "junk")] is None
