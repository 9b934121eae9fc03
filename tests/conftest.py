"""Shared fixtures: one local Spark session and small hand-built topics.

Source tables live under the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01 and sf0.1).
"""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from fleetlens.schema import ENVELOPE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .config("spark.fleetlens.outputDir", scratch + "/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)


ARRIVAL = datetime(2024, 3, 2, 0, 0, tzinfo=timezone.utc)


def at(hms: str) -> str:
    return f"2024-03-01 {hms}"


def reading(
    vehicle_id=None,
    timestamp=None,
    vehicle_type=None,
    speed=None,
    road=None,
    eta=None,
    fuel=None,
    passengers=None,
    alerts=None,
    **extra,
) -> dict:
    """A sensor reading with the fields the fixture varies; the rest are fixed values."""
    return {
        "vehicle_id": vehicle_id,
        "owner": {"name": "Test Owner", "license_number": "T-1", "contact_info": {"phone": "0", "email": "t@x"}},
        "speed_kmph": speed,
        "road": None if road is None else {"street": "Main", "district": road[0], "city": road[1]},
        "timestamp": timestamp,
        "vehicle_size": {"length_meters": 4.5, "width_meters": 1.8, "height_meters": 1.5},
        "vehicle_type": vehicle_type,
        "vehicle_classification": "Private",
        "coordinates": {"latitude": 10.5, "longitude": 20.25},
        "engine_status": {"is_running": True, "rpm": 2000, "oil_pressure": "Normal"},
        "fuel_level_percentage": fuel,
        "passenger_count": passengers,
        "internal_temperature_celsius": 21.5,
        "weather_condition": {"temperature_celsius": 15.0, "humidity_percentage": 40.0, "condition": "Clear"},
        "estimated_time_of_arrival": {
            "destination": {"street": "Dest", "district": "South", "city": "Alpha"},
            "eta": eta,
        },
        "traffic_status": {"congestion_level": "Low", "estimated_delay_minutes": 5},
        "alerts": alerts,
        **extra,
    }


def alert(type_, severity, description):
    return {"type": type_, "severity": severity, "description": description, "timestamp": "ignored"}


def edge_payloads() -> list[bytes]:
    """Twelve made-up messages, offsets 0-11, each exercising one cleaning rule."""
    na, nb, sa = ("North", "Alpha"), ("North", "Beta"), ("South", "Alpha")
    rows = [
        reading("V1", at("08:10:00"), "Car", 40.0, na, at("08:40:00"), 50, 2,
                [alert("Speeding", "High", "s1"), alert("Low Fuel", "Low", "f1")]),
        reading("V1", at("08:10:00"), "Car", 90.0, na, at("08:40:00"), 50, 2, [alert("Engine", "High", "e0")]),
        reading("V2", at("08:59:59"), "Car", 20.25, na, at("09:10:00"), 100, 0, [alert("Speeding", "High", "s1")]),
        reading("V3", at("09:00:00"), "Bus", -5.0, na, at("08:59:00"), 0, 10, []),
        reading("V4", at("09:30:00"), "Bus", 45.0, na, None, 101, 5, None),
        reading("V5", at("09:15:00"), "Truck", None, nb, at("09:25:00"), 40, 1, [alert("Engine", "High", "e1")]),
        reading("V6", None, "Truck", 30.0, nb, at("09:25:00"), 40, 1, []),
        reading("V7", "2024-03-01T09:20:00Z", "Truck", 10.0, nb, "2024-03-01T09:50:00Z", None, -1,
                [alert("Engine", "High", None)]),
        None,
        reading(None, at("10:05:00"), None, 60.0, None, None, -1, None, [alert("Speeding", "Low", "s2")]),
        reading("V5", at("09:15:00"), "Truck", 70.0, nb, at("09:25:00"), 0, 1, []),
        reading("V8", "junk", "Van", 15.0, sa, None, None, None, None),
    ]
    out = []
    for r in rows:
        out.append(b"{bad" if r is None else json.dumps(r).encode("utf-8"))
    return out


def topic_frame(spark, payloads, partition: int = 0, first_offset: int = 0, arrival=ARRIVAL):
    rows = [
        (None, p, "sensor_data", partition, first_offset + i, arrival, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.fixture()
def edge_topic(spark):
    return topic_frame(spark, edge_payloads())
