from pyspark.sql import functions as F

from fleetlens.operators import activity, cleaning, quality
from fleetlens.schema import READING_FIELDS

from conftest import edge_payloads, topic_frame


def offsets_of(clean, topic):
    """Offsets of the messages whose readings survived (matched on the full reading key)."""
    keyed = cleaning.decode_readings(topic).select("offset", "vehicle_id", "timestamp", "speed_kmph")
    kept = clean.select("vehicle_id", "timestamp", "speed_kmph")
    joined = keyed.join(
        kept,
        keyed.vehicle_id.eqNullSafe(kept.vehicle_id)
        & (keyed.timestamp == kept.timestamp)
        & (keyed.speed_kmph == kept.speed_kmph),
        "left_semi",
    )
    return sorted(r.offset for r in joined.collect())


def test_clean_and_violations_on_edge_fixture(edge_topic):
    clean, violations = cleaning.clean_and_validate(edge_topic, as_of="2024-03-02")
    assert clean.columns == READING_FIELDS + ["processing_date"]
    assert offsets_of(clean, edge_topic) == [0, 2, 3, 4, 7, 9, 10, 11]
    assert offsets_of(violations, edge_topic) == [3, 4, 7, 9]
    assert {str(r.processing_date) for r in clean.select("processing_date").collect()} == {"2024-03-02"}


def test_drop_invalid_keeps_null_fuel(edge_topic):
    clean, _ = cleaning.clean_and_validate(edge_topic, drop_invalid=True)
    assert offsets_of(clean, edge_topic) == [0, 2, 10, 11]


def test_survivor_is_lowest_partition_then_offset(spark):
    from conftest import reading

    import json

    first = json.dumps(reading("V1", "2024-03-01 08:00:00", "Car", 10.0)).encode()
    second = json.dumps(reading("V1", "2024-03-01 08:00:00", "Car", 99.0)).encode()
    topic = topic_frame(spark, [second], partition=1, first_offset=0).unionByName(
        topic_frame(spark, [first], partition=0, first_offset=5)
    )
    clean = cleaning.clean_readings(topic)
    assert [r.speed_kmph for r in clean.collect()] == [10.0]


def test_decode_keeps_siblings_of_mistyped_fields(spark):
    # A made-up reading with a string speed and a fractional fuel level.
    payload = b'{"vehicle_id": "V9", "speed_kmph": "50", "fuel_level_percentage": 12.5, "timestamp": "t", "Vehicle_Type": "Car"}'
    row = cleaning.decode_readings(topic_frame(spark, [payload])).first()
    assert row.vehicle_id == "V9"
    assert row.speed_kmph is None
    assert row.fuel_level_percentage is None
    assert row.timestamp == "t"
    assert row.vehicle_type is None


def test_only_fitting_json_is_decoded(spark):
    # Made-up payloads: strings given as other types, and text that is not exactly one JSON object.
    payloads = {
        b'{"vehicle_id": 5, "speed_kmph": 1, "road": {"city": 7, "district": "D"}}': (None, 1.0, None, "D"),
        b'{"vehicle_id": "A", "speed_kmph": "NaN"}': ("A", None, None, None),
        b'{"vehicle_id": "A"} xyz': (None,) * 4,
        b'{"vehicle_id": "A"},{"vehicle_id": "B"}': (None,) * 4,
        b'{"vehicle_id": "A"}] xyz [': (None,) * 4,
        b"{'vehicle_id': 'A'}": (None,) * 4,
        b'[{"vehicle_id": "A"}]': (None,) * 4,
        b' {"vehicle_id": " A ", "road": 5} ': (" A ", None, None, None),
        b'{"vehicle_id": "\xff"}': (None,) * 4,
        None: (None,) * 4,
    }
    rows = cleaning.decode_readings(topic_frame(spark, list(payloads))).orderBy("offset").select(
        "vehicle_id", "speed_kmph", "road.city", "road.district"
    )
    assert [tuple(r) for r in rows.collect()] == list(payloads.values())


def test_one_alert_that_is_no_object_makes_the_list_null(spark):
    # Made-up readings; a mistyped field inside an alert is NULL alone.
    payloads = [b'{"alerts": [{"type": "T", "severity": 3}]}', b'{"alerts": [{"type": "T"}, 5]}']
    rows = cleaning.decode_readings(topic_frame(spark, payloads)).orderBy("offset").collect()
    assert [(a.type, a.severity) for a in rows[0].alerts] == [("T", None)]
    assert rows[1].alerts is None


def test_later_filters_do_not_parse_again(edge_topic):
    clean = cleaning.clean_readings(edge_topic, fields=["road", "fuel_level_percentage", "coordinates"])
    for result in (
        activity.vehicle_last_known_state(clean),
        activity.vehicle_daily_activity(cleaning.clean_readings(edge_topic, fields=["alerts"])),
        quality.unparseable_timestamps(cleaning.clean_readings(edge_topic, fields=["vehicle_type"])),
        quality.late_arrivals(edge_topic),
    ):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1


def test_violation_counts_has_every_rule(edge_topic):
    clean = cleaning.clean_readings(edge_topic)
    got = {r.rule: r.violations for r in cleaning.violation_counts(clean).collect()}
    assert got == {"speed_negative": 1, "fuel_negative": 1, "fuel_over_100": 1, "passengers_negative": 1}
    empty = cleaning.violation_counts(clean.filter(F.lit(False)))
    assert {r.rule: r.violations for r in empty.collect()} == dict.fromkeys(got, 0)
