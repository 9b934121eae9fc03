import json

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import aggregates, cleaning, search, store_ops
from fleetlens.plans.daily import daily_vehicle_etl
from fleetlens.plans.serving import load_serving_tables

from conftest import reading, topic_frame


@pytest.fixture()
def edge_store(spark, edge_topic, scratch_dir):
    """The edge fixture's aggregates loaded once into a store shaped like index_documents."""
    clean = cleaning.clean_readings(edge_topic, as_of="2024-03-02")
    events = aggregates.alert_events(clean)
    docs = load_serving_tables(
        aggregates.vehicle_metrics(clean),
        aggregates.hourly_traffic(clean),
        aggregates.alert_summary(events),
        events,
        scratch_dir + "/store",
    )
    return docs.select(
        "index_name",
        F.concat(F.lit("d"), F.col("id").cast("string")).alias("doc_id"),
        F.lit(1).cast("long").alias("seq_no"),
        F.col("document").alias("source"),
    )


def test_documents_leave_out_nulls_and_format_hours(edge_store):
    docs = [json.loads(r.source) for r in edge_store.filter("index_name = 'traffic_df'").collect()]
    hours = sorted(d.get("hour", "") for d in docs)
    assert hours == ["", "2024-03-01T08:00:00.000Z", "2024-03-01T09:00:00.000Z", "2024-03-01T09:00:00.000Z", "2024-03-01T10:00:00.000Z"]
    assert any("district" not in d for d in docs)


def test_second_load_changes_nothing(spark, edge_topic, scratch_dir):
    clean = cleaning.clean_readings(edge_topic)
    events = aggregates.alert_events(clean)
    args = (aggregates.vehicle_metrics(clean), aggregates.hourly_traffic(clean), aggregates.alert_summary(events), events)
    first = sorted(map(tuple, load_serving_tables(*args, scratch_dir + "/s").collect()))
    second = sorted(map(tuple, load_serving_tables(*args, scratch_dir + "/s").collect()))
    assert first == second


def test_searches_on_edge_store(edge_store):
    assert sorted(r.type for r in search.alerts_by_severity(edge_store, "High").collect()) == ["Engine", "Speeding"]
    assert search.alerts_by_severity(edge_store, "high").count() == 0
    assert [r.vehicle_type for r in search.metrics_by_vehicle_type(edge_store, "Car").collect()] == ["Car"]
    jams = search.potential_traffic_jams(edge_store).collect()
    assert sorted((r.district, r.vehicle_count) for r in jams if r.district) == [("North", 2), ("North", 2), ("North", 2)]
    assert len(jams) == 4
    busy = search.busy_roads(edge_store, "2024-03-01 08:00:00", "2024-03-01 09:00:00").collect()
    assert [(r.rank, r.hour.hour, r.city) for r in busy] == [(1, 8, "Alpha"), (2, 9, "Alpha"), (3, 9, "Beta")]
    top = search.top_alert_types(edge_store).collect()
    assert [(r.type, r.severity) for r in top] == [
        ("Speeding", "High"),
        ("Engine", "High"),
        ("Low Fuel", "Low"),
        ("Speeding", "Low"),
    ]


def store_frame(spark, docs):
    rows = [(idx, doc_id, seq, json.dumps(src)) for idx, doc_id, seq, src in docs]
    return spark.createDataFrame(rows, "index_name string, doc_id string, seq_no long, source string")


def test_latest_copy_per_key_and_merge(spark):
    # Made-up store copies: the same traffic key spelled with two offsets.
    store = store_frame(
        spark,
        [
            ("traffic_df", "a", 1, {"hour": "2024-03-05T09:00:00.000Z", "district": "D", "city": "C", "vehicle_count": 3, "avg_speed": 10.0}),
            ("traffic_df", "b", 2, {"hour": "2024-03-05T10:00:00.000+01:00", "district": "D", "city": "C", "vehicle_count": 4, "avg_speed": 11.0}),
            ("traffic_df", "c", 2, {"hour": "2024-03-05T09:00:00Z", "district": "D", "city": "C", "vehicle_count": 5, "avg_speed": 12.0}),
            ("metrics_index", "m1", 1, {"vehicle_type": "Car", "total_trips": 3, "avg_speed": 1.0}),
            ("metrics_index", "m2", 1, {"total_trips": 9, "avg_speed": 2.0}),
            ("alerts_index", "x", 1, {"type": "T", "severity": "High", "alert_count": 2, "descriptions": ["a"]}),
            ("other", "o", 1, {}),
        ],
    )
    latest = {(r.index_name, r.doc_id): (r.seq_no, r.copies) for r in store_ops.latest_store_documents(store).collect()}
    assert latest == {("traffic_df", "b"): (2, 3), ("metrics_index", "m1"): (1, 1), ("metrics_index", "m2"): (1, 1), ("alerts_index", "x"): (1, 1)}

    metrics = spark.createDataFrame([("Car", 5.0, 1.0, 7, 1)], "vehicle_type string, avg_speed double, avg_trip_duration double, total_trips long, id long")
    traffic = spark.createDataFrame([], "hour timestamp, district string, city string, vehicle_count long, avg_speed double, id long")
    summary = spark.createDataFrame([("T", "Low", 1, ["z"], 1)], "type string, severity string, alert_count long, descriptions array<string>, id long")
    merged = store_ops.merge_aggregates_into_store(store, store_ops.fresh_keyed(metrics, traffic, summary)).collect()
    got = {(r.index_name, r.vehicle_type, r.type, r.severity): (r["count"], r.fresh) for r in merged if r.index_name != "traffic_df"}
    assert got == {
        ("metrics_index", "Car", None, None): (7, True),
        ("metrics_index", None, None, None): (9, False),
        ("alerts_index", None, "T", "High"): (2, False),
        ("alerts_index", None, "T", "Low"): (1, True),
    }
    traffic_rows = [r for r in merged if r.index_name == "traffic_df"]
    assert [(r["count"], r.fresh) for r in traffic_rows] == [(4, False)]


def test_reconciliation_statuses(spark):
    store = store_frame(
        spark,
        [
            ("traffic_df", "a", 1, {"hour": "2024-03-05T09:00:00.000Z", "district": "D", "city": "C", "vehicle_count": 3, "avg_speed": 10.0}),
            ("traffic_df", "b", 1, {"hour": "2024-03-05T10:00:00.000Z", "district": "D", "city": "C", "vehicle_count": 4, "avg_speed": 11.0}),
            ("traffic_df", "c", 1, {"hour": "2024-03-05T11:00:00.000Z", "district": "D", "city": "C", "vehicle_count": 5, "avg_speed": 12.0}),
            ("traffic_df", "d", 1, {"district": "D", "city": "C", "vehicle_count": 1, "avg_speed": 1.0}),
        ],
    )
    fresh = spark.createDataFrame(
        [
            ("2024-03-05 09:00:00", "D", "C", 3, 10.004),
            ("2024-03-05 10:00:00", "D", "C", 4, 11.01),
            ("2024-03-05 12:00:00", "D", "C", 1, 1.0),
            (None, "D", "C", 2, 1.0),
        ],
        "h string, district string, city string, vehicle_count long, avg_speed double",
    ).select(F.to_timestamp("h").alias("hour"), "district", "city", "vehicle_count", "avg_speed")
    got = {
        (None if r.hour is None else r.hour.hour, r.status)
        for r in store_ops.traffic_store_reconciliation(store, fresh).collect()
    }
    assert got == {(10, "speed_differs"), (11, "only_store"), (12, "only_fresh"), (None, "count_differs")}


def test_busy_roads_bounds_are_utc_in_any_session_zone(spark, edge_store):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = search.busy_roads(edge_store, "2024-03-01 08:00", "2024-03-01 08:59:59").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.district, r.city, r.vehicle_count) for r in rows] == [("North", "Alpha", 2)]


def test_the_daily_batch_counts_rows_without_reading_its_tables_again(spark, scratch_dir):
    # Made up for the test: a reading that comes twice, without alerts or violations, and a message without content.
    payload = json.dumps(reading("A1", "2024-03-01 08:00:00", "Car", 10.5)).encode()
    result = daily_vehicle_etl(topic_frame(spark, [payload, payload, None]), scratch_dir, "2024-03-31")
    counts = {r.table_name: r.row_count for r in result.collect()}
    assert counts == {
        "raw": 3, "clean": 1, "violations": 0, "vehicle_metrics": 1, "hourly_traffic": 1, "alert_events": 0, "alert_summary": 0
    }
    assert counts == {name: spark.read.parquet(f"{scratch_dir}/{name}").count() for name in counts}
    assert "parquet" not in result._jdf.queryExecution().optimizedPlan().toString()
