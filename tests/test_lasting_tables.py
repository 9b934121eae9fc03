"""Jobs that keep a table: a second run replaces it, and a second merge changes nothing."""

import json

from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.operators import aggregates, consumers, store_ops
from fleetlens.workspace import table_dir

from test_store import store_frame


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_second_run_replaces_the_table(spark, small_dir):
    jobs.snapshot_raw(spark, small_dir)
    again = jobs.snapshot_raw(spark, small_dir)
    assert again.count() == jobs.messages(spark, small_dir).count()
    assert spark.read.parquet(table_dir(spark, "raw", small_dir)).count() == again.count()


def test_traffic_index_holds_hourly_traffic_and_prunes_dates(spark, small_dir):
    jobs.publish_traffic_index(spark, small_dir)
    index = jobs.publish_traffic_index(spark, small_dir)
    flat = index.select("hour", "road.district", "road.city", "vehicle_count", "avg_speed", "id")
    assert rows_of(flat) == rows_of(jobs.hourly_traffic(spark, small_dir).select(*flat.columns))
    assert index.where("hour_date <> to_date(date_trunc('day', hour))").isEmpty()
    plan = index.where("hour_date = DATE'2024-03-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour_date" in plan


def test_merged_store_is_a_store_and_a_second_merge_changes_nothing(spark, small_dir):
    merged = jobs.upsert_search_store(spark, small_dir)
    assert merged.columns == ["index_name", "doc_id", "seq_no", "source"]
    assert merged.count() == merged.select("index_name", "doc_id").distinct().count()
    fresh = jobs.load_serving_tables(spark, small_dir)
    assert rows_of(store_ops.upsert_documents(merged, fresh)) == rows_of(merged)
    latest = store_ops.latest_store_documents(merged)
    assert latest.where("copies > 1").isEmpty()
    keyed = jobs.merge_aggregates_into_store(spark, small_dir)
    assert keyed.count() == latest.count()


def test_upsert_replaces_all_copies_of_a_key(spark):
    # Made-up documents: one key in two copies, one left alone, one of another index.
    store = store_frame(spark, [
        ("metrics_index", "a", 1, {"vehicle_type": "Car", "total_trips": 1}),
        ("metrics_index", "b", 4, {"vehicle_type": "Car", "total_trips": 2}),
        ("metrics_index", "7", 2, {"vehicle_type": "Bus", "total_trips": 3.0, "id": 7}),
        ("metrics_index", "c", 3, {"total_trips": 5}),
        ("other", "o", 1, {"x": 1}),
    ])
    fresh = spark.createDataFrame(
        [("metrics_index", 5, '{"vehicle_type":"Car","total_trips":9}'), ("metrics_index", 7, '{"id":7,"total_trips":3,"vehicle_type":"Bus"}')],
        "index_name string, id long, document string",
    )
    got = {(r.doc_id, r.seq_no, json.loads(r.source).get("total_trips")) for r in store_ops.upsert_documents(store, fresh).collect()}
    assert got == {("5", 5, 9), ("7", 2, 3.0), ("c", 3, 5), ("o", 1, None)}


def test_resumed_consumer_reads_nothing_again(spark, small_dir):
    group = "made-up-group"
    assert jobs.resume_consumer_from_commits(spark, small_dir, group).count() > 0
    assert jobs.resume_consumer_from_commits(spark, small_dir, group).count() == 0


def test_document_defects(spark):
    # Made-up documents, each with the defects it should show.
    expected = {
        ("traffic_df", '{"hour":"2024-03-05T09:00:00.000Z","district":"","city":"C"}'): set(),
        ("traffic_df", '{"hour":1709629200,"district":null,"city":"C"}'): {("bad_hour", "hour"), ("missing_key", "district")},
        ("traffic_df", '{"hour":null,"district":"D","city":"C"}'): {("missing_key", "hour")},
        ("traffic_df", "[1]"): {("missing_key", f) for f in ("hour", "district", "city")},
        ("alerts_index", '{"type":"T","severity":"High","alert_count":3,"descriptions":["a",null]}'): {("count_above_list", "alert_count")},
        ("alerts_index", '{"type":"T","severity":"High","alert_count":1,"descriptions":["a","b"]}'): set(),
        ("alerts_index", '{"type":"T","severity":"High","alert_count":1}'): {("count_above_list", "alert_count")},
        ("metrics_index", "{}"): {("missing_key", "vehicle_type")},
        ("other", "{}"): set(),
    }
    docs = spark.createDataFrame(
        [(index, str(i), i, source) for i, (index, source) in enumerate(expected)],
        "index_name string, doc_id string, seq_no long, source string",
    )
    found = [set() for _ in expected]
    for r in store_ops.document_defects(docs).collect():
        found[r.seq_no].add((r.defect, r.field))
    assert found == list(expected.values())


def test_commit_anomalies_compare_with_the_commit_before(spark):
    offsets = [5, 3, 3, 4, 9]
    rows = [("g", "t", 0, o, f"2024-01-0{i + 1} 00:00:00") for i, o in enumerate(offsets)]
    commits = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, at string")
    found = consumers.commit_history_anomalies(commits.withColumn("committed_at", F.to_timestamp("at"))).collect()
    assert sorted((r.position, r.previous_offset, r.anomaly) for r in found) == [(2, 5, "backwards"), (3, 3, "repeat")]


def test_spellings_of_a_type_count_together(spark):
    rows = [("Car", 10.0), (" CAR ", 20.0), ("car", 60.0), ("  ", 1.0), (None, 2.0)]
    clean = spark.createDataFrame(rows, "vehicle_type string, speed_kmph float").withColumns({
        "timestamp": F.lit("2024-03-01 08:00:00"), "estimated_time_of_arrival": F.struct(F.lit("2024-03-01 08:01:00").alias("eta"))
    })
    found = aggregates.vehicle_metrics_normalized_type(clean).collect()
    assert {(r.vehicle_type, r.avg_speed, r.avg_trip_duration, r.total_trips) for r in found} == {
        ("car", 30.0, 60.0, 3), ("", 1.0, 60.0, 1), (None, 2.0, 60.0, 1)
    }
