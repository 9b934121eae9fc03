import json

from pyspark.sql import functions as F

from fleetlens.plans.publish import publish_readings

from conftest import reading, topic_frame


def file_rows(spark, contents):
    rows = [(f"f{i}.json", f"2024-03-0{i + 1} 00:00:00", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_path string, m string, content string").select(
        "file_path", F.to_timestamp("m").alias("modified_at"), "content"
    )


def sample_contents():
    a = reading("A1", "2024-03-01 08:00:00", "Car", 10.5, extra_field=1)
    b = reading("A2", "2024-03-01 08:01:00", "Bus", 1e2)
    whole = json.dumps([a, b], indent=2)
    return [
        whole,  # complete, pretty-printed
        "\ufeff" + json.dumps([a]),  # byte-order mark
        json.dumps([a, b, a])[:-40],  # cut short inside the third element
        "[]",
        '{"not": "an array"}',
        "",
    ]


def test_publish_numbers_after_topic_end_and_round_trips(spark, scratch_dir):
    df = file_rows(spark, sample_contents())
    topic = topic_frame(spark, [b"{}", b"{}"], partition=0, first_offset=7).unionByName(
        topic_frame(spark, [b"{}"], partition=1, first_offset=3)
    )
    msgs = publish_readings(df, topic, scratch_dir + "/topic", partitions=2)
    rows = msgs.collect()
    assert len(rows) == 5
    assert all(r.key is None and r.topic == "sensor_data" for r in rows)
    for p in (0, 1):
        offs = sorted(r.offset for r in rows if r.partition == p)
        start = {0: 9, 1: 4}[p]
        assert offs == list(range(start, start + len(offs)))
    decoded = [json.loads(r.value) for r in rows]
    assert sorted(d["vehicle_id"] for d in decoded) == ["A1", "A1", "A1", "A2", "A2"]
    assert any(d.get("extra_field") == 1 for d in decoded)
    assert all("alerts" in d and d["alerts"] is None for d in decoded)
