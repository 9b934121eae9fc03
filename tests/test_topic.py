import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import consumers, quality
from fleetlens.sources.topic import read_topic, topic_window

from conftest import topic_frame

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_quarantine_lists_only_non_objects(spark):
    # Made-up payloads, one per defect, plus one good object.
    topic = topic_frame(spark, [None, b"", b"\xc3\x28", b'{"vehicle_id": ', b"[]", b'{"speed_kmph": "x"}'])
    got = [(r.offset, r.reason) for r in quality.quarantine_bad_messages(topic).orderBy("offset").collect()]
    assert got == [(0, "null_value"), (1, "empty"), (2, "not_utf8"), (3, "not_json"), (4, "not_object")]


def commits_frame(spark, rows):
    return spark.createDataFrame(
        [(g, "sensor_data", p, o, dt.datetime(2024, 3, d), None) for g, p, o, d in rows],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string",
    )


def brute_lag(messages, commits):
    parts = {}
    for p, o in messages:
        parts.setdefault(p, []).append(o)
    latest = {}
    for g, p, o, d in commits:
        cur = latest.get((g, p))
        if cur is None or (d, o) > cur:
            latest[(g, p)] = (d, o)
    out = {}
    for g in {c[0] for c in commits}:
        for p, offs in parts.items():
            c = latest.get((g, p), (None, None))[1]
            end = max(offs) + 1
            pending = len([o for o in offs if c is None or o >= c])
            out[(g, p)] = (c, end, pending, None if c is None else end - c)
    return out


def test_consumer_lag_matches_brute_force(spark):
    msgs = [(0, o) for o in [0, 1, 2, 5, 9]] + [(1, o) for o in [3, 4]] + [(2, 0)]
    topic = spark.createDataFrame(
        [(None, b"{}", "sensor_data", p, o, dt.datetime(2024, 3, 1), 0) for p, o in msgs], ENVELOPE
    )
    commit_rows = [("g1", 0, 2, 1), ("g1", 0, 9, 2), ("g1", 0, 1, 3), ("g1", 0, 1, 3), ("g2", 1, 10, 1), ("g1", 1, 4, 5)]
    got = {
        (r.group_id, r.partition): (r.committed_offset, r.end_offset, r.pending, r.lag_offsets)
        for r in consumers.consumer_lag_report(topic, commits_frame(spark, commit_rows)).collect()
    }
    assert got == brute_lag(msgs, commit_rows)


def test_resume_reads_uncommitted_then_nothing(spark):
    topic = spark.createDataFrame(
        [(None, b"x", "sensor_data", p, o, dt.datetime(2024, 3, 1), 0) for p, o in [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]],
        ENVELOPE,
    )
    commits = commits_frame(spark, [("vehicle_consumer", 0, 2, 1), ("other", 1, 1, 1)])
    read = consumers.uncommitted_messages(topic, commits, "vehicle_consumer")
    assert sorted((r.partition, r.offset) for r in read.collect()) == [(0, 2), (1, 0), (1, 1)]
    new = consumers.next_commits(read, "vehicle_consumer")
    again = consumers.uncommitted_messages(topic, commits.unionByName(new), "vehicle_consumer")
    assert again.count() == 0


def test_partition_stats_and_duplicates(spark):
    rows = [(0, 0, b"a"), (0, 3, b"a"), (0, 4, None), (1, 7, b"a"), (1, 8, b"b")]
    topic = spark.createDataFrame(
        [(None, v, "sensor_data", p, o, dt.datetime(2024, 3, 1, o), 0) for p, o, v in rows],
        ENVELOPE,
    )
    stats = {r.partition: (r.messages, r.min_offset, r.max_offset, r.missing_offsets, r.null_values) for r in quality.topic_partition_stats(topic).collect()}
    assert stats == {0: (3, 0, 4, 2, 1), 1: (2, 7, 8, 0, 0)}
    dups = quality.duplicate_payloads(topic).collect()
    assert [(r.first_partition, r.first_offset, r.copies, r.first_arrival.hour, r.last_arrival.hour) for r in dups] == [(0, 0, 3, 0, 7)]


def test_late_arrivals_floor_seconds(spark):
    payload = b'{"vehicle_id": "V", "timestamp": "2024-03-01T00:00:00.5Z"}'
    topic = spark.createDataFrame(
        [(None, payload, "sensor_data", 0, 0, dt.datetime(2024, 3, 1, 1, 0, 1), 0), (None, payload, "sensor_data", 0, 1, dt.datetime(2024, 3, 1, 0, 30), 0)],
        ENVELOPE,
    )
    got = [(r.offset, r.lag_seconds) for r in quality.late_arrivals(topic, 3600).collect()]
    assert got == [(0, 3600)]


def two_topics(spark):
    """Made-up messages of two topics; arrival days do not rise with the offsets."""
    days = {("a", 0): [1, 5, 3, 9, 4, 12], ("a", 1): [1, 2], ("A", 0): [5, 6], ("b", 0): [4, 20, 4]}
    rows = [
        (None, b"x", topic, partition, 10 + i, dt.datetime(2024, 3, day), 0)
        for (topic, partition), own in days.items()
        for i, day in enumerate(own)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


def places(messages):
    return sorted((r.topic, r.partition, r.offset) for r in messages.collect())


def test_topic_window_by_times_and_offsets(spark):
    held = two_topics(spark)
    got = places(topic_window(held, ["a", "b"], "2024-03-04T00:00:00Z", "2024-03-09T00:00:00Z"))
    assert got == [("a", 0, 11), ("a", 0, 12), ("b", 0, 10)]
    assert len(places(topic_window(held, ["a"]))) == 8
    got = places(topic_window(held, ["a"], "2024-03-04T00:00:00Z", None, {"a": {1: 11}}, {"a": {0: 13}}))
    assert got == [("a", 0, 11), ("a", 0, 12), ("a", 1, 11)]


def test_a_file_topic_gives_only_the_topic_asked_for(spark, tmp_path):
    two_topics(spark).write.parquet(str(tmp_path / "topic"))
    assert places(read_topic(spark, str(tmp_path / "topic"), topic="A")) == [("A", 0, 10), ("A", 0, 11)]
