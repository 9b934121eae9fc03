"""Every job that judges payloads agrees with a strict JSON parser, and the field profile with a recursive walk."""

import json
from collections import defaultdict

import pytest

from conftest import topic_frame
from fleetlens import jobs
from fleetlens.functions.payload import is_json_value
from fleetlens.operators import cleaning, profile, quality
from fleetlens.streaming.topic_streams import topic_log_records

# Made-up payloads: deliberately broken, doubled and misleading JSON.
PAYLOADS = [
    '{"vehicle_id":"A"}', ' {"vehicle_id":"A"}\n', '{"vehicle_id":"A"} xyz', '{"vehicle_id":"A","speed_kmph":5}],"end":1,"x":[1', "[1][2]",
    '{"vehicle_id":"A","vehicle_id":"B"}', '{"speed_kmph":1,"speed_kmph":2,"vehicle_id":"A"}', '{"vehicle_id":"A"}}', '{"vehicle_id":"A"},"b":{"c":2}',
    "{'vehicle_id':'A'}", '{"vehicle_id":NaN}', '{"vehicle_id":01}', '{"vehicle_id":"A",}', '{"vehicle_id":"\\q"}', '{"vehicle_id":"\t"}', '{"vehicle_id":5}',
    '{"vehicle_id":{"x":1,"x":2}}', "null", "nul", "1", "1,2", '"x"', "[]", "{}", "", " ", "ping", '{"vehicle_id":"A"', '{"vehicle_id":"A"}//c', '1,"v":2', '1],"v":[2', '{"vehicle_id":"\\u00e9"}',
]


def strict(text):
    def refuse(name):
        raise ValueError(name)

    try:
        return True, json.loads(text, parse_constant=refuse)
    except ValueError:
        return False, None


@pytest.fixture(scope="module")
def payloads(spark):
    return topic_frame(spark, [p.encode() for p in PAYLOADS] + [None, b'{"vehicle_id":"\xff"}'])


def test_all_jobs_agree_on_what_is_json(payloads):
    parsed = [strict(p) for p in PAYLOADS] + [(False, None)] * 2
    whole, objects = [ok for ok, _ in parsed], [isinstance(value, dict) for _, value in parsed]
    in_order = lambda df, column: [r[column] for r in df.orderBy("offset").collect()]
    assert in_order(payloads.select("offset", is_json_value("value").alias("ok")), "ok") == whole
    log = topic_log_records(payloads)
    assert in_order(log, "is_json") == whole
    decoded = cleaning.decode_readings(payloads)
    quarantined = {r.offset for r in quality.quarantine_bad_messages(payloads).collect()}
    assert quarantined == {i for i, is_object in enumerate(objects) if not is_object}
    for found in (in_order(log, "vehicle_id"), in_order(decoded, "vehicle_id")):
        for (_, value), vehicle, text in zip(parsed, found, PAYLOADS):
            given = value.get("vehicle_id") if isinstance(value, dict) else None
            # Which of two equal names counts is open.
            assert vehicle in (["A", "B"] if text.count('"vehicle_id"') > 1 else [given if isinstance(given, str) else None]), text


def walk(value, path=""):
    kinds = {dict: "object", list: "list", str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}
    if path:
        yield path, kinds[type(value)]
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from walk(inner, f"{path}.{name}" if path else name)
    if isinstance(value, list):
        for inner in value:
            yield from walk(inner, f"{path}[]")


def test_field_profile_equals_a_recursive_walk(spark, small_dir):
    deep = json.dumps({"a": [[1, 2.0, [{"b": None}]], [], "x", True], "A": {"a.b": {"": 1e3}}, "big": 10**40, "\ud800": 1})
    made_up = topic_frame(spark, [deep.encode(), deep.encode(), b'{"a": 1}', b'{"a": 1} x', b"[1]", None])
    real = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    for messages in (made_up, real):
        expected = defaultdict(list)
        for r in messages.collect():
            try:
                value = json.loads(bytes(r.value or b"").decode())
            except ValueError:
                continue
            if isinstance(value, dict):
                for path, kind in set(walk(value)):
                    expected[r.topic, path.encode("utf-8", "replace").decode(), kind].append(r.timestamp)
        found = profile.payload_fields(messages).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: (len(v), min(v), max(v)) for k, v in expected.items()}
        assert len(found) == len(expected) > 8


def test_field_profile_job_names_its_sources(spark, small_dir):
    assert {r.source for r in jobs.payload_field_profile(spark, small_dir).select("source").distinct().collect()} == {"sensor_messages", "topic_messages"}


def test_browse_index_gives_the_first_page(spark, small_dir):
    stored = [r for r in jobs.store(spark, small_dir).collect() if r.index_name == "traffic_df"]
    page = sorted(stored, key=lambda r: (r.seq_no, r.doc_id))[:10]
    assert [tuple(r) for r in jobs.browse_index(spark, small_dir).collect()] == [(i, r.doc_id, r.seq_no, r.source) for i, r in enumerate(page, 1)]
