import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.keys import key_id
from fleetlens.functions.payload import is_json_value, payload_problem
from fleetlens.functions.time import iso_millis_text, readable_time, strict_time, utc_hour, utc_text


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01 09:00:00", utc(2024, 3, 1, 9)),
        ("2024-03-01T09:00:00Z", utc(2024, 3, 1, 9)),
        ("2024-03-01T09:00:00.123+01:00", utc(2024, 3, 1, 8, 0, 0, 123000)),
        ("2024-03-01 09:00:00.5", utc(2024, 3, 1, 9, 0, 0, 500000)),
        ("2024-03-01 09:00:00-02:30", utc(2024, 3, 1, 11, 30)),
        ("2024-02-30 00:00:00", None),
        ("2024-03-01 24:00:00", None),
        ("2024-03-01T09:00:00.1234567Z", None),
        ("2024-03-01T09:00:00+0100", None),
        ("31/02/2024 25:61", None),
        ("1709650000", None),
        ("unknown", None),
        ("", None),
        (" 2024-03-01 09:00:00", None),
        ("2024-03-01", None),
        (None, None),
    ],
)
def test_readable_time(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        F.unix_micros(readable_time(F.col("t"))).alias("us")
    ).first()
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert row.us == want


def test_strict_time_accepts_only_the_plain_spelling(spark):
    df = spark.createDataFrame(
        [("2024-03-01 09:00:00",), ("2024-03-01T09:00:00Z",), ("2024-03-01 09:00:00.000",), ("2024-13-01 09:00:00",)],
        "t string",
    )
    got = [r.ok for r in df.select(strict_time(F.col("t")).isNotNull().alias("ok")).collect()]
    assert got == [True, False, False, False]


def test_hour_and_text_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = (
            spark.createDataFrame([("2024-03-01T09:59:59.250Z",)], "t string")
            .select(readable_time(F.col("t")).alias("ts"))
            .select(utc_text(utc_hour(F.col("ts"))).alias("h"), iso_millis_text(F.col("ts")).alias("iso"))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == "2024-03-01 09:00:00"
    assert row.iso == "2024-03-01T09:59:59.250Z"


def expected_id(*parts):
    text = "\x1f".join("\x1e" if p is None else p for p in parts)
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def test_key_id_matches_md5_prefix(spark):
    df = spark.createDataFrame([("Car", "x"), (None, "é"), ("Bus", None)], "a string, b string")
    got = [r.id for r in df.select(key_id(F.col("a"), F.col("b")).alias("id")).collect()]
    assert got == [expected_id("Car", "x"), expected_id(None, "é"), expected_id("Bus", None)]


def test_payload_problem_reasons(spark):
    # Made-up payloads, one per kind of defect.
    values = [None, b"", b"\xff\xfe{bad", b"ping", b"   ", b'{"a": 1', b"null", b"[]", b'"s"', b'{"a": 1}', b'  {"a": [1]} ']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [
        (r.reason, r.is_json)
        for r in df.select(payload_problem("value").alias("reason"), is_json_value("value").alias("is_json")).collect()
    ]
    assert got == [
        ("null_value", False),
        ("empty", False),
        ("not_utf8", False),
        ("not_json", False),
        ("not_json", False),
        ("not_json", False),
        ("not_object", True),
        ("not_object", True),
        ("not_object", True),
        (None, True),
        (None, True),
    ]


@pytest.mark.parametrize(
    ("payload", "problem"),
    [
        ('{"vehicle_id":"A"} xyz', "not_json"), ('{"vehicle_id":"A"}{"b":1}', "not_json"), ("{'vehicle_id':'A'}", "not_json"),
        ('1,"v":2', "not_json"), ("1,2", "not_json"), (' {"vehicle_id":"A"}\n', None), ("[1]", "not_object"),
    ],
)
def test_a_payload_is_exactly_one_json_value(spark, payload, problem):
    # Made-up payloads, some deliberately malformed.
    row = spark.createDataFrame([(payload.encode(),)], "value binary").select(payload_problem("value")).first()
    assert row[0] == problem


def test_a_time_ends_with_its_text(spark):
    row = spark.range(1).select(readable_time(F.lit("2024-03-01 08:00:00\n")), strict_time(F.lit("2024-03-01 08:00:00\n"))).first()
    assert tuple(row) == (None, None)
