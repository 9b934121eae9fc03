from pyspark.sql import functions as F
from fleetlens.sources.topic import read_topic_stream
from fleetlens.streaming import  topic_streams

from conftest import edge_payloads, topic_frame


def split_topic(spark, folder):
    """Write the edge topic as two file-topic segments; return a writer for the second."""
    topic = topic_frame(spark, edge_payloads())
    topic.filter("offset < 6").write.mode("append").parquet(folder)
    return lambda: topic.filter("offset >= 6").write.mode("append").parquet(folder)


def test_landing_is_exactly_once_across_restarts(spark, scratch_dir):
    folder = scratch_dir + "/topic"
    add_rest = split_topic(spark, folder)
    table, ckpt = scratch_dir + "/landed", scratch_dir + "/ckpt"
    topic_streams.land_messages(read_topic_stream(spark, folder), table, ckpt).awaitTermination()
    assert topic_streams.read_landed(spark, table).count() == 6
    add_rest()
    topic_streams.land_messages(read_topic_stream(spark, folder), table, ckpt).awaitTermination()
    landed = topic_streams.read_landed(spark, table)
    assert sorted(r.offset for r in landed.collect()) == list(range(12))
    # A third run with nothing new adds nothing.
    topic_streams.land_messages(read_topic_stream(spark, folder), table, ckpt).awaitTermination()
    assert topic_streams.read_landed(spark, table).count() == 12


def test_topic_log_marks_json_and_vehicle(spark, scratch_dir):
    folder = scratch_dir + "/topic"
    # Made-up messages: a numeric vehicle id, a list and a bad payload.
    topic_frame(spark, [b'{"vehicle_id": "V1"}', b'{"vehicle_id": 7}', b"[1]", b"{bad", None]).write.parquet(folder)
    topic_streams.consume_topic_log(read_topic_stream(spark, folder), scratch_dir + "/log", scratch_dir + "/c").awaitTermination()
    got = [(r.offset, r.is_json, r.vehicle_id) for r in spark.read.parquet(scratch_dir + "/log").orderBy("offset").collect()]
    assert got == [(0, True, "V1"), (1, True, None), (2, True, None), (3, False, None), (4, False, None)]
