"""The search store: stored JSON documents of the three serving indexes.

Each row of the store is ``(index_name, doc_id, seq_no, source)``; a later
load has a higher ``seq_no``. Fields are read from ``source`` by name, and a
missing field is NULL. Traffic ``hour`` text is read as an instant (an
offset is honoured; ``Z`` or none means UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import readable_time
from fleetlens.schema import (
    ALERT_SUMMARY_DOC,
    ALERTS_INDEX,
    METRICS_DOC,
    METRICS_INDEX,
    TRAFFIC_DOC,
    TRAFFIC_INDEX,
)

_DOC_SCHEMAS = {
    TRAFFIC_INDEX: TRAFFIC_DOC,
    ALERTS_INDEX: ALERT_SUMMARY_DOC,
    METRICS_INDEX: METRICS_DOC,
}


def index_documents(store: DataFrame, index_name: str) -> DataFrame:
    """Typed documents of one index: ``doc_id, seq_no`` then the document fields."""
    schema = _DOC_SCHEMAS[index_name]
    docs = store.filter(F.col("index_name") == index_name).select(
        "doc_id", "seq_no", F.from_json("source", schema).alias("_d")
    )
    fields = [F.col("_d." + f.name).alias(f.name) for f in schema.fields]
    docs = docs.select("doc_id", "seq_no", *fields)
    if index_name == TRAFFIC_INDEX:
        docs = docs.withColumn("hour", readable_time(F.col("hour")))
    return docs


def traffic_documents(store: DataFrame) -> DataFrame:
    return index_documents(store, TRAFFIC_INDEX)


def alert_documents(store: DataFrame) -> DataFrame:
    return index_documents(store, ALERTS_INDEX)


def metrics_documents(store: DataFrame) -> DataFrame:
    return index_documents(store, METRICS_INDEX)
