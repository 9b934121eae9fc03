"""Keeping the search store tidy: latest copies, upserts and reconciliation.

Each daily load appended every aggregate again, so a document key has
several copies. All three operations are one ``groupBy`` on the document key
over the union of the inputs, picking a winner with ``min(struct(...))``;
partial aggregation collapses the copies of a hot key inside each map task.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from fleetlens.functions.payload import OBJECT_START, sole_value
from fleetlens.functions.time import readable_time
from fleetlens.schema import ALERTS_INDEX, DOCUMENT_KEYS, METRICS_INDEX, TRAFFIC_INDEX
from fleetlens.sources.store import alert_documents, metrics_documents, traffic_documents

KEY_COLUMNS = ["vehicle_type", "hour", "district", "city", "type", "severity"]


def _null(name: str, dtype: str = "string"):
    return F.lit(None).cast(dtype).alias(name)


def keyed_documents(store: DataFrame) -> DataFrame:
    """All documents of the three indexes on one keyed shape.

    Columns: index_name, the six key columns (unused ones NULL), doc_id,
    seq_no, count, avg_speed.
    """
    metrics = metrics_documents(store).select(
        F.lit(METRICS_INDEX).alias("index_name"),
        "vehicle_type",
        _null("hour", "timestamp"),
        _null("district"),
        _null("city"),
        _null("type"),
        _null("severity"),
        "doc_id",
        "seq_no",
        F.col("total_trips").alias("count"),
        "avg_speed",
    )
    traffic = traffic_documents(store).select(
        F.lit(TRAFFIC_INDEX).alias("index_name"),
        _null("vehicle_type"),
        "hour",
        "district",
        "city",
        _null("type"),
        _null("severity"),
        "doc_id",
        "seq_no",
        F.col("vehicle_count").alias("count"),
        "avg_speed",
    )
    alerts = alert_documents(store).select(
        F.lit(ALERTS_INDEX).alias("index_name"),
        _null("vehicle_type"),
        _null("hour", "timestamp"),
        _null("district"),
        _null("city"),
        "type",
        "severity",
        "doc_id",
        "seq_no",
        F.col("alert_count").alias("count"),
        _null("avg_speed", "double"),
    )
    return metrics.unionByName(traffic).unionByName(alerts)


def _latest(seq_no, doc_id, *payload):
    """Aggregate picking the highest seq_no, ties to the smaller doc_id."""
    return F.min(F.struct((-seq_no).alias("_neg_seq"), doc_id.alias("doc_id"), *payload))


def latest_store_documents(store: DataFrame) -> DataFrame:
    """One row per index and document key: the latest copy and how many copies share the key."""
    docs = keyed_documents(store)
    return (
        docs.groupBy("index_name", *KEY_COLUMNS)
        .agg(
            _latest(F.col("seq_no"), F.col("doc_id"), F.col("seq_no").alias("seq_no")).alias("_w"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("index_name", F.col("_w.doc_id").alias("doc_id"), F.col("_w.seq_no").alias("seq_no"), "copies")
    )


def latest_documents_with_keys(store: DataFrame) -> DataFrame:
    """Latest copy per key with its key columns, count and speed."""
    docs = keyed_documents(store)
    return docs.groupBy("index_name", *KEY_COLUMNS).agg(
        _latest(
            F.col("seq_no"),
            F.col("doc_id"),
            F.col("seq_no").alias("seq_no"),
            F.col("count").alias("count"),
            F.col("avg_speed").alias("avg_speed"),
        ).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
    ).select(
        "index_name",
        *KEY_COLUMNS,
        F.col("_w.doc_id").alias("doc_id"),
        F.col("_w.seq_no").alias("seq_no"),
        F.col("_w.count").alias("count"),
        F.col("_w.avg_speed").alias("avg_speed"),
        "copies",
    )


def fresh_keyed(metrics: DataFrame, traffic: DataFrame, summary: DataFrame) -> DataFrame:
    """Freshly computed aggregates on the keyed shape of the store."""
    m = metrics.select(
        F.lit(METRICS_INDEX).alias("index_name"),
        "vehicle_type",
        _null("hour", "timestamp"),
        _null("district"),
        _null("city"),
        _null("type"),
        _null("severity"),
        F.col("total_trips").alias("count"),
        "avg_speed",
    )
    t = traffic.select(
        F.lit(TRAFFIC_INDEX).alias("index_name"),
        _null("vehicle_type"),
        "hour",
        "district",
        "city",
        _null("type"),
        _null("severity"),
        F.col("vehicle_count").alias("count"),
        "avg_speed",
    )
    a = summary.select(
        F.lit(ALERTS_INDEX).alias("index_name"),
        _null("vehicle_type"),
        _null("hour", "timestamp"),
        _null("district"),
        _null("city"),
        "type",
        "severity",
        F.col("alert_count").alias("count"),
        _null("avg_speed", "double"),
    )
    return m.unionByName(t).unionByName(a)


def merge_aggregates_into_store(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: one row per index and key; fresh rows win, else the latest stored copy.

    ``fresh`` is the output of :func:`fresh_keyed`. Both sides are unioned
    with a priority and reduced by one ``groupBy`` on the key, the
    union-and-pick form of a MERGE.
    """
    stored = keyed_documents(store).select(
        "index_name", *KEY_COLUMNS, F.lit(1).alias("_prio"), (-F.col("seq_no")).alias("_neg_seq"),
        "doc_id", "count", "avg_speed",
    )
    new = fresh.select(
        "index_name", *KEY_COLUMNS, F.lit(0).alias("_prio"), F.lit(0).cast("long").alias("_neg_seq"),
        F.lit("").alias("doc_id"), F.col("count").cast("long").alias("count"), "avg_speed",
    )
    pick = F.min(F.struct("_prio", "_neg_seq", "doc_id", "count", "avg_speed"))
    return (
        stored.unionByName(new)
        .groupBy("index_name", *KEY_COLUMNS)
        .agg(pick.alias("_w"))
        .select(
            "index_name",
            *KEY_COLUMNS,
            F.col("_w.count").alias("count"),
            F.col("_w.avg_speed").alias("avg_speed"),
            (F.col("_w._prio") == 0).alias("fresh"),
        )
    )


def traffic_store_reconciliation(store: DataFrame, traffic: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Every disagreement between the store's latest traffic documents and fresh hourly traffic.

    status: only_store, only_fresh, count_differs, or speed_differs (counts
    equal, speeds differ by more than ``tolerance`` or one is NULL).
    """
    stored = traffic_documents(store).select(
        "hour", "district", "city", F.lit(1).alias("_side"), (-F.col("seq_no")).alias("_neg_seq"),
        "doc_id", F.col("vehicle_count").alias("count"), "avg_speed",
    )
    new = traffic.select(
        "hour", "district", "city", F.lit(0).alias("_side"), F.lit(0).cast("long").alias("_neg_seq"),
        F.lit("").alias("doc_id"), F.col("vehicle_count").alias("count"), "avg_speed",
    )
    both = stored.unionByName(new).groupBy("hour", "district", "city").agg(
        F.min(F.when(F.col("_side") == 1, F.struct("_neg_seq", "doc_id", "count", "avg_speed"))).alias("_s"),
        F.max(F.when(F.col("_side") == 0, F.struct("count", "avg_speed"))).alias("_f"),
    )
    s_count, f_count = F.col("_s.count"), F.col("_f.count")
    s_speed, f_speed = F.col("_s.avg_speed"), F.col("_f.avg_speed")
    speed_differs = (s_speed.isNull() != f_speed.isNull()) | (F.abs(s_speed - f_speed) > tolerance)
    status = (
        F.when(F.col("_f").isNull(), "only_store")
        .when(F.col("_s").isNull(), "only_fresh")
        .when(~s_count.eqNullSafe(f_count), "count_differs")
        .when(F.coalesce(speed_differs, F.lit(False)), "speed_differs")
    )
    return both.select(
        "hour",
        "district",
        "city",
        status.alias("status"),
        s_count.alias("store_count"),
        f_count.alias("fresh_count"),
        s_speed.alias("store_speed"),
        f_speed.alias("fresh_speed"),
    ).filter(F.col("status").isNotNull())


@pandas_udf(BooleanType())
def _same_json(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two documents are equal when parsed: order of fields and spelling of numbers do not count."""
    return pd.Series([a == b or (None not in (a, b) and json.loads(a) == json.loads(b)) for a, b in zip(left, right)])


def _with_keys(store: DataFrame) -> DataFrame:
    """The store's documents with their key columns, those of other indexes NULL."""
    parsed = store.withColumn("_k", F.from_json("source", ", ".join(f"{c} string" for c in KEY_COLUMNS)))
    owners = {field: index for index, fields in DOCUMENT_KEYS.items() for field in fields}
    keys = {c: F.when(F.col("index_name") == owners[c], F.col(f"_k.{c}")) for c in KEY_COLUMNS}
    return parsed.withColumns(keys | {"hour": readable_time(keys["hour"])}).drop("_k")


def upsert_documents(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """The store with ``fresh`` documents (``index_name, id, document``) in place of all copies of their keys.

    Other keys keep their latest copy, and other indexes all documents. A
    replaced document gets the next ``seq_no``; one that is equal and has the
    same id stays as it is, so a second merge of the same documents changes
    nothing.
    """
    columns = ["index_name", "doc_id", "seq_no", "source"]
    next_seq = (store.agg(F.max("seq_no")).first()[0] or 0) + 1
    known = F.col("index_name").isin(*DOCUMENT_KEYS)
    new = fresh.select(
        "index_name", F.col("id").cast("string").alias("doc_id"), F.lit(next_seq).cast("long").alias("seq_no"),
        F.col("document").alias("source"), F.lit(True).alias("_new"),
    )
    both = _with_keys(store.where(known).select(*columns, F.lit(False).alias("_new")).unionByName(new))
    copy = F.struct((-F.col("seq_no")).alias("order"), "doc_id", "seq_no", "source")
    merged = both.groupBy("index_name", *KEY_COLUMNS).agg(
        F.min(F.when(~F.col("_new"), copy)).alias("_stored"), F.min(F.when(F.col("_new"), copy)).alias("_fresh")
    )
    compared = F.when(F.col("_stored.doc_id") == F.col("_fresh.doc_id"), F.col("_stored.source"))
    merged = merged.withColumn("_same", _same_json(compared, F.col("_fresh.source")))
    stays = F.col("_fresh").isNull() | (compared.isNotNull() & F.col("_same"))
    merged = merged.select("index_name", F.when(stays, F.col("_stored")).otherwise(F.col("_fresh")).alias("_w"))
    current = merged.select("index_name", "_w.doc_id", "_w.seq_no", "_w.source")
    return current.unionByName(store.where(~known).select(*columns))


def document_defects(store: DataFrame) -> DataFrame:
    """One row per defect of a stored document: ``index_name, doc_id, defect, field, seq_no``.

    ``missing_key``: a key field is absent or null, as all are when the source
    is no JSON object. ``bad_hour``: an hour that is no readable date-time
    text. ``count_above_list``: more alerts counted than descriptions listed.
    """
    fields = ", ".join(f"{c}: variant" for c in KEY_COLUMNS)
    source = F.when(F.col("source").rlike(OBJECT_START), F.col("source"))
    kind = f"struct<{fields}, alert_count: double, descriptions: array<variant>>"
    docs = store.select("index_name", "doc_id", "seq_no", sole_value(source, kind).alias("_p"))
    single = F.when((F.col("_p.end") == 1) & (F.size("_p.v") == 1), F.col("_p.v"))
    docs = docs.select("index_name", "doc_id", "seq_no", F.inline_outer(single))

    def found(index, condition, defect, field):
        row = F.struct(F.lit(defect).alias("defect"), F.lit(field).alias("field"))
        return F.when((F.col("index_name") == index) & condition, row)

    def missing(field):
        return F.col(field).isNull() | F.is_variant_null(field)

    hour_text = F.when(F.schema_of_variant("hour") == "STRING", F.col("hour").cast("string"))
    listed = F.when(F.col("descriptions").isNull(), 0).otherwise(F.size("descriptions"))
    defects = [found(i, missing(f), "missing_key", f) for i, own in DOCUMENT_KEYS.items() for f in own]
    defects.append(found(TRAFFIC_INDEX, ~missing("hour") & readable_time(hour_text).isNull(), "bad_hour", "hour"))
    defects.append(found(ALERTS_INDEX, F.col("alert_count") > listed, "count_above_list", "alert_count"))
    rows = docs.select("index_name", "doc_id", "seq_no", F.inline(F.array_compact(F.array(*defects))))
    return rows.select("index_name", "doc_id", "defect", "field", "seq_no")
