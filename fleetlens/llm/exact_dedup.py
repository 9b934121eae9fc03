"""Exact duplicates by recipes: each text as the ordered list of its content-defined chunks.

Texts are cut where a rolling hash of the last 32 bytes is small, so equal
texts are cut alike. Chunk contents travel once, de-duplicated on the map
side, to prove that each identifier stands for one content; from then on a
document is its short list of identifiers, and only these lists are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import BATCH_BYTES, giving_back, join_side, small_batches, stored, text_or_empty

AVERAGE, SHORTEST, LONGEST = 4096, 1024, 32768
ID_BYTES = 16
#: A pseudo-random 32-bit number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """``data`` cut at places that depend on the content around them; no bytes give no chunk."""
    if len(data) <= SHORTEST:
        return [data] if data else []
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8, 16):
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(reach))
    cuts, last = [0], 0
    for at in (*(np.flatnonzero(rolling < 2**32 // AVERAGE) + 1).tolist(), len(data)):
        while at - last > LONGEST:
            last += LONGEST
            cuts.append(last)
        if at - last >= SHORTEST or at == len(data) > last:
            last = at
            cuts.append(last)
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def in_small_batches(batches, described, columns: dict[str, pa.DataType]):
    """The rows that ``described`` makes of each text in UTF-8, after its ``doc_id``, handed on whenever the texts reach `BATCH_BYTES`.

    A task so holds little besides the batch that it reads.
    """
    for batch in batches:
        schema = pa.schema([batch.schema.field("doc_id"), *columns.items()])
        rows, waiting = [], 0
        for place, (doc_id, text) in enumerate(zip(batch["doc_id"], batch["text"]), 1):
            data = text_or_empty(text.as_py()).encode("utf-8", "replace")
            rows += [(doc_id.as_py(), *row) for row in described(data)]
            waiting += len(data)
            if rows and (waiting >= BATCH_BYTES or place == batch.num_rows):
                yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)
                rows, waiting = [], 0


def _pieces(docs: DataFrame, id_bytes: int) -> DataFrame:
    """Each chunk of each document with its identifier."""

    def cut(data):
        digest = hashlib.sha256(data).hexdigest()
        return [(digest, i, xxhash.xxh3_128_digest(c)[:id_bytes], c) for i, c in enumerate(chunks(data))]

    columns = {"text_sha256": pa.string(), "place": pa.int32(), "id": pa.binary(), "content": pa.binary()}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_sha256 string, place int, id binary, content binary"
    return docs.select("doc_id", "text").mapInArrow(giving_back(lambda batches: in_small_batches(batches, cut, columns)), schema)


def _recipes(docs: DataFrame, id_bytes: int) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``recipe``, the ordered identifiers of its chunks."""

    def listed(data):
        return [(hashlib.sha256(data).hexdigest(), [xxhash.xxh3_128_digest(c)[:id_bytes] for c in chunks(data)])]

    columns = {"text_sha256": pa.string(), "recipe": pa.list_(pa.binary())}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_sha256 string, recipe array<binary>"
    return docs.select("doc_id", "text").mapInArrow(giving_back(lambda batches: in_small_batches(batches, listed, columns)), schema)


def exact_duplicates(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null counts as empty. Of equal
    texts that with the largest ``doc_id`` stays, and ``keep_id`` names it.
    Repeated rows count in ``group_size`` and share one verdict. A row
    without ``doc_id`` stays only where no equal text has one.

    Identifiers are the first ``id_bytes`` of a 128-bit hash. Should two
    contents share one, the documents that hold them are told apart by the
    number of the content under its identifier.
    """
    contents = _pieces(docs, id_bytes).select("id", "content").distinct()
    with small_batches(docs.sparkSession):
        recipes = stored(_recipes(docs, id_bytes), "recipes")
        shared = stored(contents.groupBy("id").count().where("count > 1").select("id"), "shared_identifiers")
    if shared.isEmpty():
        recipes = recipes.withColumn("variants", F.lit(None).cast("array<int>"))
    else:
        variants = _variants(_pieces(docs, id_bytes).join(shared, "id", "left_semi"))
        recipes = recipes.join(
            variants.withColumnRenamed("doc_id", "_id").withColumnRenamed("text_sha256", "_sha"),
            F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha")),
            "left",
        ).select("doc_id", "text_sha256", "recipe", "variants")
    recipes = recipes.withColumn("variants", F.coalesce("variants", F.array().cast("array<int>")))
    groups = recipes.groupBy("recipe", "variants").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return recipes.join(groups, ["recipe", "variants"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def _variants(pieces: DataFrame) -> DataFrame:
    """Per document the numbers of its contents among those under the same identifier, in order."""
    numbered = pieces.select("id", "content").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("id").orderBy("content"))
    )
    placed = pieces.join(numbered, ["id", "content"]).select("doc_id", "text_sha256", "place", "variant").distinct()
    return placed.groupBy("doc_id", "text_sha256").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "variant"))), lambda x: x["variant"]).alias("variants")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest ``doc_id``; all columns stay.

    Rows without ``doc_id`` stay. Only a table that repeats a ``doc_id``
    pays for a shuffle of its texts.
    """
    found = stored(exact_duplicates(docs).select("doc_id", "kept", "text_sha256"), "exact_duplicates")
    # A text's digest stands for it here: the verdict holds for this text under this id alone.
    judged = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    copies = join_side(stored(found.where("NOT kept").select(F.col("doc_id").alias("_copy_id"), F.col("text_sha256").alias("_copy")), "exact_copies"))
    kept = judged.join(copies, (F.col("doc_id") == F.col("_copy_id")) & (F.col("_digest") == F.col("_copy")), "left_anti").drop("_digest")
    repeated = found.where("kept AND doc_id IS NOT NULL").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    # Null and empty texts are equal, and rows without an id are not one document.
    again = kept.where("doc_id IS NOT NULL").withColumn("_text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "_text"])
    return again.drop("_text").unionByName(kept.where("doc_id IS NULL"))
