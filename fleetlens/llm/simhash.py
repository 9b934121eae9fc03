"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every document gets a 64-bit fingerprint of its word shingles. Pairs of
fingerprints within the distance are found by the pigeonring principle: cut
the 64 bits into a ring of equal segments; if two fingerprints differ in at
most ``d`` bits over ``m`` segments, then from some segment on, every chain of
``l`` consecutive segments differs in at most ``l * d / m`` bits. The longest
chain whose budget is zero is a join key, the longer ones prune the pairs it
finds, and the whole ring is the Hamming distance itself. Only distinct
fingerprints are compared, so copies of a text never form pairs.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import giving_back, small_batches, stored, text_key, text_or_empty, without
from fleetlens.llm.graph import connected_components

HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A bit is one if it is set in over half of the XXH64 hashes of the word
    shingles, repeats included. A text of fewer words is one shingle; a text
    without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    starts = [0, *ends]
    spans = zip(starts, ends[size - 1 :])
    count = len(words) - size + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans), np.dtype("<u8"), count
    )
    votes = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        bits = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (long) of every document; a null text has no words."""

    def hashed(batches):
        for rows in batches:
            prints = [fingerprint(text_or_empty(t), shingle) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text_key": rows["text_key"], "fingerprint": np.array(prints, np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    return rows.mapInPandas(giving_back(hashed), f"doc_id {id_type}, text_key long, fingerprint long")


def close_pairs(prints: DataFrame, max_distance: int = 2, segments: int = 16) -> DataFrame:
    """Pairs ``a < b`` of distinct values of ``fingerprint`` that differ in 1 to ``max_distance`` bits.

    ``segments`` must divide 64 and exceed ``max_distance``. With more
    segments the join key grows toward ``64 / max_distance`` bits and each
    fingerprint is sent once per segment.
    """
    if 64 % segments or segments <= max_distance:
        raise ValueError("segments must divide 64 and exceed max_distance")
    width = 64 // segments
    # Per number of bits allowed so far, the longest chain with that budget.
    chains = {length * max_distance // segments: length for length in range(1, segments + 1)}
    ring = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("start")
    )
    turned = F.expr(
        f"shiftleft(fingerprint, start * {width}) | shiftrightunsigned(fingerprint, 64 - start * {width})"
    )
    ring = ring.select("start", turned.alias("turned"))
    key = F.shiftrightunsigned("turned", (64 - chains[0] * width) % 64)
    ring = ring.select("start", key.alias("chain"), "turned")
    left, right = ring.withColumnRenamed("turned", "a"), ring.withColumnRenamed("turned", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.col("a") < F.col("b")
    for budget, length in chains.items():
        if budget:
            within &= F.bit_count(F.shiftrightunsigned(differing, 64 - length * width)) <= budget
    pairs = left.join(right, ["start", "chain"]).where(within)
    back = "shiftrightunsigned({0}, start * {1}) | shiftleft({0}, 64 - start * {1})"
    x, y = F.expr(back.format("a", width)), F.expr(back.format("b", width))
    return pairs.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document itself included. Texts without words share
    fingerprint zero and are linked like any others. Repeated rows give
    repeated rows; a row without ``doc_id`` is labelled with its component's
    smallest id, null if there is none. An empty table gives no rows.
    """
    with small_batches(docs.sparkSession):
        prints = stored(fingerprints(docs, shingle), "fingerprints")
    roots = connected_components(close_pairs(prints, max_distance))
    members = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = members.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest ``doc_id``.

    All columns stay. Where rows repeat that id, each text of the group under
    it stays; rows without an id stay as well.
    """
    found = near_duplicates(docs, shingle, max_distance)
    return without(docs, stored(found.where("doc_id <> component_id").select("doc_id", "text_key"), "near_duplicates"))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """`near_duplicates` over three-word shingles and two bits, fingerprints as 16 hex digits."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")
