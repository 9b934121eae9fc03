"""Passages that repeat across documents, cut from all but the first.

Every window of 50 words is represented by its anchor, the smallest hash of
the 25-word runs in it. Neighbouring windows mostly share an anchor, and equal
windows always do. A count-min sketch, merged from the partitions' counts,
holds in how many documents an anchor stands at most. Only windows with an
anchor that may stand in two documents go on to an exact grouping, so none is
lost. The sketch is a bit map of fixed size; past its capacity it lets more
windows through to the exact step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import join_side, stored, text_or_empty

WINDOW = 50
#: Sketch rows of 2**27 counters; as bits, "two or more", they take 32 MB together.
SKETCH_BITS = 27
SKETCH_ROWS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
FACTOR = 0x5851F42D4C957F2D
#: Makes a second, independent hash of each word from the first.
MIXER = np.uint64(0xFF51AFD7ED558CCD)
BITMAP_BITS = 32768
#: Short texts are hashed together until they have so many words, which spares steps for each text.
BLOCK_WORDS = 1 << 16


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive values, put together from runs of 1, 2, 4 and so on."""
    done, total, power, size = 0, None, hashes, 1
    while True:
        if length & size:
            if total is None:
                total = power
            else:
                shifted = power[done : done + len(total)]
                total = total[: len(shifted)] * np.uint64(pow(FACTOR, size, 2**64)) + shifted
            done += size
        size *= 2
        if size > length:
            return total[: max(0, len(hashes) - length + 1)]
        half = size // 2
        power = power[: max(0, len(power) - half)] * np.uint64(pow(FACTOR, half, 2**64)) + power[half:]


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of the runs of half its length in it."""
    runs = run_hashes(hashes, window // 2)
    width, reach = window - window // 2 + 1, 1
    while reach * 2 <= width:
        runs = np.minimum(runs[:-reach], runs[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(runs[: len(runs) - rest], runs[rest:])


def cells(anchor: np.ndarray, bits: int) -> list[np.ndarray]:
    """The sketch counters of each anchor, one array for each sketch row."""
    return [
        ((anchor * np.uint64(factor)) >> np.uint64(64 - bits)).astype(np.int64) + (row << bits)
        for row, factor in enumerate(SKETCH_ROWS)
    ]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The xxHash of each word, by which language models class words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def split_words(text) -> list[bytes]:
    return text_or_empty(text).encode("utf-8", "replace").split()


def text_blocks(texts: Iterable, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of at least ``window`` words in blocks of about `BLOCK_WORDS` words.

    Each block has the place of every word's text among ``texts``, every
    word's hash, and where the windows start that lie within one text.
    """
    places, sizes, waiting = [], [], []

    def block():
        owner = np.repeat(places, sizes)
        hashes = pd.util.hash_array(np.array(waiting, object), categorize=False)
        for gathered in (places, sizes, waiting):
            gathered.clear()
        return owner, hashes, np.flatnonzero(owner[: len(owner) - window + 1] == owner[window - 1 :])

    for place, text in enumerate(texts):
        words = split_words(text)
        if len(words) >= window:
            places.append(place)
            sizes.append(len(words))
            waiting += words
        del words
        if len(waiting) >= BLOCK_WORDS:
            yield block()
    if waiting:
        yield block()


def _sketch(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """The bit map of sketch counters that reach two documents, at most ``2 ** (bits - 2)`` bytes."""

    def counted(batches):
        for rows in batches:
            for owner, hashes, starts in text_blocks(rows["text"], window):
                owner, anchor = owner[starts], anchors(hashes, window)[starts]
                # Neighbours mostly share an anchor, so few are left to tell apart.
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                once = pd.DataFrame({"text": owner[fresh], "anchor": anchor[fresh]}).drop_duplicates()
                yield pd.DataFrame({"cell": np.concatenate(cells(once["anchor"].to_numpy(), bits)).astype(np.int32)})

    twice = docs.select("text").mapInPandas(counted, "cell int").groupBy("cell").count().where("count > 1")
    spot = F.col("cell") + 1
    blocks = twice.groupBy(F.bitmap_bucket_number(spot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")
    )
    sketch = np.zeros(max(1, (len(SKETCH_ROWS) << bits) // BITMAP_BITS) * BITMAP_BITS // 8, np.uint8)
    for row in blocks.toLocalIterator():
        at = (row.block - 1) * BITMAP_BITS // 8
        sketch[at : at + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return sketch


def _candidates(docs: DataFrame, window: int, bits: int) -> DataFrame:
    """Windows that may stand in two documents: 96 bits of their hash, document, start and end.

    A window that repeats at once, as in one word said over and over, is one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_sketch(docs, window, bits))

    def passed(batches):
        sketch = shared.value
        for rows in batches:
            rows = rows[rows["doc_id"].notna()]
            ids, texts = rows["doc_id"].to_numpy(), rows["text"].to_numpy()
            for owner, hashes, starts in text_blocks(texts, window):
                anchor = anchors(hashes, window)[starts]
                maybe = np.ones(len(anchor), bool)
                for cell in cells(anchor, bits):
                    maybe &= (sketch[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                starts = starts[maybe]
                if not len(starts):
                    continue
                own = run_hashes(hashes, window)[starts].view(np.int64)
                more = run_hashes((hashes ^ (hashes >> np.uint64(29))) * MIXER, window)[starts] >> np.uint64(32)
                fresh = np.ones(len(starts), bool)
                fresh[1:] = (own[1:] != own[:-1]) | (np.diff(starts) > 1)
                firsts = np.flatnonzero(fresh)
                lasts = np.append(firsts[1:], len(starts)) - 1
                held, place = np.unique(owner[starts[firsts]], return_inverse=True)
                begins = np.searchsorted(owner, held)[place]
                keys = np.array([zlib.crc32(text.encode("utf-8", "replace")) for text in texts[held]], np.int64)
                yield pd.DataFrame({
                    "hash": own[firsts],
                    "more": more[firsts].astype(np.uint32).view(np.int32),
                    "doc_id": ids[held][place],
                    "text_key": keys[place],
                    "first": (starts[firsts] - begins).astype(np.int32),
                    "last": (starts[lasts] + window - begins).astype(np.int32),
                })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"hash long, more int, doc_id {id_type}, text_key long, first int, last int"
    return docs.select("doc_id", "text").mapInPandas(passed, schema)


def repeated_spans(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """``doc_id``, ``text_key`` (CRC-32 of the text) and ``spans`` of words that a smaller ``doc_id`` has as well.

    Spans are unions of windows whose words also stand together in a document
    with a smaller id, listed as starts and ends in turn. Documents without
    such words are left out.
    """
    windows = _candidates(docs, window, sketch_bits)
    firsts = windows.groupBy("hash", "more").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("latest"))
    firsts = firsts.where("home < latest").select("hash", "more", "home")
    again = windows.join(firsts, ["hash", "more"]).where("doc_id > home").select("doc_id", "text_key", "first", "last")
    own = Window.partitionBy("doc_id", "text_key").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    apart = again.withColumn("apart", F.when(F.col("first") <= reached, 0).otherwise(1))
    unions = apart.withColumn("union", F.sum("apart").over(own)).groupBy("doc_id", "text_key", "union")
    unions = unions.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    spans = F.array_sort(F.collect_list(F.struct("first", "last")))
    return unions.groupBy("doc_id", "text_key").agg(
        F.flatten(F.transform(spans, lambda s: F.array(s["first"], s["last"]))).alias("spans")
    )


def cut_repeats(docs: DataFrame, window: int = WINDOW, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the words ``kept``, joined by single spaces.

    A word is removed if a window of ``window`` words around it also stands
    in a document with a smaller ``doc_id``. Windows are judged on the texts
    as they came. Null texts have no words; from rows without ``doc_id``
    nothing is removed, and rows that repeat one are no others' repeats.
    """
    found = stored(repeated_spans(docs, window, sketch_bits), "repeated_passages")
    found = join_side(found.withColumnRenamed("doc_id", "_id"))
    matching = (F.col("doc_id") == F.col("_id")) & (F.crc32("text") == F.col("text_key"))

    def cut(batches):
        for rows in batches:
            out = []
            for doc_id, text, spans in zip(rows["doc_id"], rows["text"], rows["spans"]):
                words = split_words(text)
                kept, at = [], 0
                bounds = [] if spans is None else list(spans)
                for first, last in zip(bounds[::2], bounds[1::2]):
                    kept += words[at:first]
                    at = last
                kept += words[at:]
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            frame = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept"])
            yield frame.astype({"doc_id": rows["doc_id"].dtype})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_removed long, kept string"
    return docs.select("doc_id", "text").join(found, matching, "left").select("doc_id", "text", "spans").mapInPandas(
        cut, schema
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """`cut_repeats` with the SHA-256 of the kept words in place of the words."""
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
