"""Benchmark decontamination: find test passages in training texts, with Spark SQL functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import is_small, join_side, sha256_of, stored, text_key, without

#: ASCII characters between words, once A-Z are lower-cased; all others are word characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM = 10


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), lambda w: w != "")


def _hash_at(at: Column, length: int) -> Column:
    """One 64-bit hash of ``length`` words from position ``at`` (from 0) on."""
    return F.xxhash64(*[F.get("words", at + i) for i in range(length)])


def _windows(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` (with ``words``) once for each window of ``length`` words, with its start ``at`` and ``hash``."""
    long_enough = rows.where(F.size("words") >= length)
    starts = long_enough.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at"))
    return starts.withColumn("hash", _hash_at(F.col("at"), length))


def benchmark_ngrams(benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """Each distinct window of the test items: ``length``, ``hash``, ``gram`` (words) and the ``items`` that hold it.

    An item of fewer than ``ngram`` words is one window; one without words has none.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(ngram))
    starts = items.select(
        "item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("at")
    )
    grams = starts.select("item_id", "length", F.slice("words", F.col("at") + 1, F.col("length")).alias("gram"))
    return grams.groupBy("length", "gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def _occurrences(words: DataFrame, grams: DataFrame, length: int) -> DataFrame:
    """Where test n-grams of ``length`` words stand in texts: ``doc_id``, ``text_key``, ``span`` and ``items``."""
    hashed = F.xxhash64(*[F.get("gram", F.lit(i)) for i in range(length)])
    grams, windows = grams.select(hashed.alias("hash"), "gram", "items"), _windows(words, length)
    own = F.slice("words", F.col("at") + 1, length)
    if is_small(grams):
        met = windows.join(F.broadcast(grams), "hash").where(own == F.col("gram"))
    else:
        # Only the words of the window travel, not those of the whole text.
        narrow = windows.select("doc_id", "text_key", "at", "hash", own.alias("own"))
        met = narrow.join(grams, "hash").where("own = gram")
    return met.select("doc_id", "text_key", F.struct(F.col("at"), (F.col("at") + length).alias("end")).alias("span"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """One row per document: what of it also stands in the benchmark.

    A document word is hit if it lies in an occurrence of a test window.
    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items with a
    window in the document), ``items_sha256`` (of their ids, sorted as
    strings and comma-joined) and ``contaminated``. Null texts have no words;
    an item without an id hits words but is not listed; rows that repeat a
    ``doc_id`` with the same text get the same result.

    Windows meet the test n-grams by hash, and the words themselves confirm
    each meeting. The n-grams are broadcast when they are few enough.
    """
    return _contamination(docs, benchmark, ngram).drop("text_key")


def _contamination(docs: DataFrame, benchmark: DataFrame, ngram: int) -> DataFrame:
    """`contamination` with the ``text_key`` of each document."""
    grams = stored(benchmark_ngrams(benchmark, ngram), "benchmark_ngrams")
    words = docs.select("doc_id", text_key().alias("text_key"), normalised_words(F.col("text")).alias("words"))
    lengths = [r.length for r in grams.select("length").distinct().collect()]  # at most ``ngram`` numbers
    hits = [_occurrences(words, grams.where(F.col("length") == n), n) for n in sorted(lengths)]
    counted = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    if hits:
        found = reduce(DataFrame.union, hits).groupBy("doc_id", "text_key").agg(
            F.array_sort(F.collect_set("span")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        found = stored(found.select("doc_id", "text_key", _covered("spans").alias("n_hit"), "items"), "benchmark_hits")
        found = join_side(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_hit", "items"))
        counted = counted.join(
            found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left"
        )
    else:
        counted = counted.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    n_hit, items = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return counted.select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        sha256_of(F.array_join(items, ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _covered(spans: str) -> Column:
    """How many words lie in the union of spans that are sorted by start."""
    return F.expr(
        f"""aggregate({spans}, struct(0 AS end, 0L AS total),
              (done, s) -> struct(greatest(done.end, s.end) AS end,
                                  done.total + greatest(0, s.end - greatest(done.end, s.at)) AS total),
              done -> done.total)"""
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, ngram: int = NGRAM) -> DataFrame:
    """``docs`` without the documents that hold a test window; all columns stay, and so do rows without ``doc_id``."""
    found = _contamination(docs, benchmark, ngram).where("contaminated").select("doc_id", "text_key")
    return without(docs, stored(found, "contaminated"))
