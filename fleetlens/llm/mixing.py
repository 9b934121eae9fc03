"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots that each take one block of equally many
words. The golden-ratio sequence visits the slots' places on the scale of
cumulative weights so evenly that every stretch of the mix holds the sources
in nearly their target shares. A source fills its slots in order from its own
shuffled documents, laid end to end, and starts over when they are used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import SPACE, WORD, join_side, stored

WEIGHTS = (3, 1, 2)
MIX_PERCENT = 150
MOST_PASSES = 2
BLOCK_WORDS = 1000
SEED = 7
#: Rows that one task puts in order at a time.
BUCKET_ROWS = 1000


def source_targets(sizes: DataFrame) -> DataFrame:
    """``stratum``, ``source``, ``source_size``, ``n_docs`` and ``target`` words of every source.

    Sources in order of their code points, null last, weigh 3, 1, 2 and so on
    again. Together they get 150% of all words. No source gets more than
    twice its own words; what is over goes to the others by weight. With
    sources in order of (limit / weight), those at their limit come first.
    What remains after the first ones, shared by weight among the rest, is
    highest where exactly those at their limit are left out.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("fill", "stratum")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("stratum") % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("stratum", F.row_number().over(by_name) - 1).withColumns(
        {"weight": weight, "most": F.col("source_size") * MOST_PASSES}
    )
    everything = Window.partitionBy()
    sources = sources.withColumn("fill", F.col("most") / F.col("weight")).withColumns({
        "wanted": F.sum("source_size").over(everything) * F.lit(MIX_PERCENT / 100),
        "filled": F.sum("most").over(by_limit) - F.col("most"),
        "open_weight": F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"),
    })
    level = (F.col("wanted") - F.col("filled")) / F.col("open_weight")
    target = F.least(F.col("most").cast("double"), F.max(level).over(everything) * F.col("weight"))
    return sources.select("stratum", "source", "source_size", "n_docs", target.alias("target"))


def _running(rows: DataFrame, order: list[str], value: Column) -> DataFrame:
    """``rows`` with ``start``, the sum of ``value`` over the rows before it in its ``stratum``.

    ``bucket`` must rise with ``order``. Rows are ordered within a bucket
    only, and buckets follow each other by their sums, so a source with a
    third of all rows is spread over many tasks.
    """
    rows = rows.withColumn("_value", value)
    within = Window.partitionBy("stratum", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("stratum", "bucket").agg(F.sum("_value").alias("_sum"))
    offsets = sums.select("stratum", "bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_within", F.sum("_value").over(within) - F.col("_value"))
    joined = placed.join(offsets, ["stratum", "bucket"])
    return joined.withColumn("start", F.col("_before") + F.col("_within")).drop("_value", "_within", "_before", "bucket")


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``slot`` of the mix for the ``turn``-th block of every ``stratum``.

    With ``n`` slots, slot ``i`` visits place ``i * step mod n`` of the
    cumulative weights, ``step / n`` being close to the golden ratio and
    prime to ``n``: each place is visited once. The table is made from the
    places, so no slot has to search for its source.
    """
    blocks = F.ceil(F.round("target") / block_words)
    shares = targets.select("stratum", blocks.alias("blocks")).where("blocks > 0")
    slots = shares.agg(F.sum("blocks")).first()[0] or 1
    step = max(1, round(slots * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, slots) > 1:
        step += 1
    back = pow(step, -1, slots) if slots > 1 else 0
    first = F.sum("blocks").over(Window.orderBy("stratum")) - F.col("blocks")
    runs = shares.select(
        "stratum", "blocks", first.alias("first"), F.explode(F.expr(f"sequence(0L, blocks - 1, {BUCKET_ROWS}L)")).alias("run")
    ).repartition("stratum", "run")
    places = runs.select(
        "stratum", "blocks", F.explode(F.expr(f"sequence(first + run, first + least(run + {BUCKET_ROWS}, blocks) - 1)")).alias("place")
    )
    wide = F.col("place").cast("decimal(19,0)") * F.lit(back).cast("decimal(18,0)")
    visited = places.select("stratum", "blocks", (wide % F.lit(slots).cast("decimal(19,0)")).cast("long").alias("slot"))
    bucket = F.floor(F.col("slot") * (F.col("blocks") / F.lit(slots * BUCKET_ROWS)))
    return _running(visited.withColumn("bucket", bucket), ["slot"], F.lit(1)).select(
        "stratum", F.col("start").alias("turn"), "slot"
    )


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their place and target, and the pieces of them that the mix takes.

    The first table has one row per document: ``doc_id``, ``size`` (words;
    null has none), ``source_size``, ``target``, ``stratum`` and ``start``,
    the place of its first word among its source's shuffled words, besides
    ``source`` and ``text_key`` (a hash of the text). The second
    has one row per piece: ``slot``, ``stratum``, ``start``, ``pass`` (0 for
    the first use of the document), ``first_word`` and ``n_words``. Documents
    without words have no pieces. The same table gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size")), "document_sizes"
    )
    targets = stored(source_targets(sizes), "source_targets")
    facts = join_side(targets.withColumnRenamed("source", "_source"))
    known = sizes.join(facts, F.col("source").eqNullSafe(F.col("_source")))
    mixed = F.xxhash64(F.lit(SEED), "doc_id")
    known = known.withColumns({"mixed": mixed, "bucket": F.pmod(mixed, F.ceil(F.col("n_docs") / BUCKET_ROWS))})
    placed = _running(known, ["mixed", "doc_id", "size", "text_key"], F.col("size"))
    placed = stored(
        placed.select("doc_id", "source", "text_key", "size", "source_size", "target", "stratum", "start"), "document_places"
    )
    total = F.round("target").cast("long")
    uses = placed.where("size > 0").select(
        "stratum", "start", "size", total.alias("total"), "source_size",
        F.explode(F.expr("sequence(0L, CAST(ceil(round(target) / source_size) AS BIGINT))")).alias("pass"),
    )
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    uses = uses.withColumn("begin", begin).where("begin < total")
    uses = uses.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("total")))
    turns = F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")
    parts = uses.select("stratum", "start", "pass", "begin", "end", F.explode(turns).alias("turn"))
    low = F.greatest("begin", F.col("turn") * block_words)
    high = F.least("end", (F.col("turn") + 1) * block_words)
    pieces = parts.join(_schedule(targets, block_words), ["stratum", "turn"]).select(
        "slot", "stratum", "start", "pass", (low - F.col("begin")).alias("first_word"), (high - low).alias("n_words")
    )
    return placed, pieces


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target`` of its source, and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: at most twice its size.
    """
    placed, pieces = mix(docs)
    taken = pieces.groupBy("stratum", "start").agg(F.sum("n_words").alias("taken"))
    taken = taken.withColumn("has_words", F.lit(True))
    return placed.withColumn("has_words", F.col("size") > 0).join(taken, ["stratum", "start", "has_words"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_texts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: the columns of ``docs``, ``text`` cut to one piece, and its ``slot``, ``pass`` and ``first_word``.

    A piece keeps its words and the white space after each. Training reads
    the rows in order of ``slot``. Where ``docs`` has a column of such a name,
    it stays, and that of the mix is called ``mix_slot`` and so on. Only documents that the mix takes appear.
    Rows that repeat a document (id, source and text) each have their own
    pieces; only a table with such rows pays for a shuffle of its texts.
    """
    placed, pieces = mix(docs, block_words)
    document = ["doc_id", "source", "text_key"]
    with_words = placed.where("size > 0").select("stratum", "start", *document, "size")
    if not with_words.groupBy(*document).count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates(["doc_id", "source", "text"])
    own = ["slot", "pass", "first_word", "n_words"]
    lists = pieces.groupBy("stratum", "start").agg(F.collect_list(F.struct(*own)).alias("pieces"))
    taken = with_words.join(lists, ["stratum", "start"]).select(
        *[F.col(c).alias(f"_taken_{c}") for c in (*document, "size", "pieces")]
    )
    same = F.col("doc_id").eqNullSafe(F.col("_taken_doc_id")) & F.col("source").eqNullSafe(F.col("_taken_source"))
    joined = docs.join(taken, same & (F.xxhash64("text") == F.col("_taken_text_key")))
    # A text is split once, however many pieces it is cut into, and not at all if all of them are the whole text.
    is_cut = F.exists("_taken_pieces", lambda p: p["n_words"] < F.col("_taken_size"))
    words = F.when(is_cut, F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), F.lit(0)))
    rows = joined.withColumn("_taken_words", words).select(
        *docs.columns, "_taken_size", "_taken_words", F.explode("_taken_pieces").alias("_taken")
    )
    first, count = (F.col("_taken.first_word") + 1).cast("int"), F.col("_taken.n_words").cast("int")
    text = F.when(count == F.col("_taken_size"), F.col("text")).otherwise(
        F.array_join(F.slice("_taken_words", first, count), "")
    )
    kept = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    taken_names = {c.lower() for c in docs.columns}
    named = [F.col(f"_taken.{c}").alias(f"mix_{c}" if c in taken_names else c) for c in own[:3]]
    return rows.select(*kept, *named)
