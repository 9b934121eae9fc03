"""How the sources of each language differ in their words.

Equal texts of a language are brought together and tokenized once, whatever
the number of their copies; each source then counts their terms as often as
it has them. Sources are compared over the terms that both have. All others
follow from how many terms a source has how often, so no table of every
source by every term is needed.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import stored

LEAST_DOCS = 10
TOP_TERMS = 10
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Bytes of text, or terms, that a task holds before it passes them on.
HELD_BYTES, HELD_TERMS = 1 << 25, 1 << 20
#: ASCII letters in lower case, all other ASCII as a space, the bytes of other characters as they are.
LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def collapse(batches):
    """Equal texts of a language and source among those held at once, as one row with their number."""

    def rows(held):
        return pd.DataFrame([(*key, text, n) for key, (text, n) in held.items()], columns=["lang", "digest", "source", "text", "n"])

    held, size = {}, 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            key = (lang, hashlib.blake2b(text, digest_size=16).digest(), source)
            if key in held:
                held[key][1] += 1
                continue
            held[key] = [text, 1]
            size += len(text) + 200
            if size >= HELD_BYTES:
                yield rows(held)
                held, size = {}, 0
    if held:
        yield rows(held)


def count_terms(batches):
    """Documents and occurrences of each term by language and source, from copies in order of language and digest.

    Texts with the same copies in the same sources share one counter, so a
    text is tokenized and counted once.
    """
    held, size = {}, 0
    last, text, copies = None, b"", Counter()

    def count():
        nonlocal size
        documents, occurrences = held.setdefault((last[0], frozenset(copies.items())), (Counter(), Counter()))
        terms = text.translate(LETTERS).split()
        before = len(occurrences)
        occurrences.update(terms)
        documents.update(dict.fromkeys(terms).keys())  # Both counters then hold their terms in the same order.
        size += len(occurrences) - before + 1

    def rows():
        for (lang, sources), (documents, occurrences) in held.items():
            terms = list(occurrences)
            docs, n = (np.fromiter(counter.values(), np.int64, len(terms)) for counter in (documents, occurrences))
            for source, times in sources:
                yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "docs": docs * times, "n": n * times})

    for batch in batches:
        for lang, digest, source, body, n in batch.itertuples(index=False):
            if (lang, digest) != last:
                if last:
                    count()
                    if size >= HELD_TERMS:
                        yield from rows()
                        held, size = {}, 0
                last, text, copies = (lang, digest), body, Counter()
            copies[source] += n
    if last:
        count()
        yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` (documents with the term) and ``n`` (its occurrences)."""
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    copies = texts.mapInPandas(collapse, "lang string, digest binary, source string, text binary, n long")
    together = copies.repartition("lang", "digest").sortWithinPartitions("lang", "digest")
    counted = together.mapInPandas(count_terms, "lang string, source string, term binary, docs long, n long")
    # Tasks have added up their own counts, so one shuffle by term serves this sum and those over all sources.
    by_term = counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    return by_term.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times, in whole parts of `UNIT`; decimals keep large counts exact."""
    return F.expr(f"1 + (CAST({n} + 2 AS DECIMAL(20, 0)) * {UNIT}) DIV CAST({total} + 2 * {terms} AS DECIMAL(20, 0))")


def difference(p: str | Column, q: str | Column) -> Column:
    """The squared difference of two shares against their sum, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how far each source is from others, and by which terms.

    Terms are runs of letters (any characters but ASCII ones that are no
    letters), with A-Z lower-cased; those in fewer than ``least_docs``
    documents of a language are left out. Part ``pair`` lists every other
    source of the language, part ``term`` the ``top_terms`` terms that the
    source uses more than its language does. Null text, language and source
    count as empty ones. Every row of ``docs`` counts, repeated ones too.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs)
    of_term = Window.partitionBy("lang", "term")
    known = counts.withColumns({"docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term), "leads": F.min("source").over(of_term) == F.col("source")})
    kept = stored(known.where(F.col("docs") >= least_docs).select("lang", "source", "term", "n", "lang_n", "leads"), "kept_terms")

    # One row for each language, and one for each source of it.
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("leads").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("own_terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0)
    # The share of a term that the source lacks; nothing where the language has no terms.
    groups = stored(groups.withColumn("absent", F.when(F.col("terms") > 0, share("0L", "total", "terms"))), "source_totals")

    terms = kept.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
    terms = stored(terms.select("lang", "source", "term", "n", "p", "q"), "term_shares")
    telling = terms.where("n > 0 AND p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference("p", "q").alias("value"))
    return _ranked(telling).where(F.col("rank") <= top_terms).unionByName(_ranked(_pairs(groups, terms)))


def _pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """The difference of every two sources of a language, summed over all its terms."""
    one, other = (groups.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "own_terms", "absent")], "terms") for side in "ab")
    sources = one.join(other.drop("terms"), "lang").where("source_a <> source_b")

    # Terms of one source as if the other lacked them, by how many terms have the same share.
    alike = terms.groupBy("lang", F.col("source").alias("source_a"), "p").agg(F.count("*").alias("times"))
    alone = alike.join(sources, ["lang", "source_a"]).groupBy("lang", "source_a", "source_b").agg(
        F.sum(F.col("times") * difference("p", "absent_b")).alias("alone")
    )
    # What changes for the terms that both have.
    left, right = (terms.select("lang", "term", F.col("source").alias(f"source_{side}"), F.col("p").alias(f"p_{side}")) for side in "ab")
    absent = [groups.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "absent")]) for side in "ab"]
    left, right = left.join(absent[0], ["lang", "source_a"]), right.join(absent[1], ["lang", "source_b"])
    change = difference("p_a", "p_b") - difference("p_a", "absent_b") - difference("absent_a", "p_b") + difference("absent_a", "absent_b")
    shared = left.join(right, ["lang", "term"]).where("source_a < source_b").groupBy("lang", "source_a", "source_b").agg(F.sum(change).alias("shared"))
    both_ways = shared.union(shared.select("lang", "source_b", "source_a", "shared"))

    mirrored = alone.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), F.col("alone").alias("alone_b"))
    keys = ["lang", "source_a", "source_b"]
    found = sources.join(alone, keys, "left").join(mirrored, keys, "left").join(both_ways, keys, "left")
    neither = (F.col("terms") - F.col("own_terms_a") - F.col("own_terms_b")) * difference("absent_a", "absent_b")
    parts = [F.coalesce(c, F.lit(0).cast("long")) for c in (neither, F.col("alone"), F.col("alone_b"), F.col("shared"))]
    return found.select(
        "lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), sum(parts[1:], parts[0]).alias("value")
    )


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))
