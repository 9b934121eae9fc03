"""Text quality as perplexity under a language model of trusted documents.

The model is an interpolated modified Kneser-Ney model of word trigrams. Words
are hashed into two million classes, so a trigram is one 64-bit number and the
lowest order is a table of fixed size. Common words get small numbers, which
compress well. All trigrams, those that the model
counts and those that documents ask for, are shuffled once by their middle
word: what the two higher orders need to know about a trigram then lies in one
shard, where the documents' trigrams are joined with the counts. A last
grouping adds up the answers for each document.

Trusted texts are dealt into two halves by their hash, and every text is
judged by the half that it does not belong to: no text is judged by itself or
by an exact copy, and trusted texts are judged as all others are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import giving_back, join_side, small_batches, stored, without
from fleetlens.llm.passages import split_words, word_hashes

#: Three words of 21 bits fill a long.
WORD_BITS = 21
CLASSES = 1 << WORD_BITS
#: The classes of what stands before the first word of a text and after its last.
START, END = 0, 1
#: The rank of all words that a model lacks, and of those that make no difference to it.
OTHER = CLASSES - 1
#: Words that are read before they are sent on together.
BLOCK = 1 << 20
#: Bytes of text whose trigrams meet in one task.
SHARD_BYTES = 1 << 23
#: Bits of the map of word pairs that a model may know: 16 MB.
PAIR_BITS = 1 << 27
#: What a shuffled row holds: trigrams of the model, trigrams of documents, or the documents of a block.
COUNTED, ASKED, LISTED = 0, 1, 2
#: Share of trusted documents of a language below its threshold.
QUANTILE = 0.995
#: A text counts as that many words longer, at the usual surprise of its language, so that a few words decide little.
STEADY_WORDS = 30


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed, with the same byte of all numbers together: the upper ones are mostly alike."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type | str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_trigrams(grams: np.ndarray) -> bytes:
    """Sorted trigrams, their middle words as steps from one to the next."""
    middle = np.diff(grams >> 2 * WORD_BITS, prepend=0)
    return packed(np.concatenate([middle, grams >> WORD_BITS & (CLASSES - 1), grams & (CLASSES - 1)]).astype(np.int32))


def unpacked_trigrams(data: bytes) -> np.ndarray:
    middle, first, last = unpacked(data, np.int32).reshape(3, -1).astype(np.int64)
    return np.cumsum(middle) << 2 * WORD_BITS | first << WORD_BITS | last


def trigrams(text) -> np.ndarray:
    """The trigrams of a text, each as its middle, first and last word, in this order, in one number."""
    words = (word_hashes(split_words(text)) % np.uint64(CLASSES - 2)).astype(np.int64) + 2
    words = np.concatenate([[START, START], words, [END]])
    return words[1:-1] << 2 * WORD_BITS | words[:-2] << WORD_BITS | words[2:]


def endings(grams: np.ndarray) -> np.ndarray:
    """The middle and last word of each trigram."""
    return grams >> 2 * WORD_BITS << WORD_BITS | grams & (CLASSES - 1)


def beginnings(grams: np.ndarray) -> np.ndarray:
    """The first and middle word of each trigram."""
    return (grams >> WORD_BITS & (CLASSES - 1)) << WORD_BITS | grams >> 2 * WORD_BITS


def added_up(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different n-gram once, in order, with the sum of its counts."""
    order = np.argsort(grams, kind="stable")
    grams, n = grams[order], n[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(n, first) if len(first) else n


def occurring(n: np.ndarray) -> np.ndarray:
    """How many n-grams occur 0 to 4 times, and how many more often."""
    return np.bincount(np.minimum(n, 5), minlength=6)


def discounts(having: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and more, from how many n-grams occur so often."""
    taken = [0.5, 0.75, 1.0]
    if having[1] and having[2]:
        share = having[1] / (having[1] + 2 * having[2])
        raw = [i - (i + 1) * share * having[i + 1] / having[i] if having[i] else i / 2 for i in (1, 2, 3)]
        taken = [min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw, 1)]
    return np.array([0.0, *taken])


def solved(grams: np.ndarray, n: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, ...]:
    """One order of the model: n-grams with their own chance, and contexts with what they leave to the order below."""
    contexts, first = np.unique(grams >> WORD_BITS, return_index=True)
    if not len(first):
        return grams, n, contexts, n
    off, total = taken[np.minimum(n, 3)], np.add.reduceat(n, first)
    own = (n - off) / np.repeat(total, np.diff(np.append(first, len(n))))
    return grams, own, contexts, np.add.reduceat(off, first) / total


def looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(asked), otherwise)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], otherwise)


def chance(asked: np.ndarray, order: tuple[np.ndarray, ...], below: np.ndarray) -> np.ndarray:
    """The chance of the last word of each n-gram after the others, given its chance in the order below."""
    grams, own, contexts, left = order
    return looked_up(grams, own, asked, 0.0) + looked_up(contexts, left, asked >> WORD_BITS, 1.0) * below


def blocks(batches, columns: list[str], block_words: int):
    """Rows of ``columns`` with their trigrams, in lists of about ``block_words`` words."""
    held, waiting = [], 0
    for rows in batches:
        for text, *others in rows[["text", *columns]].itertuples(index=False):
            held.append((trigrams(text), *others))
            waiting += len(held[-1][0])
            if waiting >= block_words:
                yield held
                held, waiting = [], 0
    if held:
        yield held


def spots(pairs: np.ndarray, shards: int, bits: int) -> np.ndarray:
    """The place of each word pair in the map: every shard has its own part of it."""
    mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
    size = bits // shards // 8 * 8
    return (pairs & (CLASSES - 1)) % shards * size + (mixed % np.uint64(size)).astype(np.int64)


def word_pairs(texts: DataFrame, shards: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """How many different words stand before each class of words in ``texts``, and a bit map of all word pairs.

    Both are of fixed size, whatever the number of texts.
    """

    def paired(batches):
        for held in blocks(batches, [], BLOCK):
            pairs = np.unique(endings(np.concatenate([grams for grams, in held])))
            shard = (pairs & (CLASSES - 1)) % shards
            for i in np.unique(shard):
                yield pd.DataFrame({"shard": [i], "pairs": [packed(pairs[shard == i])]})

    def counted(key, rows):
        pairs = np.unique(np.concatenate([unpacked(data, np.int64) for data in rows["pairs"]]))
        words, n = np.unique(pairs & (CLASSES - 1), return_counts=True)
        size = bits // shards // 8
        spot, known = spots(pairs, shards, bits) - key[0] * size * 8, np.zeros(size, np.uint8)
        for bit in range(8):
            known[spot[spot & 7 == bit] >> 3] |= 1 << bit
        return pd.DataFrame({"shard": [key[0]], "words": [packed(words)], "n": [packed(n)], "known": [packed(known)]})

    pairs = texts.select("text").mapInPandas(giving_back(paired), "shard long, pairs binary")
    found = pairs.groupBy("shard").applyInPandas(counted, "shard long, words binary, n binary, known binary").rdd
    before, known = np.zeros(CLASSES, np.int64), np.zeros(bits // 8, np.uint8)
    for row in found.toLocalIterator():
        before[unpacked(row.words, np.int64)] = unpacked(row.n, np.int64)
        part = unpacked(row.known, np.uint8)
        known[row.shard * len(part) : (row.shard + 1) * len(part)] = part
    found.cleanShuffleDependencies(blocking=True)
    return before, known


def ranks(n: np.ndarray) -> np.ndarray:
    """A number for each class of words, small for common ones. All that the model lacks share the last one."""
    found = np.full(CLASSES, OTHER, np.int64)
    known = np.argsort(-n, kind="stable")[: np.count_nonzero(n)]
    found[known] = np.arange(1, len(known) + 1)
    found[START] = START
    return found


def lowest_order(n: np.ndarray) -> np.ndarray:
    """The chance of each class of words whatever stands before it; 1 if the model is empty."""
    total, off = n.sum(), discounts(occurring(n))[np.minimum(n, 3)]
    if not total:
        return np.ones(len(n), np.float32)
    return ((n - off + off.sum() / (np.count_nonzero(n) + 1)) / total).astype(np.float32)


def surprise(texts: DataFrame, shard_bytes: int = SHARD_BYTES, block_words: int = BLOCK, pair_bits: int = PAIR_BITS) -> DataFrame:
    """``text_key``, ``n_words`` and ``nats``, the negative log probability, for each text that a model judges.

    ``texts`` has ``text``, ``text_key``, ``trains`` and ``judge``: the model
    (0 or 1) that the text is counted in, and the one that judges it, each or
    null. Texts whose model is empty have no nats. The models take turns, so
    that the shuffled trigrams of only one are on disk at a time.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // (2 * shard_bytes)
    found = []
    for model in (0, 1):
        roles = [F.coalesce(F.col(role) == model, F.lit(False)).alias(role) for role in ("trains", "judge")]
        own = texts.select("text", "text_key", *roles).where("trains OR judge")
        with small_batches(texts.sparkSession):
            found.append(surprise_of_model(own, shards, block_words, pair_bits))
    judged = found[0].unionByName(found[1]).groupBy("text_key").agg(F.max("n_words").alias("n_words"), F.max("nats").alias("nats"))
    return judged.withColumn("nats", F.when(F.col("nats") > 0, F.col("nats")))


def surprise_of_model(texts: DataFrame, shards: int, block_words: int, pair_bits: int) -> DataFrame:
    """``text_key``, ``n_words`` and ``nats`` for the ``texts`` with ``judge``, by the model of those with ``trains``; a stored table.

    A word with more than a shard's share of all predecessors is split by the
    word before it; what its parts know about its successors is added up for
    all of them. Discounts come from the counts of all shards, so their number
    changes no result. The map of ``pair_bits`` only saves shuffling; a full
    one changes no result.
    """
    before, known = word_pairs(texts.where("trains"), shards, pair_bits)
    codes = ranks(before).astype(np.int32)
    # From here on by rank; nothing stands before the start mark.
    before = np.append(0, np.sort(before)[:0:-1])
    parts = np.ceil(before * (shards / max(before.sum(), 1))).astype(np.int32)
    parts[START] = 1
    shared = texts.sparkSession.sparkContext.broadcast([(packed(table), table.dtype.str) for table in (lowest_order(before), parts, codes, known)])

    def opened(table):
        return unpacked(*shared.value[table])

    def coded(codes, grams):
        """Trigrams with the ranks of their words."""
        middle, first, last = (codes[grams >> shift & (CLASSES - 1)].astype(np.int64) for shift in (2 * WORD_BITS, WORD_BITS, 0))
        return middle << 2 * WORD_BITS | first << WORD_BITS | last

    def may_know(known, pairs):
        spot = spots(pairs, shards, pair_bits)
        return known[spot >> 3] >> (spot & 7).astype(np.uint8) & 1 == 1

    def by_shard(parts, grams):
        """Places of the n-grams for each shard."""
        middle, first = grams >> 2 * WORD_BITS, grams >> WORD_BITS & (CLASSES - 1)
        shard = (middle + first % np.maximum(parts[middle], 1)) % shards
        order = np.argsort(shard, kind="stable")
        ends = np.searchsorted(shard[order], np.arange(shards + 1))
        return [(i, order[ends[i] : ends[i + 1]]) for i in range(shards) if ends[i] < ends[i + 1]]

    def dealt(batches):
        row = lambda *values: dict(zip(("shard", "block", "kind", "grams", "docs", "n"), values))
        for number, held in enumerate(blocks(batches, ["text_key", "trains", "judge"], block_words)):
            block, out = (TaskContext.get().partitionId() << 32) + number, []
            lowest, parts, codes, known = map(opened, range(4))
            once = {key: grams for grams, key, _, judge in held if judge}
            nats, lengths = np.zeros(len(once)), np.array([len(grams) - 1 for grams in once.values()], np.int64)
            own = [grams for grams, _, trains, _ in held if trains]
            if own:
                grams, n = np.unique(coded(codes, np.concatenate(own)), return_counts=True)
                out += [row(i, block, COUNTED, packed_trigrams(grams[at]), b"", packed(n[at].astype(np.int32))) for i, at in by_shard(parts, grams)]
            if once:
                docs = np.repeat(np.arange(len(once), dtype=np.int32), lengths + 1)
                plain = np.concatenate(list(once.values()))
                grams = coded(codes, plain)
                # Only the lowest order knows the last word of a new pair. A first word in a new pair tells nothing.
                new = ((grams & OTHER) == OTHER) | ~may_know(known, endings(plain))
                nats -= np.bincount(docs[new], np.log(lowest[grams[new] & OTHER]), len(once))
                grams[new] |= OTHER
                starts = plain >> WORD_BITS == START
                grams[~starts & ~may_know(known, beginnings(plain))] |= OTHER << WORD_BITS
                # Nor is anything known about what follows a word that the model lacks.
                lost = parts[grams >> 2 * WORD_BITS] == 0
                there = lost & ~new
                nats -= np.bincount(docs[there], np.log(lowest[grams[there] & OTHER]), len(once))
                grams, docs = grams[~lost], docs[~lost]
                order = np.argsort(grams, kind="stable")
                grams, docs = grams[order], docs[order]
                out += [row(i, block, ASKED, packed_trigrams(grams[at]), packed(docs[at]), b"") for i, at in by_shard(parts, grams)]
            out.append(row(block % shards, block, LISTED, packed(np.array(list(once), np.int64)), packed(lengths), packed(nats)))
            yield pd.DataFrame(out)

    def counts(rows):
        """The model's trigrams in a shard, each once, and how often they occur."""
        held = [(unpacked_trigrams(row.grams), unpacked(row.n, np.int32)) for row in rows if row.kind == COUNTED]
        grams, n = (np.concatenate(column) for column in zip((np.empty(0, np.int64), np.empty(0, np.int64)), *held))
        return added_up(grams, n)

    def surveyed(rows):
        """How often n-grams of both higher orders occur in a shard, and the successors of words that it shares with others."""
        rows = [row for row in rows if row.kind == COUNTED]
        if rows:
            grams, n = counts(rows)
            pairs, n_pairs = np.unique(endings(grams), return_counts=True)
            middle = pairs >> WORD_BITS
            split = opened(1)[middle] > 1
            yield -1, [*occurring(n_pairs[~split]).tolist(), *occurring(n).tolist()], b"", b""
            for word in np.unique(middle[split]):
                at = slice(*np.searchsorted(middle, [word, word + 1]))
                yield int(word), [0] * 12, packed(pairs[at]), packed(n_pairs[at])

    def summed(key, rows):
        having, pairs, n = np.sum(rows["having"].to_list(), axis=0), b"", b""
        if key[0] >= 0:
            found = added_up(*(np.concatenate([unpacked(data, np.int64) for data in rows[name]]) for name in ("pairs", "n")))
            having[:6] += occurring(found[1])
            pairs, n = map(packed, found)
        return pd.DataFrame({"word": [key[0]], "having": [having], "pairs": [pairs], "n": [n]})

    def answered(rows):
        rows = list(rows)
        yield from ((row.block, LISTED, row.grams, row.docs, row.n) for row in rows if row.kind == LISTED)
        asked = [row for row in rows if row.kind == ASKED]
        if not asked:
            return
        shard = asked[0].shard
        lowest = np.append(opened(0)[:OTHER], np.float32(1))
        parts = opened(1)
        taken, common = overall.value
        grams, n = counts(rows)
        pairs, n_pairs = np.unique(endings(grams), return_counts=True)
        own = parts[pairs >> WORD_BITS] <= 1
        known = [(unpacked(a, np.int64), unpacked(b, np.int64)) for word, (a, b) in common.items() if (shard - word) % shards < parts[word]]
        pairs, n_pairs = added_up(*(np.concatenate(column) for column in zip((pairs[own], n_pairs[own]), *known)))
        orders = solved(pairs, n_pairs, taken[0]), solved(grams, n, taken[1])
        for row in asked:
            grams, docs = unpacked_trigrams(row.grams), unpacked(row.docs, np.int32)
            likely = chance(grams, orders[1], chance(endings(grams), orders[0], lowest[grams & (CLASSES - 1)]))
            nats = -np.bincount(docs, np.log(likely))
            at = np.flatnonzero(nats)
            yield row.block, ASKED, b"", packed(at.astype(np.int32)), packed(nats[at].astype(np.float32))

    def collected(rows):
        (listed,) = rows[rows["kind"] == LISTED].itertuples()
        nats = unpacked(listed.n, np.float64).copy()
        for part in rows[rows["kind"] == ASKED].itertuples():
            nats[unpacked(part.docs, np.int32)] += unpacked(part.n, np.float32)
        return pd.DataFrame({"text_key": unpacked(listed.grams, np.int64), "n_words": unpacked(listed.docs, np.int64), "nats": nats})

    # A task that runs again must form the same blocks, so their texts have a fixed order.
    ordered = texts.sortWithinPartitions("text_key")
    sent = ordered.mapInPandas(giving_back(dealt), "shard int, block long, kind int, grams binary, docs binary, n binary")
    # Shuffled once and read twice: for what all shards must know, then for the answers.
    shuffled = sent.repartitionById(shards, F.col("shard").cast("int")).rdd
    spark, survey = texts.sparkSession, "word long, having array<long>, pairs binary, n binary"
    found = spark.createDataFrame(shuffled.mapPartitions(giving_back(surveyed)), survey, verifySchema=False)
    having, common = np.zeros((2, 6), np.int64), {}
    for row in found.groupBy("word").applyInPandas(summed, survey).toLocalIterator():
        having += np.reshape(row.having, (2, 6))
        if row.word >= 0:
            common[row.word] = row.pairs, row.n
    overall = spark.sparkContext.broadcast(([discounts(n) for n in having], common))
    answers = spark.createDataFrame(
        shuffled.mapPartitions(giving_back(answered)), "block long, kind int, grams binary, docs binary, n binary", verifySchema=False
    )
    judged = stored(answers.groupBy("block").applyInPandas(collected, "text_key long, n_words long, nats double"), "surprise_of_model")
    # All has been read: the disk is free for the next model.
    shuffled.cleanShuffleDependencies(blocking=True)
    return judged


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang``, ``n_bytes``, ``perplexity`` (per word), ``threshold``, ``accepted`` and ``text_key``.

    All documents labelled as good train the model, and set each language's
    threshold at a high quantile of their perplexities, however few they are;
    only languages without any use the threshold over all. A text is accepted
    up to the threshold of its language. Empty and null texts have the usual
    perplexity of their language and are accepted, as is everything when no
    document is trusted.
    """
    good = join_side(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct())
    text_key = F.xxhash64("text")
    texts = docs.select("doc_id", "lang", "text", text_key.alias("text_key"), F.pmod(text_key, F.lit(2)).cast("int").alias("judge"))
    flagged = texts.join(good.withColumn("_good", F.lit(True)), "doc_id", "left")
    judged = stored(surprise(flagged.withColumn("trains", F.when(F.col("_good"), 1 - F.col("judge")))), "surprise")
    sizes = texts.select("doc_id", "lang", "text_key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    found = stored(sizes.join(judged, "text_key"), "surprise_by_language")
    found = found.withColumn("nats", F.when(F.col("n_words") > 0, F.col("nats")))
    trusted = found.where("nats IS NOT NULL").join(good, "doc_id", "left_semi")
    mean = F.sum("nats") / F.sum("n_words")
    overall = trusted.agg(mean).first()[0] or 0.0
    usual = F.broadcast(trusted.groupBy(F.col("lang").alias("_lang")).agg(mean.alias("usual")))

    def steadied(rows: DataFrame) -> DataFrame:
        mean = F.coalesce("usual", F.lit(overall))
        words = F.when(F.col("nats").isNull(), 0).otherwise(F.col("n_words"))
        level = (F.coalesce("nats", F.lit(0.0)) + mean * STEADY_WORDS) / (words + STEADY_WORDS)
        return rows.join(usual, F.col("lang") == F.col("_lang"), "left").withColumn("perplexity", F.exp(level)).drop("_lang")

    ranked = stored(steadied(trusted), "trusted_perplexity")
    quantile = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000))
    general = ranked.agg(quantile).first()[0] or float("inf")
    own = ranked.where("usual IS NOT NULL").groupBy(F.col("lang").alias("_lang2")).agg(quantile.alias("own"))
    judged = steadied(found).join(F.broadcast(own), F.col("lang") == F.col("_lang2"), "left")
    threshold = F.coalesce("own", F.lit(general))
    return judged.select(
        "doc_id",
        "lang",
        "n_bytes",
        "perplexity",
        threshold.alias("threshold"),
        (F.col("perplexity") <= threshold).alias("accepted"),
        "text_key",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose perplexity is above the threshold; all columns stay, as do rows without id."""
    return without(docs, stored(score_quality(docs, labels).where("NOT accepted").select("doc_id", "text_key"), "low_quality"))
