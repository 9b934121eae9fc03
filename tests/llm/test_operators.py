"""The text operators against brute force on small made-up tables, odd rows included, and on the sample tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontaminate,
    exact_dedup,
    graph,
    jobs,
    language_id,
    mixing,
    passages,
    personal_data,
    quality,
    simhash,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def odd_rows():
    """Made-up documents: null, empty, repeated, tied, very long and with unusual white space."""
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(300)]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    passage, long = say(60), say(9000)
    near = passage + " " + say(80)
    texts = [
        None, "", " \t\n", "one", "two words", "Mixed CASE Éa text", passage, passage, near, near.replace("w1 ", "w2 ", 1),
        say(70) + "\n" + passage + "\x0b" + say(30), long, long, long + " end", say(30) + " " + say(3) * 20,
        "same " * 200, "same " * 130, "\u00a0no\u00a0break", None,
    ]
    rows = [(i * 3 % 19, t, "en" if i % 3 else None, ["b", "a", None, "é"][i % 4], 0) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, passage, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows with extra columns named like those the operators add."""
    frame = spark.createDataFrame(odd_rows(), DOCS).repartition(3)
    return frame.withColumns({c: F.lit("x") for c in ("size", "hash", "words", "fingerprint", "start", "kept", "_id")})


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module", params=["odd", "sample"])
def docs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def pairs(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


# Personal data


def brute_spans(text):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = [int(d) for d in re.findall("[0-9]", found)]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return {k: [m.span() for m in re.finditer(p, text) if valid(k, m.group())] for k, p in kinds.items()}


def test_personal_data_spans_equal_the_patterns_on_random_text():
    automaton, rng = personal_data.anchors(), np.random.default_rng(1)
    pieces = ["@", ".", "+", "-", " ", "1", "22", "192", "255", "256", "a", "b-c", "é", "(", "4111 1111 1111 1111", "\n", "a@b.c", "007"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces, rng.integers(1, 25)))
        found = personal_data.find(text, automaton)
        assert {k: found[k] for k in personal_data.BASE_KINDS} == brute_spans(text), text


def test_personal_data_counts_and_further_kinds(spark, docs):
    # Made-up credentials and account numbers.
    extra = "see ftp://joe:secret@files.example.org/x, IBAN: GB82 WEST 1234 5698 7654 32, account no 12345678."
    found = personal_data.find(extra, personal_data.anchors())
    assert extra[slice(*found["login"][0])] == "ftp://joe:secret@files.example.org"
    assert [extra[a:b] for a, b in found["account"]] == ["GB82 WEST 1234 5698 7654 32", "12345678"]
    expected = []
    for doc_id, text in pairs(docs):
        spans = brute_spans(text or "")
        expected.append((doc_id, *map(len, spans.values()), sha(",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s))))
    assert rows_of(personal_data.find_personal_data(docs).drop("spans")) == sorted(expected, key=repr)


@pytest.mark.parametrize("text", ["1" * 200_000, "a" * 200_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "1 " * 100_000, "a://" * 50_000])
def test_personal_data_takes_linear_time_on_hostile_text(text):
    personal_data.find(text, personal_data.anchors())


# SimHash


def brute_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups_equal_brute_force(docs):
    prints = {(d, t): brute_fingerprint(t) for d, t in pairs(docs)}
    distinct, label = sorted(set(prints.values())), {}
    for value in distinct:
        if value in label:
            continue
        label[value], queue = value, [value]
        while queue:
            at = queue.pop()
            for other in distinct:
                if other not in label and (at ^ other).bit_count() <= 2:
                    label[other] = value
                    queue.append(other)
    first = defaultdict(list)
    for (doc_id, _), value in prints.items():
        if doc_id is not None:
            first[label[value]].append(doc_id)
    expected = [(d, f"{prints[d, t]:016x}", min(first[label[prints[d, t]]], default=None)) for d, t in pairs(docs)]
    assert rows_of(simhash.near_duplicate_report(docs)) == sorted(expected, key=repr)


@pytest.mark.parametrize(("distance", "segments"), [(0, 4), (1, 8), (2, 16), (2, 4), (3, 16), (6, 16)])
def test_close_pairs_loses_none(spark, distance, segments):
    rng = np.random.default_rng(distance)
    base = rng.integers(-(2**63), 2**63, 12, dtype=np.int64).tolist()
    values = set(base)
    for value in base:
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                value ^= (1 << bit) if bit < 63 else -(2**63)
            values.add(value)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {tuple(r) for r in simhash.close_pairs(prints, distance, segments).collect()}
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    assert found == {(a, b) for a in values for b in values if a < b and near(a, b)}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(map(tuple, graph.connected_components(links).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


# Exact duplicates


@pytest.mark.parametrize("id_bytes", [16, 1])
def test_exact_duplicates_even_with_clashing_identifiers(docs, id_bytes):
    groups = defaultdict(list)
    for doc_id, text in pairs(docs):
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, sha(text)) for i in ids]
    assert rows_of(exact_dedup.exact_duplicates(docs, id_bytes)) == sorted(expected, key=repr)


def test_chunks_are_whole_bounded_and_local():
    data = np.random.default_rng(5).bytes(300_000)
    cut = exact_dedup.chunks(data)
    assert b"".join(cut) == data and max(map(len, cut)) <= exact_dedup.LONGEST
    moved = exact_dedup.chunks(b"new start" * 50 + data)
    assert len(set(cut) & set(moved)) > 0.8 * len(cut)
    assert b"".join(exact_dedup.chunks(b"a" * 100_000)) == b"a" * 100_000


def test_chunks_of_a_large_batch_leave_in_small_ones():
    texts = [None, *(f"{i} " * 20_000 for i in range(100)), ""]
    batch = pa.record_batch({"doc_id": list(range(102)), "text": texts})
    found = list(exact_dedup.in_small_batches(iter([batch]), lambda data: [(data,)], {"content": pa.binary()}))
    assert max(b.nbytes for b in found) < 2 * exact_dedup.BATCH_BYTES < batch.nbytes / 2
    assert [r["content"].decode() for b in found for r in b.to_pylist()] == [t or "" for t in texts]


def test_dropping_exact_duplicates_leaves_each_text_once(odd):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    counts = Counter(t or "" for d, t in pairs(kept) if d is not None)
    assert set(counts.values()) == {1} and set(counts) == {t or "" for _, t in pairs(odd)}


# Repeated passages


def test_repeated_passages_equal_brute_force(docs):
    size = 50
    first = {}
    rows = pairs(docs)
    for doc_id, text in rows:
        words = WORDS.findall(text or "")
        for i in range(len(words) - size + 1):
            if doc_id is not None:
                key = tuple(words[i : i + size])
                first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if doc_id is not None and first[tuple(words[i : i + size])] < doc_id:
                gone.update(range(i, i + size))
        expected.append((doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert rows_of(passages.repeat_report(docs)) == sorted(expected, key=repr)


def test_short_texts_are_hashed_together_within_their_own_bounds():
    texts = [None, "too short", *(" ".join(f"{i}w{j}" for j in range(60)) for i in range(3000)), "same " * 70_000, "one " * 50]
    blocks = list(passages.text_blocks(texts, 50))
    assert [len(owner) for owner, _, _ in blocks] == [65_580, 65_580, 118_840, 50]
    windows = Counter(place for owner, _, starts in blocks for place in owner[starts].tolist())
    assert windows == {place: len(text.split()) - 49 for place, text in enumerate(texts) if place > 1}


def test_a_full_sketch_loses_nothing(odd):
    narrow = passages.cut_repeats(odd, sketch_bits=15).drop("kept")
    assert rows_of(narrow) == rows_of(passages.cut_repeats(odd).drop("kept"))


# Benchmark decontamination


def test_contamination_equals_brute_force(spark, docs, data_root):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").collect()]
    odd_texts = [t for _, t, *_ in odd_rows()]
    items += [(900, "two WORDS"), (901, None), (902, "..."), (None, "mixed case"), (903, odd_texts[6]), (904, odd_texts[6])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item)
    expected = []
    for doc_id, text in pairs(docs):
        own, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        ids = sorted(str(i) for i in found if i is not None)
        expected.append((doc_id, len(own), len(hit), len(ids), sha(",".join(ids)), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(decontaminate.contamination(docs, benchmark)) == sorted(expected, key=repr)


# Mixing


def shares(sizes):
    """Targets by sharing out again and again what is over a source's limit."""
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    rest, open_, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2 * sizes[s] for s in over}
        rest -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_meets_targets(docs):
    rows = [(r.doc_id, r.source, len(WORDS.findall(r.text or ""))) for r in docs.collect()]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    target = shares(sizes)
    found = mixing.mix_report(docs).collect()
    assert sorted((r.doc_id or -1, r.size, r.source_size, round(r.target, 3)) for r in found) == sorted(
        (d or -1, n, sizes[s], round(target[s], 3)) for d, s, n in rows
    )
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    taken = Counter()
    for r in found:
        taken[r.source_size, round(r.target, 3)] += r.taken
    for (_, wanted), got in taken.items():
        assert got % round(wanted or 1) == 0  # sources of one size and target are summed
    assert sum(taken.values()) == pytest.approx(1.5 * sum(sizes.values()), abs=len(sizes))
    assert rows_of(mixing.mix_report(docs)) == sorted(map(tuple, found), key=repr)


def test_mixed_texts_are_the_pieces_in_even_order(sample):
    mixed = mixing.mixed_texts(sample, block_words=100).select("doc_id", "source", "text", "slot").collect()
    taken = {r.doc_id: r.taken for r in mixing.mix_report(sample).collect() if r.taken}
    words = Counter()
    for r in mixed:
        words[r.doc_id] += len(WORDS.findall(r.text))
    assert words == taken
    half = max(r.slot for r in mixed) / 2
    total, early = Counter(), Counter()
    for r in mixed:
        total[r.source] += len(r.text)
        early[r.source] += len(r.text) * (r.slot < half)
    assert all(abs(early[s] / total[s] - 0.5) < 0.1 for s in total)


def test_mixed_texts_take_repeated_rows_and_ids_as_often_as_reported(odd):
    taken, words = Counter(), Counter()
    for r in mixing.mix_report(odd).where("taken > 0").collect():
        taken[r.doc_id] += r.taken
    for r in mixing.mixed_texts(odd, block_words=100).select("doc_id", "text").collect():
        words[r.doc_id] += len(WORDS.findall(r.text))
    assert words == taken


# Web archives


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages; some look like archive records themselves.
    texts = ["<p>a</p>", None, "", "<p>a</p>", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "é" * 70000, "é" * 70000, "<p>a</p>"]
    rows = [(i, f"http://x.example/{i}\n é", t) for i, t in enumerate(texts)] + [(7, None, "<p>a</p>"), (None, "u", "alone"), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html in rows:
        data, home = (html or "").encode(), last[html or ""]
        own = home == -1 or home == page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((page, len(data), digest, "response" if own else "revisit", None if own else home))
    assert rows_of(warc.archive_report(pages)) == sorted(expected, key=repr)
    warc.write_archives(warc.resolve_revisits(pages), str(tmp_path / "a"))
    read = warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'")
    assert {r.html for r in read.collect()} == {t or "" for _, _, t in rows}


# Learned models


def test_languages_on_held_out_documents(sample, odd):
    truth = {r.doc_id: r.lang for r in sample.collect()}
    found = language_id.predict_languages(sample).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    outside = [r for r in found if r.held_out]
    assert sum(truth[r.doc_id] == r.lang_pred for r in outside) >= 0.98 * len(outside)
    assert all(0 <= r.score <= 1 for r in found)
    strange = language_id.predict_languages(odd).collect()
    assert len(strange) == odd.count()
    blank = {d for d, t in pairs(odd) if not any(map(str.isalpha, t or ""))}
    assert all((r.lang_pred == "und") == (r.doc_id in blank) for r in strange)


def test_language_scores_equal_naive_bayes_in_blocks_of_any_size(spark):
    # Made-up languages, each with letters of its own among common ones.
    rng = np.random.default_rng(4)
    letters = [chr(0x430 + i) for i in range(32)]
    say = lambda i: "".join(rng.choice([letters[i % 32], letters[i // 32], "a", " "], 40))
    rows = [(i, say(i % 600), f"l{i % 600:03}") for i in range(1200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", F.lit(False))
    counts = language_id.count_slots(labelled).persist()
    texts = labelled.where("doc_id < 40")
    n = np.full((600, 2**language_id.SLOT_BITS), language_id.SMOOTHING)
    for i, text, _ in rows:
        for slots in language_id.ngram_slots(text):
            np.add.at(n[i % 600], slots, 1)
    chances = np.log(n / n.sum(axis=1, keepdims=True))
    for size in (600, 256, 7 * 43):
        found = {r.doc_id: r for r in language_id.identify(texts, language_id.model_blocks(counts, size)).collect()}
        for i, text, _ in rows[:40]:
            total = sum(chances[:, slots].sum(axis=1) for slots in language_id.ngram_slots(text))
            assert found[i].lang_pred == f"l{total.argmax():03}"
            assert found[i].score == pytest.approx(1 / np.exp(total - total.max()).sum(), rel=1e-3)


def test_toxicity_on_held_out_documents(spark, data_root, odd):
    folder = os.path.join(data_root, "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = jobs.toxicity_scores(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    outside = [r for r in found if r.held_out and r.doc_id in truth]
    right = Counter((truth[r.doc_id], r.predicted) for r in outside)
    # One in eight of these labels has no toxic word left in its text.
    assert right[1, 1] >= 0.85 * (right[1, 0] + right[1, 1])
    assert right[0, 1] <= 0.02 * (right[0, 0] + right[0, 1])
    labels = spark.createDataFrame([(3, 1), (3, None), (6, 0), (None, 1)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(odd, labels).collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)


def test_factors_learn_pairs_that_are_harmful_only_together():
    rng = np.random.default_rng(2)
    texts = [np.flatnonzero(rng.random(6) < 0.5).astype(np.int32) for _ in range(4000)]
    labels = np.array([float({0, 1} <= set(t.tolist())) for t in texts])
    model = toxicity.fit(texts, labels)
    score = lambda *terms: toxicity.score(np.array(terms, np.int32), *model)
    assert score(0, 1) > 0.5 > max(score(0), score(1), score(2, 3))


def test_factors_learn_terms_that_tell_nothing_alone():
    rng = np.random.default_rng(4)
    texts = [np.flatnonzero(rng.random(6) < 0.5).astype(np.int32) for _ in range(4000)]
    chance = {(True, True): 1.0, (True, False): 0.4, (False, True): 0.0, (False, False): 0.6}
    labels = np.array([float(rng.random() < chance[0 in t, 1 in t]) for t in texts])
    assert toxicity.chi_squared(texts, labels)[1] < toxicity.LEAST_CHI2
    model = toxicity.fit(texts, labels)
    score = lambda *terms: toxicity.score(np.array(terms, np.int32), *model)
    assert score(0, 1) > score(0) + 0.2
    assert score(1) < score() - 0.2


def brute_chance(texts, order, words):
    """Interpolated modified Kneser-Ney by definition, over dictionaries."""
    marked = lambda own: ("<s>",) * (order - 1) + tuple(own) + ("</s>",)
    counts = {order: Counter(p[i : i + order] for p in map(marked, texts) for i in range(len(p) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1].keys())

    def chance(gram):
        n = len(gram)
        if not n:
            return 1 / (len(counts[1]) + 1)
        having = Counter(min(c, 5) for c in counts[n].values())
        discount = [0.5, 0.75, 1.0]
        if having[1] and having[2]:
            y = having[1] / (having[1] + 2 * having[2])
            discount = [min(max(i - (i + 1) * y * having[i + 1] / having[i] if having[i] else i / 2, 0.05), i - 0.05) for i in (1, 2, 3)]
        after = [c for g, c in counts[n].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own = counts[n].get(gram, 0)
        kept_back = sum(discount[min(c, 3) - 1] for c in after)
        return ((own - discount[min(own, 3) - 1] if own else 0) + kept_back * chance(gram[1:])) / sum(after)

    text = marked(words)
    return -sum(np.log(chance(text[i : i + order])) for i in range(len(text) - order + 1))


def surprises(spark, trusted, texts, **options):
    """The negative log probability of each text under a model of ``trusted``."""
    rows = [(t, -1 - i, 0, None) for i, t in enumerate(trusted)] + [(t, i, None, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, text_key long, trains int, judge int")
    return [r.nats for r in quality.surprise(docs, **options).orderBy("text_key").collect()]


@pytest.mark.parametrize("block, bits", [(1, 1 << 27), (10, 8), (1 << 21, 1 << 12)])
def test_language_model_equals_its_definition_however_texts_are_dealt(spark, block, bits):
    trusted = ["the cat sat on the mat", "the dog sat on a log", "a cat and a dog", "the cat sat on a log", "été"]
    texts = ["the cat", "zebra été", "", None, "the cat sat on on on the zebra", "dog a and cat a"]
    expected = [brute_chance([t.split() for t in trusted], 3, (x or "").split()) for x in texts]
    assert surprises(spark, trusted, texts, block_words=block, pair_bits=bits) == pytest.approx(expected, abs=1e-3)


def test_language_model_hardly_depends_on_the_number_of_shards(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(300)]
    trusted = [" ".join(rng.choice(words[: 20 + 10 * (i % 28)], 40)) for i in range(400)]
    whole, split = surprises(spark, trusted, trusted[:50]), surprises(spark, trusted, trusted[:50], shard_bytes=4000)
    assert split == pytest.approx(whole, rel=0.1)
    assert np.mean(split) == pytest.approx(np.mean(whole), rel=0.03)


def test_language_model_is_the_same_for_any_number_of_shards(spark):
    rng = np.random.default_rng(6)
    # Every third word is the same, so that several shards share it.
    trusted = [" ".join(w for pair in rng.integers(0, 90, (20, 2)) for w in ("the", f"w{pair[0]}", f"w{pair[1]}")) for _ in range(300)]
    whole = surprises(spark, trusted, trusted[:50])
    for shard_bytes in (20_000, 3000):
        assert surprises(spark, trusted, trusted[:50], shard_bytes=shard_bytes) == pytest.approx(whole, rel=1e-5)


def test_language_models_take_turns_on_disk(spark, monkeypatch):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {str(f) for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    rng = np.random.default_rng(7)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 2000)) for _ in range(40)]
    docs = spark.createDataFrame([(t, i, i % 2, 1 - i % 2) for i, t in enumerate(texts)], "text string, text_key long, trains int, judge int")
    size = lambda files: sum(os.path.getsize(f) for f in files if os.path.exists(f))
    before, left, whole = shuffled(), [], quality.surprise_of_model
    monkeypatch.setattr(quality, "surprise_of_model", lambda *args: (whole(*args), left.append(size(shuffled() - before)))[0])
    assert quality.surprise(docs).count() == 40
    # Answers are small, trigrams are not.
    assert len(left) == 2 and max(left) < 50_000


def test_language_model_judges_the_order_of_long_words(spark):
    trusted = ["wonderful elephants wander slowly through yellowing grassland"] * 3 + ["slowly through wonderful grassland"]
    ordered, shuffled = surprises(spark, trusted, [trusted[0], "grassland wander yellowing wonderful through elephants slowly"])
    assert shuffled > 2 * ordered


def test_each_language_has_its_own_threshold_however_few_documents_are_trusted(spark):
    texts = [("en", f"the cat {i} sat on the mat and the dog {i % 5} sat on the log") for i in range(30)]
    texts += [("de", f"ein Hund {i} und Katze {i * 7} liegen") for i in range(6)] + [("fr", "un chat")]
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(36)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).groupBy("lang").agg(F.collect_set("threshold")).collect()
    thresholds = {lang: own for lang, own in found}
    assert all(len(own) == 1 for own in thresholds.values())
    assert thresholds["de"] > thresholds["en"]


def test_quality_keeps_good_documents(spark, data_root, odd):
    folder = os.path.join(data_root, "sf0.1")
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [r for r in jobs.quality_scores(spark, folder).collect() if r.doc_id in truth]
    accepted = Counter((truth[r.doc_id], r.accepted) for r in found)
    assert accepted[1, True] >= 0.98 * (accepted[1, True] + accepted[1, False])
    assert accepted[0, False] >= 0.78 * (accepted[0, True] + accepted[0, False])
    labels = spark.createDataFrame([(3, 1), (6, None), (None, 1)], "doc_id long, quality int")
    assert quality.drop_low_quality(odd, labels).columns == odd.columns


# Empty tables


def test_empty_tables_give_no_rows(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        personal_data.find_personal_data(empty), simhash.near_duplicate_report(empty), mixing.mix_report(empty),
        exact_dedup.exact_duplicates(empty), passages.repeat_report(empty), language_id.predict_languages(empty),
        toxicity.score_toxicity(empty, labels), quality.score_quality(empty, labels), mixing.mixed_texts(empty),
        decontaminate.contamination(empty, spark.createDataFrame([], "item_id long, text string")),
        warc.archive_report(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
