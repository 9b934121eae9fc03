"""The corpus pipeline and its filters on small made-up tables: no unique text is lost, also where ids repeat."""

import corpus_pipeline
import numpy as np
import pandas as pd
import pytest

from fleetlens.llm import common, decontaminate, exact_dedup, mixing, quality, simhash, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)


def texts(df):
    return sorted((r.doc_id or 0, r.text) for r in df.collect())


def test_exact_copies_go_and_other_texts_under_their_id_stay(spark):
    docs = frame(spark, [(5, "alpha only here"), (5, "shared text"), (9, "shared text"), (None, "shared text"), (7, None), (8, "")])
    assert texts(exact_dedup.drop_exact_duplicates(docs)) == [(0, "shared text"), (5, "alpha only here"), (8, ""), (9, "shared text")]


def test_near_copies_go_and_other_texts_under_their_id_stay(spark):
    docs = frame(spark, [(5, "one two three four"), (9, "ONE two three FOUR"), (9, "something else entirely now")])
    assert texts(simhash.drop_near_duplicates(docs)) == [(5, "one two three four"), (9, "something else entirely now")]


def test_contaminated_texts_go_and_other_texts_under_their_id_stay(spark):
    item = "the answer to this made up question is forty two indeed"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, [(1, f"copied: {item}."), (1, "a clean text"), (2, item[:20]), (None, item)])
    assert texts(decontaminate.drop_contaminated(docs, benchmark)) == [(0, item), (1, "a clean text"), (2, item[:20])]


def test_a_large_benchmark_sends_windows_and_no_whole_texts(spark, monkeypatch):
    docs = frame(spark, [(i, " ".join(f"w{j}" for j in range(i, i + 40))) for i in range(5)])
    benchmark = spark.createDataFrame([(1, " ".join(f"w{j}" for j in range(30, 45)))], "item_id long, text string")
    expected = sorted(map(str, decontaminate.contamination(docs, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "is_small", lambda df: False)
    assert sorted(map(str, decontaminate.contamination(docs, benchmark).collect())) == expected
    words = docs.select("doc_id", decontaminate.text_key().alias("text_key"), decontaminate.normalised_words(docs.text).alias("words"))
    grams = decontaminate.benchmark_ngrams(benchmark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = decontaminate._occurrences(words, grams, 10)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sent = plan[plan.index("Join") :].split("\n")[1]
    assert "own" in sent and "words#" not in sent.split("AS own")[-1]


def test_quality_keeps_repeated_rows_and_judges_each_text_under_an_id(spark):
    rng = np.random.default_rng(1)
    say = lambda: " ".join(rng.choice([f"word{i}" for i in range(40)], 60))
    rows = [(i, say()) for i in range(40)]
    docs = frame(spark, [*rows, rows[3], (4, "zq xk vv jj " * 30)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40) if i != 4], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, labels).count() == 42
    kept = texts(quality.drop_low_quality(docs, labels))
    assert rows[4] in kept and kept.count(rows[3]) == 2


def test_filters_hand_long_texts_to_python_in_small_batches(spark, monkeypatch):
    docs = frame(spark, [(i, f"{i} " + "word " * 20_000) for i in range(60)]).coalesce(1)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    most = {}

    def rows_together(df, name):
        sizes = docs.select("text").mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
        most[name] = max(r.n for r in sizes.collect())
        return common.stored(df, name)

    for module in (quality, exact_dedup, simhash):
        monkeypatch.setattr(module, "stored", rows_together)
    quality.drop_low_quality(docs, labels)
    exact_dedup.drop_exact_duplicates(docs)
    simhash.drop_near_duplicates(docs)
    with_texts = ("surprise_of_model", "recipes", "shared_identifiers", "fingerprints")
    assert all(most[name] <= 12 for name in with_texts)
    # The session's own setting holds again afterwards.
    assert most["near_duplicates"] == 60 and spark.conf.get(common.BATCH_CONF, None) is None


def test_python_tasks_give_freed_memory_back():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * 4096

    last = []

    def work(rows):
        held = [bytes(2000) for _ in range(100_000)]
        last.append(held[-1])
        yield len(held)

    before = resident()
    assert list(common.giving_back(work)([])) == [100_000]
    assert resident() - before < 100 << 20


def test_pages_under_one_id_have_lengths_of_their_own(spark):
    pages = spark.createDataFrame([(7, "u", "A"), (7, "u", "BBBB"), (3, "v", "A")], "page_id long, url string, html string")
    found = {(r.page_id, r.record_type, r.payload_bytes, r.refers_to) for r in warc.archive_report(pages).collect()}
    assert found == {(7, "response", 1, None), (7, "response", 4, None), (3, "revisit", 1, 7)}


def test_the_order_of_the_mix_stays_beside_a_column_of_its_name(spark):
    docs = frame(spark, [(i, f"text number {i}") for i in range(5)])
    slots = sorted((r.slot, r.text) for r in mixing.mixed_texts(docs, block_words=2).collect())
    mixed = mixing.mixed_texts(docs.selectExpr("*", "'own' AS slot"), block_words=2).collect()
    assert sorted((r.mix_slot, r.text) for r in mixed) == slots and len(dict(slots)) > 1
    assert {r.slot for r in mixed} == {"own"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with ids that repeat, exact and near copies, and one benchmark passage."""
    rng = np.random.default_rng(2)
    say = lambda n: " ".join(rng.choice([f"word{i}" for i in range(200)], n))
    rows = [(i, say(50)) for i in range(60)]
    leak = say(12)
    rows += [(100, rows[0][1]), (1, rows[2][1]), (3, say(50)), (101, rows[5][1].upper()), (102, f"{say(20)} {leak}"), (None, say(50))]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "ab"[n % 2], 0) for n, (i, t) in enumerate(rows)], DOCS)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows, leak


def test_pipeline_follows_every_unique_text(spark, folder):
    path, rows, leak = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    judged = corpus_pipeline.filter_quality(spark, docs, path)
    kept = {r.text for r in judged.collect()}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        judged = stage(spark, judged, path)
        assert judged.columns == docs.columns, name
    # Copies in capitals are near copies; one text of each group stays.
    expected = {t.lower() for t in kept if leak not in t}
    found = [r.text.lower() for r in judged.collect()]
    assert len(found) == len(set(found)) == len(expected) and set(found) == expected
    assert len(expected) > 55
    mixed = corpus_pipeline.run(spark, path)
    assert {r.text.split()[0].lower() for r in mixed.collect()} <= {w.lower() for _, t in rows for w in t.split()}
