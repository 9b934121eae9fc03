"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored, text_or_empty

UNKNOWN = "und"
SLOT_BITS = 15
SMOOTHING = 0.5
BLOCK = 1 << 18
#: Languages that are counted or judged at once: a matrix of 32,768 slots and 4 bytes for each, 32 MB in all.
LANGUAGES = 256
#: Languages, their log priors, and the log probability of each slot in each.
Model = tuple[list[str], np.ndarray, np.ndarray]


def ngram_slots(text: str):
    """The hash slots of all character 1-, 2- and 3-grams of the lower-cased text, in arrays of bounded length."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(points), BLOCK):
        part = points[at : at + BLOCK + 2]
        grams = part * np.uint32(2654435761)
        yield (grams[:BLOCK] >> np.uint32(32 - SLOT_BITS)).astype(np.int32)
        for back in (1, 2):
            grams = (grams[:-1] ^ (part[back:] + np.uint32(back))) * np.uint32(2246822519)
            yield (grams[:BLOCK] >> np.uint32(32 - SLOT_BITS)).astype(np.int32)


def count_slots(labelled: DataFrame) -> DataFrame:
    """How often each hash slot occurs in each language: ``lang``, ``slot`` and ``n``, from ``text`` and ``lang``.

    The slot after the last counts texts. Every labelled text is counted, in
    its own partition first; rows without a language are left out.
    """

    def rows(counts: dict[str, np.ndarray]):
        for lang, own in counts.items():
            slots = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "slot": slots.astype(np.int32), "n": own[slots]})

    def counted(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if lang not in counts:
                    if len(counts) == LANGUAGES:
                        yield from rows(counts)
                        counts = {}
                    counts[lang] = np.zeros(2**SLOT_BITS + 1, np.int64)
                own = counts[lang]
                own[-1] += 1
                for slots in ngram_slots(text_or_empty(text)):
                    own[:-1] += np.bincount(slots, minlength=2**SLOT_BITS)
        yield from rows(counts)

    known = labelled.where("lang IS NOT NULL").select("text", "lang")
    return known.mapInPandas(counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))


def model_blocks(counts: DataFrame, languages: int = LANGUAGES) -> Iterator[Model]:
    """The model in blocks of at most ``languages``: their names, log priors and log probabilities (slots x languages)."""
    texts = counts.where(F.col("slot") == 2**SLOT_BITS)
    langs = sorted(r.lang for r in texts.select("lang").collect())
    total = texts.agg(F.sum("n")).first()[0]
    for at in range(0, len(langs), languages):
        own = langs[at : at + languages]
        found = counts.where(F.col("lang").between(own[0], own[-1])).toArrow()
        table = np.zeros((2**SLOT_BITS + 1, len(own)))
        table[found["slot"].to_numpy(), np.searchsorted(own, found["lang"].to_pylist())] = found["n"].to_numpy()
        smooth = table[:-1] + SMOOTHING
        yield own, np.log(table[-1] / total), np.log(smooth / smooth.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, models: Iterable[Model]) -> DataFrame:
    """``doc_id`` and ``held_out`` of ``docs`` with ``lang_pred`` and its probability ``score``.

    Each block of the model in turn judges every text, which keeps the best
    language so far, its log likelihood ``top``, and the sum of all
    likelihoods against it, ``mass``. A null text or one without a letter is
    ``und`` with score 0, as is every text when no language was learned. Equal
    likelihoods give the first language by name.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, text string, lang_pred string, top double, mass double"
    start = {"lang_pred": F.lit(UNKNOWN), "top": F.lit(float("-inf")), "mass": F.lit(0.0)}
    judged = docs.select("doc_id", "held_out", "text").withColumns(start)
    for model in models:
        judged = judged.mapInPandas(_judge(docs.sparkSession.sparkContext.broadcast(model)), schema)
    return judged.select("doc_id", "held_out", "lang_pred", F.when(F.col("mass") > 0, 1 / F.col("mass")).otherwise(0.0).alias("score"))


def _judge(shared: Broadcast):
    def better(text: str, lang: str, top: float, mass: float) -> tuple[str, float, float]:
        langs, priors, matrix = shared.value
        if not any(map(str.isalpha, text)):
            return lang, top, mass
        total = priors.copy()
        for slots in ngram_slots(text):
            total += matrix[slots].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        own = float(np.exp(total - total[best]).sum())
        if total[best] > top:
            return langs[best], float(total[best]), own + mass * float(np.exp(top - total[best]))
        return lang, top, mass + own * float(np.exp(total[best] - top))

    def judged(batches):
        for rows in batches:
            found = [better(text_or_empty(t), *state) for t, *state in zip(rows["text"], rows["lang_pred"], rows["top"], rows["mass"])]
            rows[["lang_pred", "top", "mass"]] = pd.DataFrame(found, columns=["lang_pred", "top", "mass"], index=rows.index)
            yield rows

    return judged


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents and predict the language of all of them.

    ``held_out`` marks the third that is not learned from: ids whose CRC-32
    leaves remainder 1 by 3. Rows without an id are held out as well. One row
    per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    folds = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    counts = stored(count_slots(folds.where("NOT held_out")), "language_counts")
    return identify(folds, model_blocks(counts))
