"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the machine learns a short vector for each;
the dot product of two vectors is the weight of both terms in one text, such
as an insult beside the name of a group.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import text_or_empty

TERM = re.compile(r"[^\W\d_]+")
SLOT_BITS = 18
FACTORS = 4
#: Labelled documents that the model is fitted on at most, spread evenly over the ids by hash.
SAMPLE_ROWS = 20_000
#: Terms get weights only if their chi-squared statistic with the label, in all texts or in those with a telling term, is at least this: about one in 100,000 by chance.
LEAST_CHI2 = 20.0
#: Documents of each kind that chance must give for a term to be judged beside another.
LEAST_EXPECTED = 5
EPOCHS, BATCH, RATE, DECAY = 20, 64, 0.3, 1e-4
THRESHOLD = 0.3


def term_slots(text: str) -> np.ndarray:
    """The hash slots of the distinct lower-cased words of a text."""
    terms = set(TERM.findall(text.lower()))
    hashes = np.fromiter((xxhash.xxh32_intdigest(t.encode("utf-8", "replace")) for t in terms), np.uint32, len(terms))
    return np.unique(hashes >> np.uint32(32 - SLOT_BITS)).astype(np.int32)


class Machine(NamedTuple):
    """Bias, a weight for each slot, and a row of factors for each slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def score(slots: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> float:
    """The probability that a text with these terms is toxic."""
    own = factors[slots]
    pairs = (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum() / 2
    return float(1 / (1 + np.exp(-np.clip(bias + weights[slots].sum() + pairs, -30, 30))))


def chi_squared(documents: list[np.ndarray], labels: np.ndarray, least_expected: float = 0) -> np.ndarray:
    """For every slot, how far its presence and the label are from independent.

    0 where chance alone would give fewer than ``least_expected`` documents of some kind.
    """
    slots = np.concatenate([*documents, np.zeros(0, np.int32)])
    seen = np.bincount(slots, minlength=2**SLOT_BITS)
    toxic = np.bincount(slots, np.repeat(labels, [len(d) for d in documents]), 2**SLOT_BITS)
    n, positive = len(labels), labels.sum()
    spread = seen * (n - seen) * positive * (n - positive)
    rarest = np.minimum(seen, n - seen) * min(positive, n - positive)
    return np.where(rarest >= least_expected * n, n * (toxic * n - seen * positive) ** 2 / np.maximum(spread, 1), 0)


def telling_terms(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For every slot, whether it tells the label by itself or beside a term that does."""
    alone = chi_squared(documents, labels) >= LEAST_CHI2
    having: dict[int, list[int]] = {}
    for i, slots in enumerate(documents):
        for slot in slots[alone[slots]].tolist():
            having.setdefault(slot, []).append(i)
    telling = alone.copy()
    for places in having.values():
        telling |= chi_squared([documents[i] for i in places], labels[places], LEAST_EXPECTED) >= LEAST_CHI2
    return telling


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Machine:
    """Fit by mini-batches with per-parameter rates; no documents give a machine that scores by its bias alone."""
    weights, factors = np.zeros(2**SLOT_BITS, np.float32), np.zeros((2**SLOT_BITS, FACTORS), np.float32)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.log(rate / (1 - rate))
    telling = telling_terms(documents, labels)
    documents = [d[telling[d]] for d in documents]
    random = np.random.default_rng(seed)
    used = np.flatnonzero(telling)
    factors[used] = random.normal(0, 0.01, (len(used), FACTORS))
    weight_steps, factor_steps = np.full(2**SLOT_BITS, 1e-6), np.full((2**SLOT_BITS, FACTORS), 1e-6)
    for _ in range(EPOCHS):
        order = random.permutation(len(documents))
        for at in range(0, len(order), BATCH):
            batch = order[at : at + BATCH]
            slots = np.concatenate([documents[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(documents[i]) for i in batch])
            own = factors[slots]
            sums = np.stack([np.bincount(owner, own[:, k], len(batch)) for k in range(FACTORS)], axis=1)
            squares = np.bincount(owner, (own**2).sum(axis=1), len(batch))
            raw = bias + np.bincount(owner, weights[slots], len(batch)) + ((sums**2).sum(axis=1) - squares) / 2
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            bias -= RATE * error.mean()
            places, where = np.unique(slots, return_inverse=True)
            step = np.bincount(where, error[owner], len(places)) / len(batch) + DECAY * weights[places]
            weight_steps[places] += step**2
            weights[places] -= (RATE * step / np.sqrt(weight_steps[places])).astype(np.float32)
            pull = error[owner, None] * (sums[owner] - own)
            step = np.stack([np.bincount(where, pull[:, k], len(places)) for k in range(FACTORS)], axis=1) / len(batch)
            step += DECAY * factors[places]
            factor_steps[places] += step**2
            factors[places] -= (RATE / 10 * step / np.sqrt(factor_steps[places])).astype(np.float32)
    return Machine(float(bias), weights, factors)


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Machine:
    """Fit on at most ``rows`` labelled documents: those whose hashed ids come first.

    ``labels`` has ``doc_id`` and ``toxic``; rows where either is null are
    left out, and of contradicting labels the toxic one counts.
    """
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def listed(batches):
        for batch in batches:
            slots = [term_slots(text_or_empty(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "slots": slots, "toxic": batch["toxic"]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = sample.mapInPandas(listed, f"doc_id {id_type}, slots array<int>, toxic int").toArrow().sort_by("doc_id")
    slots = [own.values.to_numpy() for own in found["slots"]]
    return fit(slots, found["toxic"].to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Labels are learned only where the id's CRC-32 does not leave remainder 2
    by 4; ``held_out`` marks the others, and rows without an id. Only the
    text is scored. A null or empty text gets the score of a text without
    known terms.
    """
    outside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = train(docs, labels.where(~outside))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scored(batches):
        for rows in batches:
            scores = [score(term_slots(text_or_empty(t)), *shared.value) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "held_out": rows["held_out"], "score": scores})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    folds = docs.select("doc_id", outside.alias("held_out"), "text")
    result = folds.mapInPandas(scored, f"doc_id {id_type}, held_out boolean, score double")
    return result.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
