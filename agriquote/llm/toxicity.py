"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, folded and hashed. Beside a weight per
term the model learns a short vector per term whose products score pairs, so an
insult can weigh more next to a group name than alone. Scoring is a plain map
over whole texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
PREFIXES = (4, 5)
TRAINING_ROWS = 6_000
PAIR_BLOCK = 1_000
KNOWN_WORDS = 200_000
_EDGE_MARKS = ".,;:!?\"'()[]|*$%&#<>"


class _Terms(dict):
    """Term buckets by word; starts afresh when full, so memory stays bounded."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        bare = word.strip(_EDGE_MARKS)
        terms = [bare] + [f"{bare[:n]}*" for n in PREFIXES if len(bare) >= n] if bare else []
        self[word] = found = tuple(zlib.crc32(t.encode()) % BUCKETS for t in terms)
        return found


def text_terms(text: str | None, known: _Terms) -> np.ndarray:
    """Distinct term buckets of a whole text; none for a null or empty one."""
    found: set[int] = set()
    for word in set((text or "").lower().split()):
        found.update(known[word])
    return np.fromiter(found, np.int64, len(found))


@dataclass
class FactorizationMachine:
    """bias + sum of weights + sum over pairs of the products of their vectors."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, terms: np.ndarray) -> float:
        v = self.vectors[terms]
        total = v.sum(0)
        return float(self.bias + self.weights[terms].sum() + (total @ total - (v * v).sum()) / 2)

    def score(self, terms: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(terms), -30, 30))))


def likelihood_gain(toxic: np.ndarray, every: np.ndarray, share: float) -> np.ndarray:
    """Twice the log-likelihood gained by a toxic share of its own for so many of ``every`` rows."""
    out = np.zeros(np.shape(every))
    for count, expected in ((toxic, every * share), (every - toxic, every * (1 - share))):
        some = count > 0
        out[some] += 2 * count[some] * np.log(count[some] / expected[some])
    return out


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, least: float, pair_least: float, frequent: float) -> np.ndarray:
    """Which term buckets tell anything about the label, alone or together with another.

    A term counts if its own evidence reaches ``least``. Of the others, those in a
    share ``frequent`` of the rows or more count if some pair of them reaches
    ``pair_least``; pairs are many, so they need more.
    """
    share = min(max(labels.mean() if len(labels) else 0.5, 1e-6), 1 - 1e-6)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    terms = np.concatenate([*rows, np.empty(0, np.int64)])
    every = np.bincount(terms, minlength=BUCKETS)
    telling = likelihood_gain(np.bincount(terms, labels[row], BUCKETS), every, share) >= least
    rest = np.flatnonzero(~telling & (every >= max(frequent * len(rows), pair_least / 20)))
    found = np.zeros(len(rest), bool)

    def presence(part: np.ndarray) -> np.ndarray:
        """One row per text, one column per term of ``part``."""
        at = np.minimum(np.searchsorted(part, terms), len(part) - 1)
        here = part[at] == terms
        out = np.zeros((len(rows), len(part)), np.float32)
        out[row[here], at[here]] = 1
        return out

    blocks = [slice(i, i + PAIR_BLOCK) for i in range(0, len(rest), PAIR_BLOCK)]
    for i, one in enumerate(blocks):
        left = presence(rest[one]).T
        for other in blocks[i:]:
            right = presence(rest[other])
            gain = likelihood_gain((left * labels.astype(np.float32)) @ right, left @ right, share) >= pair_least
            found[one] |= gain.any(1)
            found[other] |= gain.any(0)
    telling[rest[found]] = True
    return telling


def fit_machine(rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 20,
                rate: float = 0.1, decay: float = 1e-4, least: float = 20, pair_least: float = 60,
                frequent: float = 0.02, seed: int = 1) -> FactorizationMachine:
    """Train by adaptive gradient steps on log loss.

    Only ``telling_terms`` take part, so the mass of ordinary words adds no noise to
    long texts.
    """
    random = np.random.default_rng(seed)
    seen = telling_terms(rows, labels, least, pair_least, frequent)
    vectors = np.where(seen[:, None], random.normal(0, 0.1, (BUCKETS, factors)), 0)
    model = FactorizationMachine(0.0, np.zeros(BUCKETS), vectors)
    rows = [terms[seen[terms]] for terms in rows]
    w_sum, v_sum, b_sum = np.full(BUCKETS, 1e-2), np.full((BUCKETS, factors), 1e-2), 1e-2
    for _ in range(epochs):
        for i in random.permutation(len(rows)).tolist():
            terms = rows[i]
            slope = (model.score(terms) - labels[i])
            b_sum += slope * slope
            model.bias -= rate * slope / b_sum ** 0.5
            grad = slope + decay * model.weights[terms]
            w_sum[terms] += grad * grad
            model.weights[terms] -= rate * grad / np.sqrt(w_sum[terms])
            v = model.vectors[terms]
            grad = slope * (v.sum(0) - v) + decay * v
            v_sum[terms] += grad * grad
            model.vectors[terms] -= rate * grad / np.sqrt(v_sum[terms])
    return model


def training_ids(labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``max_rows`` of the labelled rows (doc_id, label), chosen by a hash of doc_id.

    The same ones each time, whatever the texts; rows without a label are left out.
    """
    return labels.where("label is not null").select("doc_id", F.col("label").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)


def train_on(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, **parameters) -> FactorizationMachine:
    """Fit on the texts of ``documents`` that ``training_ids`` chooses from ``labels`` (doc_id, label 0 or 1).

    The chosen ids, bounded by ``max_rows``, go to the texts, which are not shuffled.
    """
    def terms(batches):
        known = _Terms()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([text_terms(t.as_py(), known) for t in batch.column("text")], pa.list_(pa.int64())),
                 batch.column("label")], ["doc_id", "terms", "label"])

    chosen = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(training_ids(labels, max_rows)), "doc_id")
    rows = sorted(chosen.mapInArrow(terms, "doc_id long, terms array<long>, label int").collect())
    return fit_machine([np.array(r["terms"], np.int64) for r in rows], np.array([r["label"] for r in rows], float), **parameters)


def score_toxicity(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of each whole text.

    Null and empty texts get the score of a text without terms. Other columns
    are ignored.
    """
    used = np.flatnonzero(model.weights)
    sparse = documents.sparkSession.sparkContext.broadcast((model.bias, used, model.weights[used], model.vectors[used]))

    def scores(batches):
        bias, used, weights, vectors = sparse.value
        machine = FactorizationMachine(bias, np.zeros(BUCKETS), np.zeros((BUCKETS, vectors.shape[1])))
        machine.weights[used], machine.vectors[used] = weights, vectors
        known = _Terms()
        for batch in batches:
            found = np.array([machine.score(text_terms(t.as_py(), known)) for t in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double, predicted int")
