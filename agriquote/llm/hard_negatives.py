"""Hard negatives for training embedding models: rows of another label that score close to a positive.

Anchors that point in similar directions form a cluster and share one list of
candidates, sorted once by the highest score that any member could reach: the
candidate's length times the cosine of its angle to the cluster's centre, less
the cluster's radius. Every anchor walks that list until no later candidate can
enter its result, which certifies that the result is complete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agriquote.llm.staging import stage
from agriquote.llm.whole_vectors import exact_products, whole_vectors

# Anchors sent to the executors at once, with all that is sought for them.
BLOCK_ANCHORS = 1 << 15
CLUSTER_ANCHORS = 32
NOTHING = -(1 << 62)
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and lengths; a zero vector has no direction."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(-1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


@dataclass
class Anchors:
    """A block of anchors, grouped by direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        directions, self.lengths = _unit(self.vectors)
        self.centres = directions[::CLUSTER_ANCHORS]
        for _ in range(4):
            self.cluster = (directions @ self.centres.T).argmax(1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.cluster, directions)
            self.centres = _unit(sums)[0]
        angles = np.arccos(np.clip((directions * self.centres[self.cluster]).sum(1), -1, 1))
        self.radii = np.zeros(len(self.centres))
        np.maximum.at(self.radii, self.cluster, angles)


class Search:
    """The best ``k`` rows for each of many wishes: an anchor, a label side and a range of scores."""

    def __init__(self, anchors: Anchors, of: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.anchors, self.of, self.low, self.high, self.same_label = anchors, of, low, high, same_label
        self.scores, self.ids = np.full((len(of), k), NOTHING), np.zeros((len(of), k), np.int64)

    def _add(self, wishes: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows into the results: higher scores first, then smaller ids."""
        k, touched = self.scores.shape[1], np.unique(wishes)
        wishes = np.concatenate([wishes, np.repeat(touched, k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, wishes))
        best = order[np.searchsorted(wishes[order], touched)[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Offer some rows to every wish."""
        anchors = self.anchors
        directions, lengths = _unit(vectors)
        cosines = directions @ anchors.centres.T
        for cluster in np.unique(anchors.cluster):
            wishes = np.flatnonzero(anchors.cluster[self.of] == cluster)
            # The margins cover rounding in angles and lengths.
            apart = np.arccos(np.clip(cosines[:, cluster], -1, 1)) - anchors.radii[cluster] - 1e-6
            reach = lengths * np.cos(np.maximum(apart, 0))
            shared, start, step = np.argsort(-reach), 0, 256
            while start < len(shared):
                need = np.maximum(self.low[wishes], self.scores[wishes, -1])
                open_ = anchors.lengths[self.of[wishes]] * reach[shared[start]] + 1 >= need
                wishes, need = wishes[open_], need[open_]
                if not len(wishes):
                    break
                part = shared[start:start + step]
                members, which = np.unique(self.of[wishes], return_inverse=True)
                scores = exact_products(anchors.vectors[members], vectors[part])[which]
                of = self.of[wishes][:, None]
                fits = ((scores >= need[:, None]) & (scores <= self.high[wishes][:, None]) & (ids[part] != anchors.ids[of])
                        & ((labels[part] == anchors.labels[of]) == self.same_label))
                row, at = np.nonzero(fits)
                if len(row):
                    self._add(wishes[row], scores[row, at], ids[part][at])
                start, step = start + step, step * 2


def _search_rows(rows: DataFrame, anchors: Anchors, of: np.ndarray, positives: np.ndarray, low: np.ndarray,
                 high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows for each wish over a whole table, ranked from 1."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, of, positives, low, high))

    def best(batches):
        anchors, of, positives, low, high = shared.value
        search = Search(anchors, of, low, high, same_label, k)
        for batch in batches:
            batch, vectors = whole_vectors(batch, "embedding")
            if batch.num_rows:
                search.walk(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors)
        wish, at = np.nonzero(search.scores != NOTHING)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchors.ids[of[wish]], positives[wish], high[wish], search.ids[wish, at], search.scores[wish, at])],
            ["anchor_id", "positive_id", "positive_score", "id", "score"])

    in_order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(best, FOUND).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """For each anchor and positive, the first ``negatives`` rows of another label that score nearly as high.

    ``rows`` and ``anchors``, some of these rows, hold ``vec_id``, a whole-number
    ``label`` and ``embedding``; other columns are ignored. A score is the inner
    product of floor(256 * x). Higher scores come first, then smaller ids. An
    anchor's positives are its first ``positives`` other rows of the same label; a
    negative scores between ``least`` percent of a positive's score and that score,
    so positives below 0 have none. Rows without a label or a usable vector (null,
    empty, or with a null, NaN or infinite component) take no part. No anchors or
    no rows give an empty result.

    Anchors go out in blocks of about ``BLOCK_ANCHORS``, each of which is compared
    with all rows where these lie; only results are shuffled.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where("label is not null and vec_id is not null").select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")

    rows, anchors = whole(rows), whole(anchors)
    blocks = max(math.ceil(anchors.count() / BLOCK_ANCHORS), 1)
    found = []
    for block in range(blocks):
        here = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        batch, vectors = whole_vectors((here.to_batches() or [pa.RecordBatch.from_pylist([], here.schema)])[0], "embedding")
        if not batch.num_rows:
            continue
        known = Anchors(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), vectors)
        every = np.arange(len(known.ids))
        any_low, any_high = np.full(len(every), NOTHING), np.full(len(every), -NOTHING)
        near = _search_rows(rows, known, every, every, any_low, any_high, True, positives) \
            .select("anchor_id", "id", "score").toPandas()
        order = np.argsort(known.ids)
        of = order[np.searchsorted(known.ids, near.anchor_id.to_numpy(), sorter=order)]
        top = near.score.to_numpy()
        found.append(stage(_search_rows(rows, known, of, near.id.to_numpy(), -(-least * top // 100), top, False, negatives)
                           .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                   F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                     "positive_score long, negative_score long")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
