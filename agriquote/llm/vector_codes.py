"""Product-quantization codes for vectors, computed in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. All distances are exact integers, so the
codes don't depend on how rows are spread over machines.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.functions.joins import broadcast_if, row_bound
from agriquote.llm.staging import stage
from agriquote.llm.whole_vectors import exact_products, whole_vectors

BLOCK_ROWS = 1024


def split_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (n, width) as (parts, n, width / parts)."""
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def nearest_entries(pieces: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part and row, the nearest entry (the first of equals) and its squared distance."""
    sizes = (codebooks * codebooks).sum(-1)[:, None, :]
    distances = sizes - 2 * exact_products(pieces, codebooks)
    found = distances.argmin(-1)
    return found, np.take_along_axis(distances, found[..., None], -1)[..., 0] + (pieces * pieces).sum(-1)


def _assigned(batches, codebooks: np.ndarray):
    """(rows, their parts, nearest entries, squared distances) in small blocks."""
    for batch in batches:
        batch, vectors = whole_vectors(batch, "embedding")
        for start in range(0, len(vectors), BLOCK_ROWS):
            pieces = split_parts(vectors[start:start + BLOCK_ROWS], len(codebooks))
            yield batch.slice(start, BLOCK_ROWS), pieces, *nearest_entries(pieces, codebooks)


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the ``entries`` smallest ids, as (part, entry, component)."""

    def usable(batches):
        for batch in batches:
            batch, values = whole_vectors(batch, "embedding")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(list(values), pa.list_(pa.int64()))],
                                             ["vec_id", "vector"])

    first = vectors.mapInArrow(usable, "vec_id long, vector array<long>").orderBy("vec_id").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0].vector) % parts:
        raise ValueError(f"vectors of {len(first[0].vector)} components can't be cut into {parts} equal parts")
    return split_parts(np.array([r.vector for r in first], np.int64), parts)


def moved_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; unused ones stay.

    Every task sends one row per entry, so what is shuffled and collected depends
    on the size of the codebooks alone.
    """
    parts, entries, width = codebooks.shape
    columns = [f"sum_{i}" for i in range(width)]

    def totals(batches):
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for _, pieces, found, _ in _assigned(batches, codebooks):
            slots = (found + np.arange(parts)[:, None] * entries).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            np.add.at(sums, slots, pieces.reshape(-1, width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *(pa.array(c) for c in sums[used].T)],
                                         ["slot", "members", *columns])

    schema = ", ".join(f"{c} long" for c in ["slot", "members", *columns])
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["members", *columns]]
    moved = codebooks.reshape(-1, width).copy()
    for row in vectors.mapInArrow(totals, schema).groupBy("slot").agg(*exact).collect():
        moved[row.slot] = [int(row[c]) // int(row.members) for c in columns]
    return moved.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks after ``rounds`` of assigning all vectors and moving the entries."""
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = moved_codebooks(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits per part) and error (squared distance) of each vector."""

    def codes(batches):
        for rows, _, found, errors in _assigned(batches, codebooks):
            digits = found.T.astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id").cast(pa.int64()), rows.column("label").cast(pa.int64()),
                 pa.array([row.tobytes().hex() for row in digits], pa.string()), pa.array(errors.sum(0))],
                ["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(codes, "vec_id long, label long, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of all vectors with the error of each row and of each label.

    Needs ``vec_id``, a whole-number ``label`` and ``embedding``; other columns are
    ignored. Components count as floor(256 * x). Rows without a usable vector
    (null, empty, or with a null, NaN or infinite component) are left out, rows
    without a label form a label of their own, and equal rows get equal codes. With
    fewer vectors than ``entries`` (256 at most) the codebooks are as small as that.
    ``codebooks_sha256`` tells which codebooks a code belongs to.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stage(encode_vectors(vectors, codebooks), "codes")
    # A hot label is one row here, summed before the shuffle.
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if(totals, row_bound(totals)), F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
