"""Vectors as exact whole numbers, and their products without rounding.

Floating-point matrix products are fast but exact only below 2^53. Whole numbers
are therefore cut into limbs whose products stay below that, multiplied limb by
limb, and put together again as 64-bit integers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCALE = 256
EXACT_BITS = 53


def whole_vectors(batch: pa.RecordBatch, column: str, scale: int = SCALE) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows with a usable vector, and floor(``scale`` * x) of their components.

    Rows whose vector is null or empty, or holds a null, NaN or infinite component,
    are left out. All other vectors must have the same length, and squared
    distances between them must fit 64 bits; otherwise a ValueError is raised.
    """
    sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0)
    batch = batch.filter(pc.greater(sizes, 0))
    if not batch.num_rows:
        return batch, np.empty((0, 0), np.int64)
    vectors = batch.column(column)
    flat = pc.fill_null(vectors.flatten().cast(pa.float64()), math.nan).to_numpy(zero_copy_only=False)
    width = len(vectors[0])
    if pc.min_max(pc.list_value_length(vectors)).as_py() != {"min": width, "max": width}:
        raise ValueError(f"vectors in {column} differ in length")
    values = flat.reshape(-1, width)
    usable = np.isfinite(values).all(1)
    values = np.floor(values[usable] * scale)
    if np.abs(values).max(initial=0) >= 2 ** 30 / math.sqrt(width):
        raise ValueError(f"components in {column} are too large for exact distances")
    return batch.filter(pa.array(usable)), values.astype(np.int64)


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed limbs below 2^``bits``, lowest first, as floats; at least one."""
    out = []
    while not out or values.any():
        low = np.fmod(values, 1 << bits)
        out.append(low.astype(np.float64))
        values = (values - low) >> bits
    return out


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of int64 arrays (any leading dimensions), free of rounding."""
    bits = (EXACT_BITS - math.ceil(math.log2(max(left.shape[-1], 1)))) // 2
    total = 0
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            total = total + ((a @ np.swapaxes(b, -1, -2)).astype(np.int64) << bits * (i + j))
    return total
