"""Hard negatives and vector codes against plain whole-number versions, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from agriquote.llm import hard_negatives as negatives
from agriquote.llm import vector_codes
from agriquote.llm.whole_vectors import exact_products, whole_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, score string, id int"


def made_up(seed: int, rows: int, width: int = 8) -> list[tuple]:
    """Vectors around a few directions with repeats, odd values and clashing extra columns."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    out = []
    for i in range(rows):
        vector = [c + rng.gauss(0, 0.4) for c in rng.choice(centres)]
        if out and rng.random() < 0.1:
            vector = rng.choice([v for *_, v, _, _ in out if v]) or vector
        out.append((i, rng.choice([0, 1, 2, None]) if i % 9 == 0 else rng.randint(0, 2), vector, "x", 1))
    spoilt = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return out + [(rows + i, 1, vector, None, None) for i, vector in enumerate(spoilt)] + [(rows + 9, 2, [0.0] * width, "x", 1)]


def whole(rows: list[tuple]) -> dict[int, tuple[int | None, list[int]]]:
    usable = {i: (label, np.array(v, np.float32)) for i, label, v, *_ in rows if v and None not in v}
    return {i: (label, [math.floor(256 * float(x)) for x in v]) for i, (label, v) in usable.items() if np.isfinite(v).all()}


@pytest.mark.parametrize("top", [3, 1 << 20, 1 << 28, 1 << 29])
def test_products_are_exact(top):
    rng = np.random.default_rng(top)
    a, b = rng.integers(-top, top, (2, 7, 5), endpoint=True), rng.integers(-top, top, (2, 4, 5), endpoint=True)
    expected = [[[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b[i]] for u in a[i]] for i in range(2)]
    assert exact_products(a, b).tolist() == expected


def test_vectors_of_other_lengths_or_sizes_are_refused():
    for vectors in ([[1.0], [1.0, 2.0]], [[1e30]]):
        with pytest.raises(ValueError):
            whole_vectors(pa.record_batch({"embedding": vectors}), "embedding")


def plain_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    table = {i: x for i, x in whole(rows).items() if x[0] is not None}
    out = set()
    for a in anchors & table.keys():
        score = {i: sum(x * y for x, y in zip(table[a][1], v)) for i, (_, v) in table.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if table[i][0] == table[a][0]][:5]:
            near = [i for i in ranked if table[i][0] != table[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(near[:5], 1)}
    return out


@pytest.mark.parametrize("block", [1 << 15, 20])
def test_negatives_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block)
    rows = made_up(4, 400)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = negatives.hard_negatives(table, table.where("vec_id % 7 = 0")).collect()
    expected = plain_negatives(rows, set(range(0, 500, 7)))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def test_a_search_stops_before_the_end_of_its_list():
    rng = np.random.default_rng(2)
    narrow = np.floor(256 * (np.eye(16)[0] + rng.normal(0, 0.02, (40, 16)))).astype(np.int64)
    others = np.floor(256 * rng.normal(0, 0.2, (5000, 16))).astype(np.int64)
    known = negatives.Anchors(np.arange(40), np.zeros(40, np.int64), narrow)
    offered = []
    search = negatives.Search(known, np.arange(40), np.full(40, negatives.NOTHING), np.full(40, -negatives.NOTHING), True, 5)
    add = search._add
    search._add = lambda wishes, scores, ids: (offered.append(len(np.unique(ids))), add(wishes, scores, ids))
    vectors, ids = np.concatenate([narrow, others]), np.arange(5040)
    search.walk(ids, np.zeros(5040, np.int64), vectors)
    scores = narrow @ vectors.T
    np.fill_diagonal(scores, negatives.NOTHING)
    assert search.ids.tolist() == [np.lexsort((ids, -row))[:5].tolist() for row in scores]
    assert sum(offered) < 1000


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame(made_up(1, 30), SCHEMA)
    empty = table.where("false")
    assert negatives.hard_negatives(table, empty).isEmpty()
    assert negatives.hard_negatives(empty, empty).columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert vector_codes.compress_vectors(empty, 4).isEmpty()


def plain_codes(rows: list[tuple], parts: int, entries: int) -> dict[int, tuple]:
    table = whole(rows)
    width = len(next(iter(table.values()))[1]) // parts
    pieces = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, (_, v) in table.items()}
    books = [[pieces[i][p] for i in sorted(table)[:entries]] for p in range(parts)]

    def nearest(i, p):
        return min((sum((x - y) ** 2 for x, y in zip(pieces[i][p], entry)), n) for n, entry in enumerate(books[p]))

    for _ in range(2):
        found = {(i, p): nearest(i, p)[1] for i in table for p in range(parts)}
        for p in range(parts):
            for n in range(len(books[p])):
                mine = [pieces[i][p] for i in table if found[i, p] == n]
                if mine:
                    books[p][n] = tuple(sum(x) // len(mine) for x in zip(*mine))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    errors = {i: sum(nearest(i, p)[0] for p in range(parts)) for i in table}
    return {i: ("".join(f"{nearest(i, p)[1]:02x}" for p in range(parts)), errors[i],
                sum(e for j, e in errors.items() if table[j][0] == table[i][0]), digest) for i in table}


@pytest.mark.parametrize("rows, entries", [(300, 16), (6, 64)])
def test_codes_match_a_plain_version(spark, rows, entries):
    rows = made_up(8, rows)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 4, entries).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == plain_codes(rows, 4, entries)


def test_vectors_must_divide_into_parts(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame(made_up(8, 9), SCHEMA), 3)
