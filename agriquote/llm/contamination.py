"""Documents that contain benchmark items, by fingerprints of item-sized windows.

Windows as long as an item get a SimHash of their word shingles. A fingerprint
is cut into blocks: if two differ in at most ``radius`` bits, then in some block
they differ in at most radius / blocks bits, so a table of all values that near
to an item's block finds every window within the radius. The found windows are
compared with the item exactly, by the weighted overlap of their shingles.
Stretches without a single benchmark shingle can't be similar and get no
fingerprints.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.words import ngram_hashes, slices, split_words

SHINGLE = 5
BLOCKS = 4
RADIUS = 23
ITEM_BYTES = 4 << 20

_BITS = np.arange(64, dtype=np.uint64)
_VALUES = np.arange(1 << 16, dtype=np.uint16)


def bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums of +1 and -1 per bit, from which any window's fingerprint follows."""
    signs = ((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, 0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start on."""
    high = (sums[starts + size] - sums[starts]) > 0
    return np.packbits(high, axis=1, bitorder="little").view("<u8").ravel()


class BlockIndex:
    """Finds all stored fingerprints within ``radius`` bits of a query."""

    def __init__(self, stored: np.ndarray, radius: int = RADIUS):
        self.stored, self.radius = stored, radius
        near = _VALUES[np.bitwise_count(_VALUES) <= radius // BLOCKS]
        self.tables = np.zeros((BLOCKS, 1 << 16), bool)
        for table, block in zip(self.tables, stored.view("<u2").reshape(-1, BLOCKS).T):
            for value in block:
                table[near ^ value] = True

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """(query index, stored index), nearest first."""
        blocks = queries.view("<u2").reshape(-1, BLOCKS)
        likely = np.flatnonzero(np.any([t[b] for t, b in zip(self.tables, blocks.T)], axis=0))
        distance = np.bitwise_count(queries[likely, None] ^ self.stored)
        found = np.argwhere(distance <= self.radius)
        for row, item in found[np.argsort(distance[tuple(found.T)], kind="stable")].tolist():
            yield int(likely[row]), item


def overlap(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags."""
    both = (a & b).total()
    return both / (a.total() + b.total() - both)


class Benchmark:
    """Items ready to be searched for, grouped by their length in words."""

    def __init__(self, items: list[tuple[int, str]], radius: int = RADIUS):
        words = split_words(pa.array([text for _, text in items], pa.string()), lower=True)
        groups = defaultdict(list)
        for (item_id, _), start, stop in zip(items, words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if stop > start:
                shingles = ngram_hashes(words.hashes[start:stop], min(SHINGLE, stop - start))
                groups[stop - start].append((item_id, shingles))
        self.groups, known = [], defaultdict(list)
        for length, members in sorted(groups.items()):
            prints = np.concatenate([fingerprints(bit_sums(s), np.zeros(1, int), len(s)) for _, s in members])
            self.groups.append((length, [i for i, _ in members], [Counter(s.tolist()) for _, s in members],
                                BlockIndex(prints, radius)))
            known[min(SHINGLE, length)] += [s for _, s in members]
        self.known = {size: np.unique(np.concatenate(s)) for size, s in known.items()}

    def matches(self, texts: pa.Array, least: float) -> Iterator[tuple[int, int, int, float]]:
        """(text index, item id, first word, similarity) of the best window per text and item."""
        words = split_words(texts, lower=True)
        for size, known in self.known.items():
            shingles = ngram_hashes(words.hashes, size)
            place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
            hits = np.flatnonzero(known[place] == shingles)
            rows = np.searchsorted(words.offsets, hits, side="right") - 1
            inside = hits + size <= words.offsets[rows + 1]
            hits, rows = hits[inside], rows[inside]
            for row in np.unique(rows).tolist():
                start, stop = words.offsets[row:row + 2].tolist()
                yield from ((row, *match) for match in self._in_text(
                    shingles[start:stop - size + 1], hits[rows == row] - start, size, least))

    def _in_text(self, shingles: np.ndarray, hits: np.ndarray, size: int, least: float):
        sums = bit_sums(shingles)
        for length, ids, bags, index in self.groups:
            if min(SHINGLE, length) != size:
                continue
            span = min(length - size + 1, len(shingles))
            starts = np.unique(hits[:, None] - np.arange(span))
            starts = starts[(starts >= 0) & (starts + span <= len(shingles))]
            best: dict[int, tuple[float, int]] = {}
            for at, item in index.search(fingerprints(sums, starts, span)):
                if best.get(item, (0.0,))[0] < 1:
                    start = int(starts[at])
                    alike = overlap(Counter(shingles[start:start + span].tolist()), bags[item])
                    if alike >= least:
                        best[item] = max(best.get(item, (0.0, 0)), (alike, -start))
            yield from ((ids[item], -start, alike) for item, (alike, start) in best.items())


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ITEM_BYTES, however many there are."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    for i in range(blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id, item_id, first_word and similarity of each benchmark item found in a document.

    Words are compared with A-Z folded. One row per document and item, for its
    best window. Texts or items without words match nothing; an item shorter than
    a shingle is one. Needs documents (doc_id, text) and benchmark (item_id,
    text); other columns are ignored.
    """
    schema = "doc_id long, item_id long, first_word int, similarity double"
    found = documents.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(benchmark):
        def search(batches, shared=documents.sparkSession.sparkContext.broadcast(items)):
            prepared = Benchmark(shared.value)
            for batch in batches:
                for part in slices(batch):
                    ids = part.column("doc_id").to_pylist()
                    rows = [(ids[row], *match) for row, *match in prepared.matches(part.column("text"), least)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else ((),) * 4, (
                            pa.int64(), pa.int64(), pa.int32(), pa.float64()))],
                        ["doc_id", "item_id", "first_word", "similarity"])
        found = found.union(documents.select("doc_id", "text").mapInArrow(search, schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; needs no shuffle."""
    for items in _item_blocks(benchmark):
        def clean(batches, shared=documents.sparkSession.sparkContext.broadcast(items)):
            prepared = Benchmark(shared.value)
            for batch in batches:
                for part in slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, *_ in prepared.matches(part.column("text"), least)]] = False
                    yield part.filter(pa.array(keep))
        documents = documents.mapInArrow(clean, documents.schema)
    return documents
