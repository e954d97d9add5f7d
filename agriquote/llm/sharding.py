"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are ordered by the hash of their text and cut into
contiguous shards so that the largest shard is as small as possible. The order
is explored from coarse to fine: groups whose hashes share leading bits form a
cell, only cells in which a cut may fall are opened, and the driver never holds
more than a few thousand cells. For each set of cells a binary search finds the
smallest capacity that greedy filling can meet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from agriquote.llm.staging import stage

FIRST_BITS = 12
MORE_BITS = 8
SLOT_ROWS = 100_000


@dataclass(frozen=True)
class Cell:
    """Neighbouring groups: those whose hash starts with ``prefix``, ``bits`` long."""

    bits: int
    prefix: int
    size: int
    groups: int

    @property
    def last_key(self) -> int:
        return ((self.prefix + 1) << (64 - self.bits)) - 1


def fill(cells: list[Cell], capacity: int, divisible: bool) -> list[int] | None:
    """Greedy cuts: indexes of the cells that open a new shard; None if one can't fit.

    ``divisible`` lets a cut fall anywhere inside a cell of several groups, which
    gives a bound no real cut can beat.
    """
    cuts, used = [], 0
    for i, cell in enumerate(cells):
        rest = cell.size
        if divisible and cell.groups > 1:
            while used + rest > capacity:
                rest -= capacity - used
                cuts.append(i)
                used = 0
        elif rest > capacity:
            return None
        elif used + rest > capacity:
            cuts.append(i)
            used = 0
        used += rest
    return cuts


def smallest_capacity(cells: list[Cell], shards: int, divisible: bool) -> int:
    """Smallest capacity at which greedy filling needs at most ``shards`` shards."""
    total = sum(cell.size for cell in cells)
    low, high = max(-(-total // shards), 1), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        cuts = fill(cells, middle, divisible)
        if cuts is not None and len(cuts) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def _open_cells(groups: DataFrame, cells: list[Cell]) -> list[Cell]:
    """The finer cells inside the given ones."""
    out = []
    for bits in sorted({cell.bits for cell in cells}):
        finer = min(bits + (MORE_BITS if bits else FIRST_BITS), 64)
        inside = groups.where(F.shiftright("key", 64 - bits).isin([c.prefix for c in cells if c.bits == bits])) \
            if bits else groups
        rows = inside.groupBy(F.shiftright("key", 64 - finer).alias("prefix")) \
            .agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect()
        out += [Cell(finer, row["prefix"], row["size"], row["groups"]) for row in rows]
    return out


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Last key of each shard but the final one, for ``groups`` (key, size).

    The result is the exact optimum over all contiguous partitions.
    """
    cells = sorted(_open_cells(groups, [Cell(0, 0, 0, 0)]), key=lambda c: c.last_key)
    while True:
        low, high = (smallest_capacity(cells, shards, divisible) for divisible in (True, False))
        last = len(cells) - 1
        ways = [fill(cells, capacity, divisible) or [] for capacity in (low, high) for divisible in (True, False)]
        ways = [way + [last] * (shards - len(way)) for way in ways if way or low == high]
        doubtful = {i for cut in zip(*ways) for i in range(max(min(cut) - 1, 0), max(cut) + 1) if cells[i].groups > 1}
        if low == high or not doubtful:
            return [cells[i - 1].last_key for i in fill(cells, high, False)]
        opened = _open_cells(groups, [cells[i] for i in doubtful])
        cells = sorted([c for i, c in enumerate(cells) if i not in doubtful] + opened, key=lambda c: c.last_key)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _key() -> Column:
    return F.xxhash64(_text())


def _size() -> Column:
    return (F.octet_length(_text()) + 1).cast("long")


def _shard(cuts: list[int]) -> Column:
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("key") > F.lit(cut)).cast("int")
    return shard


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``documents`` with a column ``shard`` (0 to shards - 1), replacing one of that name.

    A document weighs its UTF-8 bytes plus one; null and empty texts are equal.
    With fewer distinct texts than shards, some shards stay empty.
    """
    groups = stage(documents.select(_key().alias("key"), _size().alias("size"))
                   .groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    cuts = minimax_cuts(groups, shards)
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "shard"]
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (_key() > F.lit(cut)).cast("int")
    return documents.select(*columns, shard.alias("shard"))


def shard_slots(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, shard and slot.

    Slots count from 0 without gaps in each shard. They are numbered in parts
    dealt by doc_id, so a shard may be larger than a task.
    """
    rows = stage(documents.select("doc_id", _size().alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32"),
                                  _key().alias("key")), "text-keys")
    groups = stage(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    parts = rows.count() // SLOT_ROWS + 1
    placed = rows.withColumn("shard", _shard(minimax_cuts(groups, shards))) \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count() \
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "key")
    return placed.withColumn("place", F.row_number().over(inside)).join(offsets, ["shard", "part"]) \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
