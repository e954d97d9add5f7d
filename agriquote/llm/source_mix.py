"""Mixing sources to target shares by balanced sampling.

Every document of a source is due the same number of copies: the source's target
over its size. The whole part is certain; the fraction is an inclusion
probability, settled by the cube method. Probabilities move along directions
that keep both the number of documents and their words unchanged, until each is
0 or 1. A source is dealt over blocks that fit a task; each block settles all but
two of its documents, and these meet in the next, much smaller pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.staging import stage

BLOCK_ROWS = 50_000
LANDING_UNITS = 12


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                   most_repeats: float = 3) -> dict[str | None, float]:
    """Split the total size by weight, no source above ``most_repeats`` times its own.

    What a capped source can't take is shared by weight among the others.
    """
    targets, left, rest = {}, dict(sizes), float(sum(sizes.values()))
    while left:
        weight = sum(weights[s] for s in left)
        full = [s for s in left if rest * weights[s] > most_repeats * left[s] * weight]
        if not full:
            return targets | {s: rest * weights[s] / weight if weight else 0.0 for s in left}
        for source in full:
            targets[source] = most_repeats * float(left.pop(source))
            rest -= targets[source]
    return targets


def settle(chances: np.ndarray, sizes: np.ndarray, seed: int, finish: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum.

    All but two get there. With ``finish`` these two and a few units held back for
    the landing, of all sizes if the units come sorted, are rounded in the way that
    stays nearest to the kept sums.
    """
    random = np.random.default_rng(seed).random(2 * len(chances) + 2).tolist()
    out, active = chances.tolist(), []
    sizes = sizes.tolist()

    def move(units: list[int], direction: tuple[float, ...]) -> list[int]:
        """Step to the nearest wall, ahead or behind, so that expectations stay."""
        ahead = min((1 - out[i]) / d if d > 0 else out[i] / -d for i, d in zip(units, direction) if d)
        behind = min(out[i] / d if d > 0 else (1 - out[i]) / -d for i, d in zip(units, direction) if d)
        step = ahead if random.pop() * (ahead + behind) < behind else -behind
        for i, d in zip(units, direction):
            out[i] += step * d
            if out[i] < 1e-9 or out[i] > 1 - 1e-9:
                out[i] = round(out[i])
        return [i for i in units if 0 < out[i] < 1]

    landing = sorted(set(np.linspace(0, len(out) - 1, LANDING_UNITS).astype(int).tolist())) if finish and out else []
    for i in range(len(out)):
        if 0 < out[i] < 1 and i not in landing:
            active.append(i)
        while len(active) == 3:
            a, b, c = (sizes[j] for j in active)
            active = move(active, (b - c, c - a, a - b) if not a == b == c else (1, -1, 0))
    if finish:
        units = active + landing
        ways = (np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1).astype(float)
        weight, chance = np.array([sizes[i] for i in units], float), np.array([out[i] for i in units])
        miss = np.abs(ways @ weight - chance @ weight)
        miss[np.abs(ways.sum(1) - chance.sum()) > 1] += weight.sum()
        for i, taken in zip(units, ways[miss.argmin()].tolist()):
            out[i] = taken
    return np.array(out)


def balanced_sample(units: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Settle ``chance`` for each unit (doc_id, source, size, chance); returns doc_id and taken (0 or 1)."""
    def settled(finish: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
        def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "doc_id"], ascending=False)
            seed = int(pd.util.hash_array(rows["doc_id"].to_numpy()[:1])[0]) if len(rows) else 0
            return rows.assign(chance=settle(rows["chance"].to_numpy(), rows["size"].to_numpy(), seed, finish))
        return block

    done, left, level = [], units, 0
    while True:
        largest = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-largest // block_rows)
        dealt = left.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(max(blocks, 1))))
        after = stage(dealt.groupBy("source", "block").applyInPandas(settled(blocks <= 1), dealt.schema), "settled")
        done.append(after.where("chance in (0, 1)"))
        if blocks <= 1:
            break
        left, level = after.where("chance not in (0, 1)").drop("block"), level + 1
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out.select("doc_id", F.col("chance").cast("int").alias("taken"))


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                most_repeats: float = 3) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words of the source in
    the mix) and copies. The mix is as large as the corpus. Sources without
    ``weights`` get them by ``cycled_weights``. The result depends on the rows
    only, not on their order. Texts without words are never taken. Needs unique
    ``doc_id`` (rows without one are left out). The totals per source go to the
    driver: a mix has as many of them as it has weights.
    """
    text = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\x0c\r", "     ")
    words = F.size(F.array_remove(F.split(text, " "), "")).cast("long")
    sizes = stage(documents.where("doc_id is not null").select("doc_id", "source", words.alias("size")), "sizes")
    totals = {row["source"]: row["size"] for row in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights or cycled_weights(list(totals)), most_repeats)
    plan = [(s, totals[s], targets[s], int(targets[s] // totals[s]) if totals[s] else 0,
             targets[s] / totals[s] % 1 if totals[s] else 0.0) for s in totals]
    plan = documents.sparkSession.createDataFrame(
        plan, "name string, source_size long, target double, whole int, chance double")
    planned = sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    taken = balanced_sample(planned.where("size > 0 and chance > 0").select("doc_id", "source", "size", "chance"))
    return planned.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.coalesce("taken", F.lit(0))).otherwise(0).alias("copies"))


def repeat_to_mix(documents: DataFrame, **parameters) -> DataFrame:
    """The documents as the mix takes them: left out, once, or several equal rows."""
    copies = mix_sources(documents, **parameters).where("copies > 0").select("doc_id", F.col("copies").alias("__copies"))
    return documents.join(copies, "doc_id").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))) \
        .select(*[F.col(f"`{c}`") for c in documents.columns])
