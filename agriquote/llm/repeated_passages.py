"""Removal of passages that repeat across documents, by a partitioned suffix tree.

Suffixes start at words and are cut at the passage length. Most suffixes can't
repeat, so a cheap filter runs first: a window's key is the smallest hash of its
short word runs, equal windows have equal keys, and only windows whose key
occurs in several documents enter the tree.

A suffix's path through the tree has a few edges, each the hash of a stretch of
words. Suffixes are grouped by a path prefix: one edge where that group is small
enough for a task, more edges where it isn't. Each group is sorted, which lays
its subtree out in order; a node at full depth with several documents is a
repeated passage. A full path shared by very many documents can't be split by a
longer prefix, so it is first thinned in salted parts: there, any document but
the smallest already knows that it repeats an earlier one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.staging import stage
from agriquote.llm.words import ngram_hashes, slices, sliding_min, split_words

EDGES = 3
EDGE_COLUMNS = [f"edge{i}" for i in range(EDGES)]
GROUP_SUFFIXES = 200_000


def _window_keys(words, length: int) -> np.ndarray:
    """Per word, the key of the window that starts there (valid where the text has room)."""
    run = 1 << max((length // 3).bit_length() - 1, 0)
    runs = ngram_hashes(words.hashes, run)
    if len(words.hashes) < length:
        return np.empty(0, np.uint64)
    return sliding_min(runs, length - run + 1)


def _window_profile(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, n_words, digest of the words joined by a space, distinct window keys."""

    def profile(batches):
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                keys = _window_keys(words, length)
                texts, found = part.column("text").to_pylist(), []
                for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
                    found.append(np.unique(keys[start:stop - length + 1]).view(np.int64) if stop - start >= length else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(words.offsets), pa.int64()),
                     pa.array([_digest((t or "").encode().split()) for t in texts]), pa.array(found, pa.list_(pa.int64()))],
                    ["doc_id", "n_words", "kept_sha256", "keys"])

    return documents.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_words long, kept_sha256 string, keys array<long>")


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _suffixes(candidates: DataFrame, length: int) -> DataFrame:
    """The suffixes of ``candidates`` (doc_id, text, shared keys) with a shared key."""
    cuts = [length * i // EDGES for i in range(EDGES + 1)]

    def suffixes(batches):
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                keys, count = _window_keys(words, length), len(words.hashes)
                shared = np.zeros(count, bool)
                lists = part.column("shared")
                for row, (start, stop) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
                    if stop - start >= length:
                        wanted = lists[row].values.to_numpy().view(np.uint64)
                        shared[start:stop - length + 1] = np.isin(keys[start:stop - length + 1], wanted)
                at = np.flatnonzero(shared)
                documents = np.repeat(np.arange(part.num_rows), np.diff(words.offsets))[at]
                edges = [ngram_hashes(words.hashes, b - a)[at + a].view(np.int64) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(documents)), pa.array((at - words.offsets[documents]).astype(np.int32)),
                     *map(pa.array, edges)], ["doc_id", "start", *EDGE_COLUMNS])

    return candidates.mapInArrow(suffixes, "doc_id long, start int, " + ", ".join(f"{e} long" for e in EDGE_COLUMNS))


def _walk_subtrees(batches):
    """Mark the suffixes that repeat a smaller document of their full-depth node.

    Expects suffixes sorted by path and doc_id, whole nodes per task.
    """
    last_path, first_doc = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        path = np.stack([batch.column(e).to_numpy() for e in EDGE_COLUMNS], 1)
        documents = batch.column("doc_id").to_numpy()
        opens = np.r_[last_path is None or bool((path[0] != last_path).any()), (path[1:] != path[:-1]).any(1)]
        node = np.cumsum(opens)
        firsts = np.r_[first_doc if first_doc is not None else 0, documents[opens]]
        smallest = firsts[node]
        last_path, first_doc = path[-1], smallest[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2 + EDGES], pa.array(documents > smallest)],
                                         ["doc_id", "start", *EDGE_COLUMNS, "repeats"])


def _subtrees(suffixes: DataFrame, *group) -> DataFrame:
    schema = "doc_id long, start int, " + ", ".join(f"{e} long" for e in EDGE_COLUMNS) + ", repeats boolean"
    return suffixes.repartition(*group).sortWithinPartitions(*EDGE_COLUMNS, "doc_id") \
        .select("doc_id", "start", *EDGE_COLUMNS).mapInArrow(_walk_subtrees, schema)


def repeated_suffixes(suffixes: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """doc_id and start of each suffix whose full path also occurs in a smaller document."""
    # depth: how many edges the group's prefix has; EDGES + 1 marks paths to thin first.
    left, parts = suffixes, []
    for depth in range(1, EDGES + 1):
        prefix = EDGE_COLUMNS[:depth]
        large = stage(left.groupBy(*prefix).count().where(F.col("count") > group_suffixes).drop("count"), "prefixes")
        if large.isEmpty():
            parts.append(_subtrees(left, *prefix))
            left = None
            break
        parts.append(_subtrees(left.join(large, prefix, "left_anti"), *prefix))
        left = left.join(large, prefix, "left_semi")
    if left is not None:
        thinned = stage(_subtrees(left, *EDGE_COLUMNS, F.pmod(F.xxhash64("doc_id"), F.lit(256))), "thinned")
        parts += [thinned, _subtrees(thinned.where("not repeats"), *EDGE_COLUMNS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.where("repeats").select("doc_id", "start")


def remove_repeated_passages(documents: DataFrame, length: int = 50,
                             group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Cut every word inside a run of ``length`` words that a smaller doc_id also has.

    Runs are judged on the given texts, not on what is left of them. Needs
    unique ``doc_id`` (rows without one are left out); other columns are
    ignored. Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words
    joined by one space) and kept_text, which is null where nothing was removed.
    A null or empty text has no words.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    profile = stage(_window_profile(documents, length), "windows")
    # A later copy of a whole text repeats all of it; only the first one needs the tree.
    firsts = profile.where("keys is not null").groupBy("kept_sha256").agg(F.min("doc_id").alias("doc_id"))
    keys = profile.join(firsts, ["doc_id", "kept_sha256"], "left_semi").select("doc_id", F.explode("keys").alias("key"))
    several = keys.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    shared = keys.join(several.select("key"), "key").groupBy("doc_id").agg(F.collect_list("key").alias("shared"))
    candidates = stage(documents.join(shared, "doc_id"), "candidates")
    starts = repeated_suffixes(_suffixes(candidates, length), group_suffixes).groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def cut(batches):
        for batch in batches:
            ids, removed, digests, kept_texts = batch.column("doc_id"), [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().encode().split()
                edge = np.zeros(len(words) + 1, np.int32)
                first = starts.values.to_numpy()
                edge[first] += 1
                edge[first + length] -= 1
                covered = np.cumsum(edge[:-1]) > 0
                kept = [w for w, gone in zip(words, covered.tolist()) if not gone]
                removed.append(int(covered.sum()))
                digests.append(_digest(kept))
                kept_texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([ids, pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                                              pa.array(kept_texts, pa.string())],
                                             ["doc_id", "n_removed", "new_sha256", "kept_text"])

    cuts = candidates.select("doc_id", "text").join(starts, "doc_id").mapInArrow(
        cut, "doc_id long, n_removed long, new_sha256 string, kept_text string")
    copy = F.col("first_id") < F.col("doc_id")
    return profile.join(firsts.withColumnRenamed("doc_id", "first_id"), "kept_sha256", "left") \
        .join(cuts, "doc_id", "left").select(
            "doc_id", "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copy, _digest([])).otherwise(F.coalesce("new_sha256", "kept_sha256")).alias("kept_sha256"),
            F.when(copy, "").otherwise(F.col("kept_text")).alias("kept_text"))
