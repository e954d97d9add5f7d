"""URL rules as a cascade of Bloom filters.

A rule is a host and a path beginning, written together. The corpus's key
universe holds everything a rule could match in any of its urls. The first
filter holds the rules, the second the universe's other keys that pass the
first by mistake, the third the rules that pass the second by mistake, and so on
until no mistake is left. Within the universe the answer is exact. Only keys that
pass the first filter are ever shuffled, about as many as there are rules; the
cascade takes a few bytes per rule and goes to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.staging import stage

# Rules in one cascade, which bounds what a task holds to some megabytes.
RULES_PER_PASS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class BloomFilter:
    bits: np.ndarray
    hashes: int
    seed: int

    def __contains__(self, key: str) -> bool:
        return all(self.bits[p >> 6] >> (p & 63) & 1 for p in positions(key, len(self.bits), self.hashes, self.seed))


def positions(key: str, words: int, hashes: int, seed: int) -> Iterator[int]:
    """The bits of a key in a filter of 64-bit words."""
    for i in range(hashes):
        yield xxhash.xxh3_64_intdigest(key.encode(), seed * 64 + i) % (words * 64)


def build_filter(keys: DataFrame, count: int, error: float, seed: int) -> BloomFilter:
    """Filter of the column ``key``; the bits of all tasks are merged per 64-bit word."""
    hashes = max(round(-math.log2(error)), 1)
    words = math.ceil(count * hashes / math.log(2) / 64) + 1

    def bits(batches):
        for batch in batches:
            at = np.array([p for key in batch.column("key").to_pylist() for p in positions(key, words, hashes, seed)], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at >> 6), pa.array(np.left_shift(np.uint64(1), (at & 63).astype(np.uint64)).view(np.int64))],
                                             ["word", "bit"])

    out = np.zeros(words, np.int64)
    merged = keys.mapInArrow(bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(out, hashes, seed)


class Cascade(list):
    """Filters whose entries alternate between listed keys and mistakes."""

    def __contains__(self, key: str) -> bool:
        for level, bloom in enumerate(self):
            if key not in bloom:
                return level % 2 == 1
        return len(self) % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
    """Cascade that tells the keys of ``listed`` from all others in ``universe``.

    Both have the column ``key`` and may repeat keys. ``universe_size`` only sets
    how strict the first filter is, so that about as many others pass it as are listed.
    """
    def passing(keys: DataFrame, bloom: BloomFilter) -> DataFrame:
        def test(batches):
            for batch in batches:
                yield batch.filter(pa.array([key in bloom for key in batch.column("key").to_pylist()], pa.bool_()))
        return keys.mapInArrow(test, "key string")

    cascade, inside, outside = Cascade(), listed.select("key").distinct(), universe.select("key")
    count = inside.count()
    error = min(max(count / max(universe_size, 1), 1e-12), 0.5)
    while count:
        bloom = build_filter(inside, count, error, len(cascade))
        mistakes = passing(outside, bloom)
        if not cascade:
            mistakes = mistakes.distinct().join(inside, "key", "left_anti")
        cascade.append(bloom)
        mistakes = stage(mistakes, "mistakes")
        inside, outside, count, error = mistakes, inside, mistakes.count(), 0.5
    return cascade


def rule_keys(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """Everything a rule could say to match this url, longest first.

    A rule fits its host and all subdomains, and paths that begin with its own.
    ``shapes`` holds the rules' numbers of host labels and lengths of path.
    """
    if not host or not shapes:
        return []
    labels = host.rsplit(".", max(depth for depth, _ in shapes))
    return sorted((".".join(labels[-depth:]) + path[:length] for depth, length in shapes
                   if depth <= len(labels) and length <= len(path)), key=rank, reverse=True)


def rank(rule: str | None) -> tuple[int, int]:
    """Of two rules that fit a url the longer one counts, then the one with the longer host."""
    return (0, 0) if rule is None else (len(rule), len(rule.partition("/")[0]))


def url_parts(url) -> tuple:
    """Host (A-Z folded) and path of a url column; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               rules_per_pass: int = RULES_PER_PASS) -> DataFrame:
    """Host, path, longest matching rule and verdict of each page's url.

    ``rules`` has host, path and verdict (allow or block). A url that no rule fits
    has a null rule and the verdict ``default``; so has a null url. A rule listed
    with both verdicts blocks; one with a null, or a path that doesn't begin with
    ``/``, fits nothing. More rules than ``rules_per_pass`` are judged in several
    passes. Needs page_id and url; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    urls = judged.select("host", "path")
    rules = rules.where("host != '' and (path = '' or startswith(path, '/')) and verdict is not null").select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", "[.]")).alias("depth"),
        F.length("path").alias("length"), "verdict")
    n_pages, passes = pages.count(), -(-rules.count() // rules_per_pass)

    for number in range(passes):
        part = rules.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == number)
        shapes = [tuple(row) for row in part.select("depth", "length").distinct().collect()]

        def keys(batches, shapes=shapes):
            for batch in batches:
                found = {k for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())
                         for k in rule_keys(h, p, shapes)}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["key"])

        listed = build_cascade(part, urls.mapInArrow(keys, "key string"), n_pages * len(shapes))
        blocked = build_cascade(part.where("verdict = 'block'"), part, part.count())
        shared = pages.sparkSession.sparkContext.broadcast((list(listed), list(blocked)))

        def judge(batches, shapes=shapes, shared=shared):
            listed, blocked = map(Cascade, shared.value)
            for batch in batches:
                rule, verdict = batch.column("rule").to_pylist(), batch.column("verdict").to_pylist()
                for row, (h, p) in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())):
                    key = next((k for k in rule_keys(h, p, shapes) if k in listed), None)
                    if key is not None and rank(key) > rank(rule[row]):
                        rule[row], verdict[row] = key, "block" if key in blocked else "allow"
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                                 batch.schema.names)

        judged = judged.mapInArrow(judge, judged.schema)
    return judged
