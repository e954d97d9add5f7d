"""Line de-duplication over levelled runs of line keys.

Documents arrive in batches. The keys of a batch that no run holds yet form a new
run: one row per key with the number of documents that hold it and the largest
such doc_id, stored bucketed and sorted by key. What the batch adds to known keys
is counted beside the runs. Every ``fanout`` runs of a level are merged into one
run of the next, so a key is rewritten once per level. Runs share their buckets:
merging them, and comparing a batch with them, needs no shuffle of the runs.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.llm.staging import stage
from agriquote.session import new_work_dir

KEY = ["key_hi", "key_lo"]
# About 60 MB in each Python worker.
BROADCAST_KEYS = 500_000


def line_key(line: bytes) -> bytes:
    """The line without outer white space, A-Z folded."""
    return line.strip().lower()


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def _key_hash(line: bytes, min_chars: int) -> int | None:
    """128-bit hash of the line's key; none if the key is too short to judge."""
    key = line_key(line)
    if len(key) < min_chars or len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_intdigest(key)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _unsigned(value: int) -> int:
    return value % (1 << 64)


def long_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """doc_id and the distinct line keys of each document."""

    def keys(batches):
        for batch in batches:
            ids, his, los = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {_key_hash(line, min_chars) for line in _lines(text.as_py())} - {None}
                ids += [doc_id] * len(found)
                his += [_signed(h >> 64) for h in found]
                los += [_signed(h & (1 << 64) - 1) for h in found]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, his, los)], ["doc_id", *KEY])

    return documents.select("doc_id", "text").mapInArrow(keys, "doc_id long, key_hi long, key_lo long")


@dataclass
class LineRuns:
    """The stored runs, by level, in a database of their own below the checkpoint folder.

    With as many ``buckets`` as shuffle partitions, the default, a task writes one
    file per bucket it holds.
    """

    spark: SparkSession
    buckets: int | None = None
    fanout: int = 4
    name: str = field(default_factory=lambda: f"line_runs_{uuid.uuid4().hex[:12]}")
    levels: list[list[str]] = field(default_factory=list)
    repeats: list[DataFrame] = field(default_factory=list)
    written: int = 0

    def __post_init__(self) -> None:
        self.buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.sql(f"CREATE DATABASE {self.name} LOCATION '{new_work_dir(self.spark, 'line-runs')}'")

    def _write(self, rows: DataFrame) -> str:
        table = f"{self.name}.run_{self.written}"
        self.written += 1
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).format("parquet").saveAsTable(table)
        return table

    def _keep(self, table: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._keep(self._write(self._merged(full)), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")

    def _merged(self, tables: list[str]) -> DataFrame:
        """The rows of several runs, which share no key, by joining them on their buckets."""
        merged = self.spark.table(tables[0])
        for table in tables[1:]:
            other = self.spark.table(table).select(*KEY, F.col("n_docs").alias("n"), F.col("last_doc").alias("last"))
            merged = merged.join(other, KEY, "full").select(
                *KEY, F.coalesce("n_docs", "n").alias("n_docs"), F.coalesce("last_doc", "last").alias("last_doc"))
        return merged

    def tables(self) -> list[str]:
        return [table for level in self.levels for table in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of a batch whose key no run holds."""
        for table in self.tables():
            lines = lines.join(self.spark.table(table).select(*KEY), KEY, "left_anti")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key); its documents must be new to the runs."""
        batch = self._write(lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        if not self.tables():
            self._keep(batch, 0)
            return
        counted = self.spark.table(batch)
        fresh = self._write(self.unseen(counted))
        self.repeats.append(stage(counted.join(self.spark.table(fresh).select(*KEY), KEY, "left_anti"), "repeated-lines"))
        self.spark.sql(f"DROP TABLE {batch}")
        self._keep(fresh, 0)

    def known(self, min_docs: int = 1) -> DataFrame:
        """Every key in ``min_docs`` documents or more, with its totals; needs one batch at least."""
        again = self.spark.createDataFrame([], "key_hi long, key_lo long, n_docs long, last_doc long")
        for part in self.repeats:
            again = again.unionByName(part)
        again = again.groupBy(*KEY).agg(F.sum("n_docs").alias("n"), F.max("last_doc").alias("last"))
        out = None
        for table in self.tables():
            totals = self.spark.table(table).join(again, KEY, "left").select(
                *KEY, (F.col("n_docs") + F.coalesce("n", F.lit(0))).alias("n_docs"),
                F.greatest("last_doc", "last").alias("last_doc")).where(F.col("n_docs") >= min_docs)
            out = totals if out is None else out.unionByName(totals)
        return out

    def drop(self) -> None:
        """Delete the stored runs."""
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.name} CASCADE")
        self.levels = []


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 5,
                        broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Drop lines that stand in ``min_docs`` documents or more, but for the last of these.

    A line counts by its key (outer white space stripped, A-Z folded) if that has
    ``min_chars`` characters or more; the largest doc_id with the key keeps its
    lines. Needs unique ``doc_id`` (rows without one are left out); other columns
    are ignored. Returns doc_id, n_lines, n_dropped, kept_sha256 and kept_text. A
    null or empty text is one empty line.

    Up to ``broadcast_keys`` keys to drop are sent to the texts, which then stay
    where they are. Beyond that the texts are joined with the keys they lose.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    lines = stage(long_lines(documents, min_chars), "lines")
    runs = LineRuns(documents.sparkSession)
    try:
        for i in range(batches):
            runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
        common = stage(runs.known(min_docs), "common-lines")
    finally:
        runs.drop()
    if common.count() <= broadcast_keys:
        last_docs = {_unsigned(r.key_hi) << 64 | _unsigned(r.key_lo): r.last_doc for r in common.collect()}
        documents = documents.withColumn("doomed", F.lit(None).cast("array<struct<key_hi:long,key_lo:long>>"))
    else:
        last_docs = {}
        doomed = lines.join(common, KEY).where("doc_id < last_doc").groupBy("doc_id") \
            .agg(F.collect_list(F.struct(*KEY)).alias("doomed"))
        documents = documents.join(doomed, "doc_id", "left")
    shared = documents.sparkSession.sparkContext.broadcast(last_docs)

    def cut(batches):
        last_docs = shared.value
        for batch in batches:
            counts, drops, digests, texts = [], [], [], []
            for doc_id, text, doomed in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("doomed")):
                lines = _lines(text.as_py())
                gone = {_unsigned(k["key_hi"]) << 64 | _unsigned(k["key_lo"]) for k in doomed.as_py() or ()}
                keys = [_key_hash(line, min_chars) for line in lines] if gone or last_docs else [None] * len(lines)
                kept = [x for x, key in zip(lines, keys) if key not in gone and last_docs.get(key, doc_id) <= doc_id]
                joined = b"\n".join(kept)
                counts.append(len(lines))
                drops.append(len(lines) - len(kept))
                digests.append(hashlib.sha256(joined).hexdigest())
                texts.append(joined.decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(drops, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256", "kept_text"])

    return documents.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, kept_text string")
