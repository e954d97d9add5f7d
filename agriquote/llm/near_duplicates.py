"""Near-duplicate documents by one-permutation MinHash.

A document's set holds the hashes of its distinct word shingles. One hash
order deals the set into bins and keeps each bin's smallest value; an empty
bin borrows from the filled bin that ranks first in an order of its own
(optimal densification), so short texts get sketches as good as long ones.
Bands of bins are buckets. Each bucket proposes a star: the member that meets
most others over all its buckets against the rest. Proposals are checked on the
full sets, so a large group of copies costs about one pair per member.

Members that their centre does not link may still be linked among each other.
Two sets can only be similar if they share one of their rarest shingles, so these
members are compared with those texts alone, and no link between bucket mates is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.components import merge_components
from agriquote.llm.staging import stage
from agriquote.llm.words import combine, ngram_hashes, slices, split_words


@dataclass(frozen=True)
class Sketching:
    """``bands`` x ``rows`` bins. At a similarity of 0.8, the defaults miss a
    pair with a probability below one in a million."""

    shingle_words: int = 5
    bands: int = 48
    rows: int = 6

    @property
    def bins(self) -> int:
        return self.bands * self.rows


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded.

    A text shorter than a shingle has its whole word sequence as the only
    member; one without words has an empty set.
    """
    table = split_words(texts, lower=True)
    grams = ngram_hashes(table.hashes, words)
    for start, stop in zip(table.offsets[:-1].tolist(), table.offsets[1:].tolist()):
        if stop - start >= words:
            yield np.unique(grams[start:stop - words + 1])
        else:
            yield ngram_hashes(table.hashes[start:stop], max(stop - start, 1))


class Sketcher:
    """Band hashes of shingle sets."""

    def __init__(self, how: Sketching):
        self.how = how
        # Row i ranks all bins for the empty bin i.
        self.ranks = np.random.default_rng(7).random((how.bins, how.bins), np.float32)

    def bands(self, members: np.ndarray) -> np.ndarray:
        bins = ((members >> np.uint64(32)) * np.uint64(self.how.bins)) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        filled = bins[first].astype(np.int64)
        source = np.empty(self.how.bins, np.int64)
        source[filled] = first
        empty = np.setdiff1d(np.arange(self.how.bins), filled, assume_unique=True)
        if len(empty):
            source[empty] = first[self.ranks[np.ix_(empty, filled)].argmin(1)]
        grid = members[source].reshape(self.how.bands, self.how.rows)
        out = np.arange(self.how.bands, dtype=np.uint64)
        for column in grid.T:
            out = combine(out, column)
        return out.view(np.int64)


def sketch_documents(documents: DataFrame, how: Sketching) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set) and bands."""

    def sketches(batches):
        sketcher = Sketcher(how)
        for batch in batches:
            for part in slices(batch):
                sizes, keys, bands = [], [], []
                for members in shingle_sets(part.column("text"), how.shingle_words):
                    sizes.append(len(members))
                    keys.append(xxhash.xxh3_128_digest(members.tobytes()))
                    bands.append(sketcher.bands(members) if len(members) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, how: Sketching, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets overlap by at least ``percent`` of their union."""

    def confirmed(batches):
        known_id, known = None, None
        for batch in batches:
            a_ids, b_ids = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            keep, row = [], 0
            for part in slices(batch, "text_b"):
                others = shingle_sets(part.column("text_b"), how.shingle_words)
                for other in others:
                    if a_ids[row] != known_id:
                        known_id = a_ids[row]
                        known = next(shingle_sets(batch.column("text_a").slice(row, 1), how.shingle_words))
                    both = len(np.intersect1d(known, other, assume_unique=True))
                    keep.append(100 * both >= percent * (len(known) + len(other) - both))
                    row += 1
            yield pa.RecordBatch.from_arrays([pa.array(a_ids, pa.int64()), pa.array(b_ids, pa.int64())],
                                             ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b") \
        .mapInArrow(confirmed, "a long, b long")


def rare_shingles(texts: DataFrame, how: Sketching, percent: int) -> DataFrame:
    """The rarest shingles of each text, one of which any similar text must share.

    Returns doc_id, size (of the set), shingle and rest: how many of the text's shared
    shingles are at least as common. Shingles of one text only can't link it and have no rows.
    """

    def members(batches):
        for batch in batches:
            for part in slices(batch):
                for doc_id, found in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), how.shingle_words)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), doc_id)), pa.array(np.full(len(found), len(found))),
                         pa.array(found.view(np.int64))], ["doc_id", "size", "shingle"])

    shingles = texts.select("doc_id", "text").mapInArrow(members, "doc_id long, size long, shingle long")
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("spread")).where("spread > 1")
    ranked = shingles.join(shared, "shingle").groupBy("doc_id", "size") \
        .agg(F.sort_array(F.collect_list(F.struct("spread", "shingle"))).alias("ranked")) \
        .withColumn("spare", (F.size("ranked") - F.ceil(percent * F.col("size") / 100)).cast("int")) \
        .where("spare >= 0")
    return ranked.select("doc_id", "size", F.size("ranked").alias("shared"),
                         F.posexplode(F.slice("ranked", 1, F.col("spare") + 1)).alias("place", "entry")) \
        .select("doc_id", "size", "entry.shingle", (F.col("shared") - F.col("place")).alias("rest"))


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, how: Sketching, percent: int) -> DataFrame:
    """Pairs (a, b) of different labels, one of them loose, that can be similar.

    ``members`` holds doc_id, label and loose. No similar pair is missing: the first
    shingle that two texts share, rarest first, leaves room for their whole overlap.
    """
    entries = stage(rare_shingles(texts.join(members, "doc_id", "left_semi"), how, percent)
                    .join(members, "doc_id"), "rare-shingles")
    loose = entries.where("loose").select("shingle", *(F.col(c).alias("loose_" + c) for c in ("doc_id", "size", "rest", "label")))
    room = (100 + percent) * F.least("rest", "loose_rest") >= percent * (F.col("size") + F.col("loose_size"))
    return entries.join(loose, "shingle").where((F.col("label") != F.col("loose_label")) & room) \
        .select(F.least("doc_id", "loose_doc_id").alias("a"), F.greatest("doc_id", "loose_doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, how: Sketching = Sketching(), percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Needs unique, non-null ``doc_id`` (rows without one are left out) and
    ``text``; other columns are ignored. Returns one row per document:
    doc_id, n_shingles, component_id (smallest doc_id of its group) and kept
    (whether it is that document). Texts without words stand alone.
    """
    documents = documents.where("doc_id is not null")
    sketches = stage(sketch_documents(documents, how), "sketches")
    # Documents with equal sets count once from here on.
    classes = stage(sketches.where("n_shingles > 0").groupBy("set_key")
                    .agg(F.min("doc_id").alias("class_id")), "classes")
    entries = sketches.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("mates")).where("mates > 1")
    buckets = stage(entries.join(shared, "bucket"), "buckets")
    texts = stage(documents.select("doc_id", "text")
                  .join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "candidates")

    met = buckets.groupBy("doc_id").agg(F.sum("mates").alias("met"))
    centres = buckets.join(met, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", "doc_id")).alias("centre")) \
        .select("bucket", F.col("centre.doc_id").alias("centre"))
    members = stage(buckets.join(centres, "bucket").where("doc_id != centre").select("bucket", "doc_id", "centre"), "stars")
    stars = members.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
    labels = texts.select("doc_id", F.col("doc_id").alias("label"))
    labels = merge_components(labels, stage(similar_pairs(stars, texts, how, percent), "links"))

    members = members.join(labels, "doc_id") \
        .join(labels.select(F.col("doc_id").alias("centre"), F.col("label").alias("centre_label")), "centre")
    split = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    unsettled = stage(members.join(split, "bucket", "left_semi").groupBy("doc_id", "label")
                      .agg(F.max(F.col("label") != F.col("centre_label")).alias("loose")), "unsettled")
    others = pairs_by_rare_shingles(unsettled, texts, how, percent)
    labels = merge_components(labels, stage(similar_pairs(others, texts, how, percent), "links"))
    return sketches.join(classes, "set_key", "left") \
        .join(labels.select(F.col("doc_id").alias("class_id"), "label"), "class_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("label", "class_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame, how: Sketching = Sketching(), percent: int = 80) -> DataFrame:
    """The documents, one of each group of near duplicates."""
    kept = near_duplicates(documents, how, percent).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
