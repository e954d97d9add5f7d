"""From raw documents to balanced training shards, stage by stage.

Each stage is written to the shared checkpoint folder and read back, so a lost
executor costs at most the stage at hand. Between stages the table keeps the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agriquote.llm.contamination import drop_contaminated
from agriquote.llm.near_duplicates import drop_near_duplicates
from agriquote.llm.quality_rules import keep_good_documents
from agriquote.llm.sharding import shard_documents
from agriquote.llm.source_mix import repeat_to_mix
from agriquote.llm.staging import stage
from agriquote.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def keep_unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights take them."""
    return repeat_to_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard, eight of nearly equal bytes."""
    return shard_documents(docs, 8)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_by_benchmark),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
