"""The text operators as jobs over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agriquote.llm import (contamination, hard_negatives, line_runs, main_text, near_duplicates, quality_rules,
                           repeated_passages, sharding, source_mix, toxicity, url_rules, vector_codes, word_pieces)
from agriquote.tables import read_table

# Host, path beginning and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by doc_id, is held out from training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.train_on(documents, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return word_pieces.count_pieces(read_table(spark, folder, "documents"), word_pieces.rank_file_pieces())


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document, with the traits it rests on."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with every document's slot."""
    return sharding.shard_slots(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix with weights 5, 2, 1 over the sources."""
    return source_mix.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates.near_duplicates(
        read_table(spark, folder, "documents"), near_duplicates.Sketching(shingle_words=2), 80)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), 50).drop("kept_text")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long lines that five documents or more share."""
    return line_runs.drop_repeated_lines(read_table(spark, folder, "documents")).drop("kept_text")


def run_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def run_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 parts for every vector."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))
