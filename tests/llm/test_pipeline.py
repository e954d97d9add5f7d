"""The corpus pipeline over made-up documents: what each stage decides, and an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from agriquote.session import new_work_dir
from agriquote.tables import table_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(12)
    texts = {i: " ".join(prose(rng, 12).capitalize() for _ in range(6)) for i in range(60)}
    item = prose(rng, 40)
    texts |= {70: texts[3], 71: texts[4].replace(" ", "  ", 1), 80: f"{texts[5]} {item} {prose(rng, 10)}", 90: None, 91: "", 92: "too short"}
    root = new_work_dir(spark, "corpus")
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], None) for i, t in texts.items()], DOCUMENTS) \
         .write.parquet(table_path(root, "documents"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    return root


def test_each_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(table_path(folder, "documents"))
    kept = []
    for name, function in corpus_pipeline.STAGES[:4]:
        out = function(spark, docs, folder).persist()
        assert out.columns == docs.columns, name
        kept.append({r.doc_id for r in out.collect()})
        docs = out
    quality, single, clean, mixed = kept
    assert not quality & {90, 91, 92} and {3, 4, 70, 71, 80} <= quality
    assert quality - single == {70, 71} and single - clean == {80} and mixed <= clean
    shards = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert shards.count() == docs.count() and {r.shard for r in shards.select("shard").distinct().collect()} <= set(range(8))


def test_the_whole_run_and_an_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).where("doc_id in (70, 71, 80, 90, 91, 92)").isEmpty()
    empty = new_work_dir(spark, "corpus")
    spark.createDataFrame([], DOCUMENTS).write.parquet(table_path(empty, "documents"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(table_path(empty, "benchmark"))
    assert corpus_pipeline.run(spark, empty).isEmpty()
