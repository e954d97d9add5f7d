"""Connected components over Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriquote.llm.staging import stage


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that ``links`` (a, b) connect.

    ``labels`` holds doc_id and label, the smallest doc_id of its component so
    far. Works on the graph of components: each takes the smallest label next
    to it, then the label of that label, until nothing changes; chains halve
    with each pass.
    """
    ends = links.join(labels.select(F.col("doc_id").alias("a"), F.col("label").alias("x")), "a") \
        .join(labels.select(F.col("doc_id").alias("b"), F.col("label").alias("y")), "b") \
        .where("x != y")
    edges = stage(ends.select("x", "y").union(ends.select(F.col("y"), F.col("x"))).distinct(), "edges")
    if edges.isEmpty():
        return labels
    roots = stage(edges.groupBy("x").agg(F.least("x", F.min("y")).alias("root")), "roots")
    while True:
        nearest = edges.join(roots.select(F.col("x").alias("y"), F.col("root").alias("near")), "y") \
            .groupBy("x").agg(F.min("near").alias("near"))
        hops = roots.select(F.col("x").alias("root"), F.col("root").alias("hop"))
        step = stage(roots.join(nearest, "x").join(hops, "root").select(
            "x", F.least("root", "near", "hop").alias("root"),
            (F.least("near", "hop") < F.col("root")).alias("changed")), "roots")
        roots = step.select("x", "root")
        if step.where("changed").isEmpty():
            break
    return stage(labels.join(roots.withColumnRenamed("x", "label"), "label", "left")
                 .select("doc_id", F.coalesce("root", "label").alias("label")), "labels")
