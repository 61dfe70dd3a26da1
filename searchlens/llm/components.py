"""Connected components of a graph of ids, with checkpointed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a, b``): the smallest id it is connected with.

    In each round an id takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far from round to round.
    A busy id is spread over tasks: minima are taken before each shuffle, and
    joins may split its rows.  Labels are as many as ids, so joins sort and merge them:
    a broadcast would collect them on the driver in every round.
    """
    ordered = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where(
        "low < high").distinct()
    # Tie each id, and all its smaller neighbours, to the smallest of these.  That keeps
    # the components, and turns a group whose ids have many common neighbours into few edges.
    smallest = ordered.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("smallest"))
    tied = ordered.join(smallest.hint("merge"), F.col("high") == F.col("of"))
    few = tied.select(F.explode(F.array("low", "high")).alias("a"), F.col("smallest").alias("b")).where("a != b").distinct()
    both = cut(few.union(few.select("b", "a")))
    labels = cut(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
                 .withColumn("component", F.least("id", "component")))
    while True:
        near = (both.join(labels.hint("merge"), F.col("b") == F.col("id")).groupBy(F.col("a").alias("of"))
                .agg(F.min("component").alias("near")))
        met = labels.join(near.hint("merge"), F.col("id") == F.col("of")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        moved = cut(met.join(further.hint("merge"), "label").select(
            "id", F.least("label", "next").alias("component"), "old"))
        labels = moved.select("id", "component")
        if moved.where(F.col("component") != F.col("old")).isEmpty():
            return labels
