"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenospark.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``, both long).

    In each round every node moves to the neighbour, or itself, that a fresh
    hash puts first, and links within a node vanish.  That shrinks any graph,
    long chains included, by a constant factor, so rounds grow with the logarithm of its size.
    """
    links = stored(links.select("a", "b").where("a <> b"), "links")
    both = links.union(links.select("b", "a"))
    labels = both.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    turn = 0
    while not links.isEmpty():
        order = F.xxhash64("b", F.lit(turn))
        near = both.union(both.select("a", F.col("a").alias("b"))).groupBy("a").agg(F.min_by("b", F.struct(order, "b")).alias("to"))
        near = stored(near, "component-moves")
        labels = stored(
            labels.join(near.withColumnRenamed("a", "component"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")
            ),
            "component-labels",
        )
        links = links.join(near, "a").select(F.col("to").alias("a"), "b")
        links = links.join(near.withColumnRenamed("a", "b"), "b").select("a", F.col("to").alias("b"))
        links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = stored(links.distinct(), "links")
        both = links.union(links.select("b", "a"))
        turn += 1
    return labels
