"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    ``edges`` has long columns ``a`` and ``b``.  Each round merges every node
    into its smallest neighbour and keeps only the edges between what is left,
    so the number of rounds grows with the logarithm of the longest path.  Small
    tables in the shared folder carry the state from round to round.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges, step = stored(edges.where("a <> b").select("a", "b").distinct(), "edges-0"), 0
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("up")), f"up-{step}")
        higher = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        roots = stored(up.join(higher, "up").select("node", "top"), f"roots-{step}")
        if labels is None:
            labels = roots.select("node", F.col("top").alias("component"))
        else:
            moved = labels.join(roots.withColumnRenamed("node", "component"), "component", "left")
            labels = stored(moved.select("node", F.coalesce("top", "component").alias("component")), f"labels-{step}")
        first = edges.join(roots.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
        second = first.join(roots.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
        step += 1
        edges = stored(second.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"edges-{step}")
    return labels
