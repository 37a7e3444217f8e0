"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasktrail.session import new_run_dir


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of `links` (a, b bigint) reaches.

    Alternates large-star and small-star until nothing changes.  Both need only each node's
    smallest neighbour, an aggregate that is reduced before the shuffle, and one join, so
    no neighbour list is ever gathered.  Each round is written to the shared work folder.
    Links with a null end are ignored, as are repeated links; a link from a node to itself
    makes the node a component.  Without links the result is empty.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = _saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before, step = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        large = (both.join(least, both.a == least.node).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = large.join(least, large.a == least.node)
        small = (small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("node", "m")).where("a <> b").distinct())
        step += 1
        edges = _saved(small, f"{folder}/{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).union(
        alone).groupBy("node").agg(F.min("component").alias("component"))
