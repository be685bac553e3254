"""Connected components of a graph held as an edge table, for any size of graph and of component.

Each round links every node's larger neighbours, and then its smaller ones, to
the least node it knows. Both steps are a grouped minimum and an equi-join, so
a node with very many links is spread over tasks. The rounds end when every
edge points at the least node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routestats.session import new_work_dir


def _stored(edges: DataFrame, folder: str) -> DataFrame:
    edges.write.parquet(folder)
    return edges.sparkSession.read.parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); the component is its least node.

    Edges with a NULL end and loops are ignored; an empty table gives an empty one.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a is not null and b is not null and a > b").distinct(), f"{folder}/0")
    turn = 0
    while True:
        turn += 1
        # Every neighbour above a node is linked to the least node next to that node.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (edges.select(F.col("b").alias("a"), F.col("a").alias("up")).join(least, "a")
                 .select(F.col("up").alias("a"), F.col("low").alias("b")).distinct())
        # Every smaller neighbour of a node, and the node, is linked to the least of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        small = (large.join(lowest.where("n > 1"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = _stored(small, f"{folder}/{turn}")
        # Done when every node has one link and no link's lower end has a link of its own.
        split = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a").distinct(), "a", "left_semi")
        if not split.head(1) and not edges.groupBy("a").count().where("count > 1").head(1):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
