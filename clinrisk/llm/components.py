"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import discard, saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Each round, a node takes the smallest name around it and then that name's own, so names travel twice as far every
    round. Neighbours are only ever reduced to their minimum, so a node with very many of them needs no large group. Each
    round is written to the shared folder and replaces the one before.
    """
    both = saved(edges.where("a <> b").select("a", "b").unionByName(edges.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    names = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")).select(F.col("a").alias("node"), "name"), "names")
    while True:
        around = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("name").alias("near"))
        nearer = names.join(around, names["node"] == around["a"]).select("node", F.col("name").alias("old"), F.least("name", "near").alias("near"))
        beyond = names.select(F.col("node").alias("near"), F.col("name").alias("far"))
        following = saved(nearer.join(beyond, "near", "left").select("node", "old", F.least("near", "far").alias("name")), "names")
        discard(names)
        names = following.select("node", "name")
        if following.where("old <> name").isEmpty():
            discard(both)
            return names.withColumnRenamed("name", "component")
