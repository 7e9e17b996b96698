"""Connected components of a link graph, by alternating stars.

Each round hooks the neighbours of every node to the smallest one, first the
larger neighbours, then the smaller ones, until every component is a star
around its smallest node.  Only minima are aggregated, so a node with very
many links is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least"))
    return both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = edges.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node of (src, dst): the smallest node it is connected to, itself included.

    Direction, repeats and loops do not matter; nodes without a link to
    another one, and edges with a null end, are left out.
    """
    edges = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges, state = saved(edges.distinct(), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state or not now[0]:
            break
        edges, state = saved(_small_star(_large_star(edges)), "edges"), now
    nodes = edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return nodes.unionByName(edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
