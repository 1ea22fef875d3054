"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typewise.session import cut_lineage


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("near").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until every node hangs on the smallest one directly:
    each node hands its larger neighbours, then its smaller ones, to the smallest
    node it knows.  Rounds grow with the logarithm of the graph's size.  Hubs are
    safe: minima are aggregated before the shuffle, and joins on a hub can be
    split.  Each round is a written table, so a lost executor costs one round at
    most.  Edges with a null end are ignored; a node linked only with itself is
    its own component.
    """
    given = cut_lineage(edges.where("a is not null and b is not null")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "edges")
    alone = given.where("node = near").select("node", F.col("near").alias("component"))
    known = given.where("node <> near")
    while not _all_stars(known):
        both = known.unionByName(known.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = (both.join(_nearest(both), "node").where("near > node")
                 .select(F.col("near").alias("node"), F.least("node", "low").alias("near")))
        least = _nearest(large)
        small = (large.join(least, "node").where("near > low").select(F.col("near").alias("node"), F.col("low").alias("near"))
                 .unionByName(least.withColumnRenamed("low", "near")))
        known = cut_lineage(small.distinct(), "edges")
    linked = known.select("node", F.col("near").alias("component"))
    roots = known.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    return linked.unionByName(roots).unionByName(alone.join(linked.unionByName(roots), "node", "left_anti").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Has every node one smaller neighbour, which has none itself?"""
    ends = edges.select("node", "near").unionByName(edges.select(F.col("near").alias("node"), F.col("near")).distinct())
    return ends.groupBy("node").agg(F.min("near").alias("low"), F.max("near").alias("high")).where("low <> high").isEmpty()
