"""Connected components of a large edge table, and a way to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taxaflow.session import shared_dir


def settle(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the cluster's shared checkpoint folder,
    so that later steps neither repeat its work nor need the executors that did it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a, b) with the smallest node it is connected to.

    Returns (node, component), nodes without an edge being absent. Alternates the
    large-star and small-star steps: each points a node's neighbours at the
    smallest of them, so a hub with very many edges is reduced by a partial
    minimum and never gathered. Edges with a null end are ignored.
    """
    edges = settle(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        large = settle(large.where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e")
        ).select(F.col("e.b").alias("a"), F.col("e.low").alias("b"))
        edges = settle(small.where("a <> b").distinct())
        if state == (state := _state(edges)):
            break
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.bit_xor(F.hash("a", "b"))).first())
