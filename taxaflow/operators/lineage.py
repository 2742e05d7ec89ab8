"""Groups of the tree: a taxon with everything below it.

Every row gets its lineage, the path from the root to itself. Paths in order list the tree
group by group, and the last node that two paths share is the smallest group holding both.
Taxonomic trees have some dozens of levels at most, so paths are short however large the
tree is. Rows on one parent cycle have the same group; they are merged into one node that
their children hang from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from taxaflow.operators import tree


def _paths(edges: DataFrame) -> DataFrame:
    return tree.walk(edges, {"path": F.array("tsn")}, {"path": lambda earlier, later: F.concat(later, earlier)})


def lineages(hierarchy: DataFrame) -> DataFrame:
    """Per row of ``hierarchy``: ``tsn``; ``node``, the tsn itself or, on a parent cycle, the
    smallest one of the cycle; ``path``, the nodes from the root down to ``node``; and
    ``cyclic``, true if the row's parent walk runs into a cycle. The cycle is then the root."""
    edges = tree.checkpoint(tree.walk_edges(hierarchy))
    walked = _paths(edges)
    looped = edges.join(walked.filter("cyclic").select("tsn"), "tsn", "left_semi")
    rooted = walked.filter("not cyclic").select("tsn", F.col("tsn").alias("node"), "path", "cyclic")
    if looped.isEmpty():
        return rooted
    looped = tree.checkpoint(looped)
    cycles = tree.checkpoint(tree.cycle_ids(looped))
    above = cycles.select(F.col("tsn").alias("parent"), F.col("cycle_id").alias("_above"))
    hanging = looped.join(cycles, "tsn", "left_anti").join(above, "parent", "left").select(
        "tsn", F.coalesce("_above", "parent").alias("parent"))
    merged = cycles.select(F.col("cycle_id").alias("tsn"), F.lit(None).cast("long").alias("parent")).distinct()
    paths = _paths(hanging.unionByName(merged)).select(F.col("tsn").alias("node"), "path")
    return rooted.unionByName(
        looped.join(cycles, "tsn", "left").select("tsn", F.coalesce("cycle_id", "tsn").alias("node"))
        .join(paths, "node").select("tsn", "node", "path", F.lit(True).alias("cyclic")))


def smallest_common(one: Column, other: Column) -> Column:
    """The lowest node on both paths; NULL if they have different roots."""
    return F.get(F.reverse(F.array_intersect(one, other)), F.lit(0))


def group_sums(lineage: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per node of ``lineage`` that has any row in its group: the sum of each column over the group.
    Sums are formed before the shuffle, so a root that holds every row is no hot key."""
    return lineage.select(F.explode("path").alias("node"), *[column.alias(name) for name, column in sums.items()]).groupBy(
        "node").agg(*[F.sum(name).alias(name) for name in sums])


def distinct_in_groups(lineage: DataFrame, marks: DataFrame) -> DataFrame:
    """Count the distinct values that ``marks`` (tsn, kind, value) has in each group: one row
    per ``node`` and ``kind`` with any, and ``n``.

    A value counts at each of its nodes. In path order, it is taken off again at the lowest
    group that holds a node and its predecessor, so that each group keeps exactly one. To
    spread a value that is found everywhere, its nodes are ordered within high-level groups
    first, and then only the first and last node of each."""
    at = marks.join(lineage.select("tsn", "path"), "tsn").select(
        "kind", "value", "path", F.slice("path", 1, 5).alias("part")).distinct()
    own = ["kind", "value"]
    taken = lambda rows, keys, before: rows.withColumn(
        "twice", smallest_common(F.col("path"), before.over(Window.partitionBy(*keys).orderBy("path"))))
    inner = taken(at, [*own, "part"], F.lag("path"))
    ends = at.groupBy(*own, "part").agg(F.min("path").alias("path"), F.max("path").alias("last"))
    outer = taken(ends, own, F.lag("last"))
    counted = inner.select("kind", "path", F.lit(1).alias("n")).unionByName(
        inner.unionByName(outer.drop("last")).filter("twice is not null").select(
            "kind", F.slice("path", F.lit(1), F.array_position("path", F.col("twice")).cast("int")).alias("path"),
            F.lit(-1).alias("n")))
    return counted.select("kind", "n", F.explode("path").alias("node")).groupBy("node", "kind").agg(F.sum("n").alias("n"))
