"""Walks up the parent pointers of the taxonomic tree, computed by pointer
doubling.

A node's walk moves to the node named as its parent and stops at a node whose
parent is NULL, 0 or no node. Each round joins every unfinished node to the end
of its covered segment, doubling the segment, so a tree of depth D needs about
log2(D) rounds, each one shuffle join over the node table, not D rounds. The
state is checkpointed every round to the shared checkpoint folder, so a lost
executor recomputes at most one round, not the whole walk.

Walks that never stop (they run into a parent cycle) are detected exactly: in
the first round in which no walk finishes, every unfinished walk is cyclic
(a finite walk longer than the covered span would pass a node whose walk ends in
this very round). Those nodes are then doubled among themselves until the span
covers their whole path, tail and cycle.

No step materialises node-ancestor pairs: descendant counts use the doubling
sum S(k+1, t) = S(k, t) + sum of S(k, u) over nodes u whose 2^k-th ancestor is t.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.session import shared_dir

# A value carried along walks: (initial value of a node, combine(earlier, later)).
Combine = Callable[[Column, Column], Column]

#: A node that more walks than this have reached is sent to them, so that they need not
#: meet in one task. Most walks end at one of a few roots.
CROWDED = 10_000


def walk_edges(hierarchy: DataFrame) -> DataFrame:
    """``tsn`` and ``parent``, the node the walk moves to next: the stored parent
    when it is neither NULL nor 0 and is itself a node, else NULL."""
    nodes = hierarchy.select("tsn", "parent_tsn")
    ids = hierarchy.select(F.col("tsn").alias("_pid"))
    joined = nodes.join(ids, (nodes.parent_tsn == ids._pid) & (nodes.parent_tsn != 0), "left")
    return joined.select("tsn", F.col("_pid").alias("parent"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _double(state: DataFrame, combine: dict[str, Combine], count_below: bool) -> DataFrame:
    """One doubling round: each node with a next node appends that node's
    segment to its own. With ``count_below``, every node t also adds the
    ``below`` of the nodes whose segment ends just before t (its descendants at
    the next distance band), aggregated on the map side before the shuffle."""
    active = state.filter(F.col("nxt").isNotNull())
    finished = state.filter(F.col("nxt").isNull())
    ahead = state.select(F.col("tsn").alias("_t"), F.col("nxt").alias("_nxt"),
                         F.col("span").alias("_span"),
                         *[F.col(c).alias(f"_{c}") for c in combine])
    carried = ["below"] if count_below else []
    crowded = active.groupBy(F.col("nxt").alias("_t")).agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > CROWDED).select("_t")
    stepped = [walks.select(
        "tsn", F.col("_nxt").alias("nxt"), (F.col("span") + F.col("_span")).alias("span"),
        *[fn(F.col(c), F.col(f"_{c}")).alias(c) for c, fn in combine.items()], *carried) for walks in (
        active.join(F.broadcast(ahead.join(F.broadcast(crowded), "_t", "left_semi")), F.expr("nxt = _t")),
        active.join(F.broadcast(crowded), F.expr("nxt = _t"), "left_anti").join(ahead, F.expr("nxt = _t")))]
    # Dealt by node: else walks would stay in the task of the node where they met.
    doubled = finished.unionByName(stepped[0]).unionByName(stepped[1]).repartition("tsn")
    if not count_below:
        return doubled
    gains = active.groupBy(F.col("nxt").alias("_g")).agg(F.sum("below").alias("_gain"))
    return (doubled.join(gains, doubled.tsn == gains._g, "left")
            .withColumn("below", F.col("below") + F.coalesce(F.col("_gain"), F.lit(0)))
            .drop("_g", "_gain"))


def walk(nodes: DataFrame, initial: dict[str, Column] | None = None,
         combine: dict[str, Combine] | None = None, cover_cycles: bool = False,
         count_below: bool = False) -> DataFrame:
    """Fold values along every node's walk.

    ``nodes`` has ``tsn`` and ``parent`` (see :func:`walk_edges`) plus whatever
    ``initial`` reads. The result has one row per node: ``tsn``; ``span``, the
    number of nodes on the covered segment; ``cyclic``, true when the walk
    never stops; and each value folded over the segment with its ``combine``
    (earlier, later). For stopping walks the segment is the whole walk; for
    cyclic walks it covers the whole path (tail and cycle, with repeats) only
    when ``cover_cycles`` is set, and ``nxt`` is then a node on the cycle.

    With ``count_below``, ``below`` is the number of nodes whose walk passes
    through the node, right for every node that is not itself on a cycle.
    """
    initial, combine = initial or {}, combine or {}
    extra = []
    if count_below:
        children = nodes.filter(F.col("parent").isNotNull()).groupBy(
            F.col("parent").alias("_p")).agg(F.count(F.lit(1)).alias("_children"))
        nodes = nodes.join(children, nodes.tsn == children._p, "left")
        extra = [F.coalesce(F.col("_children"), F.lit(0)).alias("below")]
    state = nodes.select("tsn", F.col("parent").alias("nxt"), F.lit(1).cast("long").alias("span"),
                         *[col.alias(name) for name, col in initial.items()], *extra)
    state = checkpoint(state)
    active = state.filter(F.col("nxt").isNotNull()).count()
    span = 1
    while active:
        # One doubling step per checkpoint, so no step is computed again by the next.
        # If no walk finished in a step, every unfinished walk is cyclic.
        state = checkpoint(_double(state, combine, count_below))
        span *= 2
        still = state.filter(F.col("nxt").isNotNull()).count()
        if still == active:
            break
        active = still
    result = state
    if active and cover_cycles:
        finished = state.filter(F.col("nxt").isNull())
        cyclic = checkpoint(state.filter(F.col("nxt").isNotNull()))
        needed = 2 ** math.ceil(math.log2(max(active, 1)))
        while span < needed:
            cyclic = checkpoint(_double(cyclic, combine, count_below))
            span *= 2
        result = finished.unionByName(cyclic)
    return result.withColumn("cyclic", F.col("nxt").isNotNull())


def last_value(earlier: Column, later: Column) -> Column:
    return later


def first_value(earlier: Column, later: Column) -> Column:
    return F.coalesce(earlier, later)


def smallest(earlier: Column, later: Column) -> Column:
    return F.least(earlier, later)


def depth_and_root(hierarchy: DataFrame) -> DataFrame:
    """``tsn``, ``depth`` (moves made) and ``root_tsn`` (where the walk stops);
    both NULL for walks that run into a cycle."""
    walked = walk(walk_edges(hierarchy), {"root": F.col("tsn")}, {"root": last_value})
    stops = ~F.col("cyclic")
    return walked.select("tsn", F.when(stops, F.col("span") - 1).cast("int").alias("depth"),
                         F.when(stops, F.col("root")).alias("root_tsn"))


def nearest_ranked_ancestors(hierarchy: DataFrame, ranks: DataFrame,
                             wanted: tuple[tuple[str, int], ...]) -> DataFrame:
    """For each (name, rank id) in ``wanted``: ``<name>_tsn``, the first node of
    that rank on the node's path (itself first). ``ranks`` maps ``tsn`` to
    ``rank_id``."""
    nodes = walk_edges(hierarchy).join(ranks.select("tsn", "rank_id"), "tsn", "left")
    initial = {f"{name}_tsn": F.when(F.col("rank_id") == rank_id, F.col("tsn"))
               for name, rank_id in wanted}
    walked = walk(nodes, initial, {c: first_value for c in initial}, cover_cycles=True)
    return walked.select("tsn", *initial)


def _cycles_of(walked: DataFrame) -> DataFrame:
    """From a covering walk with ``low`` (smallest id on the segment): per
    node whose walk never stops, ``cycle_id`` of the cycle it ends in, and
    ``on_cycle`` with ``cycle_length`` for nodes on that cycle."""
    cyclic = walked.filter("cyclic").select("tsn", F.col("nxt").alias("entry"), "low")
    # Every cycle node is the 2^k-th successor of some node of its own cycle, and a
    # cycle node's covered segment is exactly its cycle, so its smallest id names it.
    on_cycle = cyclic.select(F.col("entry").alias("tsn")).distinct().join(
        cyclic.select("tsn", F.col("low").alias("cycle_id")), "tsn", "inner")
    lengths = on_cycle.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("cycle_length"))
    cycles = on_cycle.join(lengths, "cycle_id", "inner")
    entry_cycle = cycles.select(F.col("tsn").alias("entry"), F.col("cycle_id").alias("_entry_cycle"))
    return (cyclic.join(entry_cycle, "entry", "left")
            .join(cycles.select("tsn", "cycle_length", F.lit(True).alias("on_cycle")), "tsn", "left")
            .select("tsn", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"),
                    F.col("_entry_cycle").alias("cycle_id"), "cycle_length"))


def cycle_ids(edges: DataFrame) -> DataFrame:
    """Nodes of ``edges`` (see :func:`walk_edges`) on a parent cycle, with ``cycle_id``, the
    cycle's smallest node."""
    walked = walk(edges, {"low": F.col("tsn")}, {"low": smallest}, cover_cycles=True)
    return _cycles_of(walked).filter("on_cycle").select("tsn", "cycle_id")


def cycle_members(hierarchy: DataFrame) -> DataFrame:
    """Nodes on a parent cycle with the cycle's length (1 for a self-parent).

    Only nodes that are some node's parent are walked: a node on a cycle is the
    parent of its cycle predecessor, and the parent of any node is itself a
    parent, so the leaves (most names) can be left out without changing any
    cycle."""
    edges = walk_edges(hierarchy)
    parents = edges.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("tsn"))
    inner = edges.join(parents.distinct(), "tsn", "left_semi")
    walked = walk(inner, {"low": F.col("tsn")}, {"low": smallest}, cover_cycles=True)
    return (_cycles_of(walked).filter("on_cycle")
            .select("tsn", F.col("cycle_length").cast("int").alias("cycle_length")))


def descendant_counts(hierarchy: DataFrame) -> DataFrame:
    """``tsn`` and ``descendants``: the other nodes whose walk reaches it after
    one or more moves. A node on a cycle has as descendants every other node
    whose walk runs into that cycle (the cycle's basin, itself excluded)."""
    walked = walk(walk_edges(hierarchy), {"low": F.col("tsn")}, {"low": smallest},
                  cover_cycles=True, count_below=True)
    cycles = _cycles_of(walked)
    basins = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("_basin"))
    cycle_counts = (cycles.filter("on_cycle").join(basins, "cycle_id", "inner")
                    .select("tsn", (F.col("_basin") - 1).alias("_cycle_desc")))
    return walked.join(cycle_counts, "tsn", "left").select(
        "tsn", F.coalesce("_cycle_desc", "below").cast("long").alias("descendants"))


def tree_summary(hierarchy: DataFrame, ranks: DataFrame,
                 wanted: tuple[tuple[str, int], ...]) -> DataFrame:
    """Depth, root, nearest ranked ancestors, descendants and cycle length of
    every node from a single walk, for jobs that need them together: ``tsn``,
    ``depth``, ``root_tsn``, ``<name>_tsn`` for each of ``wanted``,
    ``descendants`` and ``cycle_length`` (NULL off cycles)."""
    nodes = walk_edges(hierarchy).join(ranks.select("tsn", "rank_id"), "tsn", "left")
    ranked = {f"{name}_tsn": F.when(F.col("rank_id") == rank_id, F.col("tsn"))
              for name, rank_id in wanted}
    initial = {"root": F.col("tsn"), "low": F.col("tsn"), **ranked}
    combine = {"root": last_value, "low": smallest, **{c: first_value for c in ranked}}
    walked = walk(nodes, initial, combine, cover_cycles=True, count_below=True)
    cycles = _cycles_of(walked)
    basins = cycles.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("_basin"))
    on_cycle = (cycles.filter("on_cycle").join(basins, "cycle_id", "inner")
                .select("tsn", "cycle_length", (F.col("_basin") - 1).alias("_cycle_desc")))
    stops = ~F.col("cyclic")
    return walked.join(on_cycle, "tsn", "left").select(
        "tsn",
        F.when(stops, F.col("span") - 1).cast("int").alias("depth"),
        F.when(stops, F.col("root")).alias("root_tsn"),
        *ranked,
        F.coalesce("_cycle_desc", "below").cast("long").alias("descendants"),
        F.col("cycle_length").cast("int").alias("cycle_length"))
