"""Groups of closely linked nodes in a weighted graph.

A grouping is good if its groups hold more link weight than they would if the same nodes
were linked at random (modularity). That quality is a sum over the groups, so sets of whole
groups can be improved apart from each other. Each round deals the groups into such sets of
limited size, one per task, which move nodes and merge groups until nothing in the set helps.
What would still help between sets is then done at once, as far as it is sure to raise the
quality together. The rounds end when no move and no merger is left in the whole graph.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from taxaflow.operators.tree import checkpoint

#: A move must raise the quality, which is at most 1, by more than this.
LEAST_GAIN = 1e-10
#: Links, each counted from both ends, that one task works on. A group with more is left to the moves between sets.
LINKS_PER_TASK = 4_000_000


def _best_moves(links: DataFrame, state: DataFrame, total: float, round_: int) -> DataFrame:
    """The group that suits each node best, where that is not its own: node, degree, group,
    target and gain. A group of several nodes may also be left for a new one."""
    met = links.join(state.select(F.col("node").alias("other"), F.col("group").alias("target")), "other")
    weights = met.select("node", "target", "weight").unionByName(
        state.select("node", F.col("group").alias("target"), F.lit(0.0).alias("weight"))).groupBy(
        "node", "target").agg(F.sum("weight").alias("weight"))
    volumes = state.groupBy(F.col("group").alias("target")).agg(
        F.sum("degree").alias("volume"), F.count(F.lit(1)).alias("members"))
    own = F.col("target") == F.col("group")
    others = F.col("volume") - F.when(own, F.col("degree")).otherwise(0.0)
    scored = weights.join(volumes, "target").join(state, "node").withColumn(
        "score", F.col("weight") / total - F.col("degree") * others / (2 * total * total))
    found = scored.groupBy("node", "degree", "group").agg(
        F.max(F.when(~own, F.struct("score", "target"))).alias("best"),
        F.max(F.when(own, F.col("score"))).alias("stay"), F.max(F.when(own, F.col("members"))).alias("members"))
    alone = F.when(F.col("members") > 1, F.struct(
        F.lit(0.0).alias("score"), F.concat("node", F.lit(f"/{round_}")).alias("target")))
    return found.withColumn("best", F.greatest("best", alone)).select(
        "node", "degree", "group", "best.target", (F.col("best.score") - F.col("stay")).alias("gain")
    ).filter(F.col("gain") > LEAST_GAIN)


def _compatible(moves: DataFrame, total: float) -> DataFrame:
    """Those of ``moves`` that raise the quality together; the best one is always among them.

    In a round, a group either gives or takes nodes, as its own best move says. Moves that share
    a group then hurt each other at most by the product of their degrees, so a move is
    taken if its gain exceeds that for all better ones that share a group with it."""
    rank = F.struct("gain", "node")
    roles = moves.select(F.col("group").alias("at"), rank.alias("rank"), F.lit(True).alias("gives")).unionByName(
        moves.select(F.col("target").alias("at"), rank.alias("rank"), F.lit(False).alias("gives"))).groupBy("at").agg(
        F.max_by("gives", "rank").alias("gives"))
    allowed = moves.join(roles.filter("gives").select(F.col("at").alias("group")), "group", "left_semi").join(
        roles.filter("not gives").select(F.col("at").alias("target")), "target", "left_semi")
    better = lambda shared: F.coalesce(F.sum("degree").over(Window.partitionBy(shared).orderBy(
        F.desc("gain"), F.desc("node")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return allowed.withColumn("before", better("group") + better("target")).filter(
        F.col("gain") > F.col("degree") * F.col("before") / (2 * total * total)).select("node", "target")


def _move(node: np.ndarray, other: np.ndarray, weight: np.ndarray, degree: np.ndarray, group: np.ndarray,
          total: float) -> bool:
    """Move single nodes, numbered from 0, between the groups in ``group`` until no move helps.
    The links are in order of ``node``. Returns whether any node moved."""
    ends = np.searchsorted(node, np.arange(len(degree) + 1))
    volume, members = np.bincount(group, degree, len(degree)), np.bincount(group, minlength=len(degree))
    held, chance, moved, waiting = np.zeros(len(degree)), 1 / (2 * total * total), False, True
    while waiting:
        waiting = False
        for i in range(len(degree)):
            own, links = group[i], slice(ends[i], ends[i + 1])
            near = group[other[links]]
            volume[own] -= degree[i]
            np.add.at(held, near, weight[links])
            stay = held[own] / total - degree[i] * volume[own] * chance
            score = held[near] / total - degree[i] * volume[near] * chance
            held[near] = 0
            best, target = (score.max(), near[score.argmax()]) if len(near) else (-1.0, own)
            if best < 0 and members[own] > 1:
                best, target = 0.0, members.argmin()
            if best > stay + LEAST_GAIN:
                members[own] -= 1
                members[target] += 1
                group[i], own, moved, waiting = target, target, True, True
            volume[own] += degree[i]
    return moved


def _settle(links: pa.Table, state: pa.Table, total: float, round_: int) -> pa.Table:
    """Regroup the nodes of ``state`` until no move and no merger among their groups helps.
    Groups are named after one of their nodes and the round."""
    node, other = (pc.index_in(links[end], value_set=state["node"].combine_chunks()).to_numpy() for end in ("node", "other"))
    order = np.argsort(node, kind="stable")
    node, other, weight = node[order], other[order], links["weight"].to_numpy()[order]
    degree = state["degree"].to_numpy()
    group = np.unique(state["group"].to_numpy(), return_inverse=True)[1]
    while True:
        _move(node, other, weight, degree, group, total)
        labels, group = np.unique(group, return_inverse=True)
        pair, at = np.unique(group[node] * len(labels) + group[other], return_inverse=True)
        between, merged = pair // len(labels) != pair % len(labels), np.arange(len(labels))
        if not _move(pair[between] // len(labels), pair[between] % len(labels), np.bincount(at, weight)[between],
                     np.bincount(group, degree), merged, total):
            break
        group = merged[group]
    first = np.unique(group, return_index=True)[1]
    names = pc.binary_join_element_wise(state["node"].take(pa.array(first[group])), str(round_), "/")
    return pa.table({"node": state["node"], "degree": state["degree"], "links": state["links"], "group": names})


def _settled_apart(links: DataFrame, state: DataFrame, total: float, sets: int, round_: int) -> DataFrame:
    """``state`` after each of ``sets`` sets of groups was settled for itself. Every round deals
    them differently. Links between sets play no part in it."""
    large = state.groupBy("group").agg(F.sum("links").alias("links")).filter(F.col("links") > LINKS_PER_TASK).select("group")
    dealt = state.join(large, "group", "left_anti").withColumn(
        "set", F.pmod(F.xxhash64("group", F.lit(str(round_))), F.lit(sets)))
    inside = links.join(dealt.select("node", "set"), "node").join(
        dealt.select(F.col("node").alias("other"), "set"), ["other", "set"]).select(
        *[F.col(column).alias(column) for column in ("set", "node", "other", "weight")])
    settled = inside.groupBy("set").cogroup(dealt.groupBy("set")).applyInArrow(
        lambda links, state: _settle(links, state, total, round_), "node STRING, degree DOUBLE, links BIGINT, group STRING")
    return settled.unionByName(state.join(large, "group", "left_semi"))


def _regrouped(links: DataFrame, state: DataFrame, total: float, round_: int) -> tuple[DataFrame, int]:
    """Move nodes until no single move helps. Returns the new state and the next round."""
    while True:
        moves = checkpoint(_best_moves(links, state, total, round_))
        round_ += 1
        if moves.isEmpty():
            return state, round_
        state = checkpoint(state.join(_compatible(moves, total), "node", "left").select(
            "node", "degree", F.coalesce("target", "group").alias("group")))


def communities(pairs: DataFrame) -> DataFrame:
    """Group the nodes of ``pairs`` (a, b, weight), each pair of different nodes being listed once.

    Returns node and group, the smallest node in its group. Neither moving one node to another
    or a new group nor merging two groups makes the grouping better. Nodes without a
    positive weight are absent."""
    kind = pairs.schema["a"].dataType
    pairs = pairs.filter("weight > 0").select(
        F.col("a").cast("string").alias("node"), F.col("b").cast("string").alias("other"), F.col("weight").cast("double"))
    links = checkpoint(pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight")))
    state = checkpoint(links.groupBy("node").agg(F.sum("weight").alias("degree"), F.count(F.lit(1)).alias("links")).withColumn(
        "group", F.col("node")))
    size = state.agg(F.sum("degree").alias("degree"), F.sum("links").alias("links")).first()
    total, sets, round_ = (size.degree or 0.0) / 2, math.ceil((size.links or 0) / LINKS_PER_TASK), 0
    while total:
        state = checkpoint(_settled_apart(links, state, total, sets, round_))
        moves = checkpoint(_best_moves(links, state, total, round_ + 1))
        round_ += 2
        if not moves.isEmpty():
            state = checkpoint(state.join(_compatible(moves, total), "node", "left").select(
                "node", "degree", "links", F.coalesce("target", "group").alias("group")))
            continue
        group_of = lambda name, alias: state.select(F.col("node").alias(name), F.col("group").alias(alias))
        between = links.join(group_of("node", "from"), "node").join(group_of("other", "to"), "other").filter(
            F.col("from") != F.col("to")).groupBy(F.col("from").alias("node"), F.col("to").alias("other")).agg(
            F.sum("weight").alias("weight"))
        whole = state.groupBy(F.col("group").alias("node")).agg(F.sum("degree").alias("degree")).withColumn("group", F.col("node"))
        mergers = checkpoint(_best_moves(between, whole, total, round_))
        if mergers.isEmpty():
            break
        merged = _compatible(mergers, total).withColumnRenamed("node", "group")
        state = checkpoint(state.join(merged, "group", "left").select(
            "node", "degree", "links", F.coalesce("target", "group").alias("group")))
    named = state.select(F.col("node").cast(kind).alias("node"), F.col("group").alias("label"))
    return named.join(named.groupBy("label").agg(F.min("node").alias("group")), "label").select("node", "group")
