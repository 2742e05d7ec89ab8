"""Tree walks against a brute-force walk over small made-up trees with cycles,
self-parents, dangling parents and roots of both kinds (NULL and 0)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxaflow.operators import tree

EDGES = [
    (1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9),
    (11, 1), (12, 11), (13, None), (14, 13), (15, 999),
    (20, 21), (21, 22), (22, 20), (23, 20), (24, 23), (25, 24),
    (30, 30), (31, 30), (32, 31),
    (40, 41), (41, 40),
]


def brute_walk(edges):
    parent = {}
    ids = {t for t, _ in edges}
    for t, p in edges:
        parent[t] = p if (p is not None and p != 0 and p in ids) else None
    walks = {}
    for t in ids:
        path, cur = [t], t
        while parent[cur] is not None and parent[cur] not in path:
            cur = parent[cur]
            path.append(cur)
        walks[t] = (path, parent[cur] is not None)
    return parent, walks


@pytest.fixture(scope="module")
def hierarchy(spark):
    return spark.createDataFrame(EDGES, "tsn BIGINT, parent_tsn BIGINT")


def test_depth_and_root(hierarchy):
    _, walks = brute_walk(EDGES)
    got = {r.tsn: (r.depth, r.root_tsn) for r in tree.depth_and_root(hierarchy).collect()}
    expected = {t: ((None, None) if cyc else (len(p) - 1, p[-1])) for t, (p, cyc) in walks.items()}
    assert got == expected


def test_cycles(hierarchy):
    parent, walks = brute_walk(EDGES)
    expected = {}
    for t, (path, cyc) in walks.items():
        if cyc and parent[path[-1]] == t:
            expected[t] = len(path)
    got = {r.tsn: r.cycle_length for r in tree.cycle_members(hierarchy).collect()}
    assert got == expected == {20: 3, 21: 3, 22: 3, 30: 1, 40: 2, 41: 2}


def test_descendants(hierarchy):
    _, walks = brute_walk(EDGES)
    expected = {t: 0 for t in walks}
    for s, (path, _) in walks.items():
        for t in path[1:]:
            expected[t] += 1
        # A walk that closes a cycle through its start reaches the start again, but
        # only other rows count.
    got = {r.tsn: r.descendants for r in tree.descendant_counts(hierarchy).collect()}
    assert got == expected


def test_nearest_ranked(spark, hierarchy):
    ranks = spark.createDataFrame([(1, 10), (3, 60), (5, 60), (9, 180), (21, 30), (31, 10)],
                                  "tsn BIGINT, rank_id INT")
    wanted = (("kingdom", 10), ("phylum", 30), ("class", 60), ("genus", 180))
    rank_of = dict(ranks.collect())
    _, walks = brute_walk(EDGES)
    got = {r.tsn: tuple(r)[1:] for r in
           tree.nearest_ranked_ancestors(hierarchy, ranks, wanted).collect()}
    expected = {t: tuple(next((n for n in path if rank_of.get(n) == rid), None)
                         for _, rid in wanted) for t, (path, _) in walks.items()}
    assert got == expected


def test_walks_that_end_at_one_root_stay_spread(spark, monkeypatch):
    """3,000 leaves below 50 nodes of one root: no task may hold most of them afterwards."""
    monkeypatch.setattr(tree, "CROWDED", 100)
    edges = [(1, 0)] + [(n, 1) for n in range(2, 52)] + [(n, 2 + n % 50) for n in range(100, 3100)]
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        nodes = spark.createDataFrame(edges, "tsn BIGINT, parent_tsn BIGINT")
        rows = tree.walk(tree.walk_edges(nodes)).select("tsn", "span", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {row.tsn: row.span for row in rows} == {n: 1 if n == 1 else 2 if n < 100 else 3 for n, _ in edges}
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
