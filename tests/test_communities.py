"""Groups of linked nodes: no single move and no merger may make them better."""

from __future__ import annotations

import random
from itertools import combinations

from taxaflow.operators import communities as operator
from taxaflow.operators.communities import communities
from taxaflow.plans.groups import reviewer_groups


def quality(pairs, group):
    """The link weight inside groups, less what random links would give."""
    total = sum(pairs.values())
    inside = sum(weight for (a, b), weight in pairs.items() if group[a] == group[b])
    degrees = dict.fromkeys(group.values(), 0)
    for ends, weight in pairs.items():
        for node in ends:
            degrees[group[node]] += weight
    return inside / total - sum((degree / (2 * total)) ** 2 for degree in degrees.values())


def assert_settled(pairs, group):
    reached, labels = quality(pairs, group), set(group.values())
    for node in group:
        for target in labels | {"new"}:
            assert quality(pairs, group | {node: target}) <= reached + 1e-9
    for a, b in combinations(labels, 2):
        assert quality(pairs, {node: a if own == b else own for node, own in group.items()}) <= reached + 1e-9


def random_pairs(seed, nodes=24, share=0.2):
    draw = random.Random(seed)
    return {pair: draw.choice((1, 1, 2, 9)) for pair in combinations(range(nodes), 2) if draw.random() < share}


def test_no_change_makes_groups_better(spark):
    """One graph of three parts: random links, cliques with a single link between them, and a hub."""
    cliques = {pair: 5 for k in (100, 110, 120) for pair in combinations(range(k, k + 5), 2)} | {(104, 110): 1, (114, 120): 1}
    pairs = random_pairs(1) | cliques | {(200, n): 1 for n in range(201, 240)}
    rows = [(a, b, weight) for (a, b), weight in pairs.items()]
    group = {row.node: row.group for row in communities(spark.createDataFrame(rows, "a BIGINT, b BIGINT, weight BIGINT")).collect()}
    assert set(group) == {node for pair in pairs for node in pair}
    assert all(label == min(n for n in group if group[n] == label) for label in group.values())
    assert_settled(pairs, group)


def test_few_steps_settle_a_random_graph(spark, monkeypatch):
    """Every written step costs the driver memory, so their number must not follow that of the moves."""
    steps, write = [], operator.checkpoint
    monkeypatch.setattr(operator, "checkpoint", lambda df: steps.append(1) or write(df))
    pairs = random_pairs(2, nodes=40)
    rows = [(a, b, weight) for (a, b), weight in pairs.items()]
    group = {row.node: row.group for row in communities(spark.createDataFrame(rows, "a BIGINT, b BIGINT, weight BIGINT")).collect()}
    assert_settled(pairs, group)
    assert len(steps) <= 10


def test_groups_settle_across_tasks(spark, monkeypatch):
    """A graph too large for one task, with a group that is too large for any."""
    monkeypatch.setattr(operator, "LINKS_PER_TASK", 100)
    pairs = random_pairs(3, nodes=16) | {pair: 5 for pair in combinations(range(100, 112), 2)} | {(0, 100): 1}
    rows = [(a, b, weight) for (a, b), weight in pairs.items()]
    group = {row.node: row.group for row in communities(spark.createDataFrame(rows, "a BIGINT, b BIGINT, weight BIGINT")).collect()}
    assert set(group) == {node for pair in pairs for node in pair}
    assert_settled(pairs, group)


def test_reviewer_groups_of_few_rows(spark):
    experts = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "expert_id BIGINT")
    links = [(10, "EXP", 1), (10, "exp ", 2), (10, "EXP", 2), (20, "EXP", 3), (20, "EXP", 4), (30, "EXP", 5),
             (30, "PUB", 1), (30, "EXP", 99), (None, "EXP", 5), (None, "EXP", 1)]
    schema = "tsn BIGINT, doc_id_prefix STRING, documentation_id BIGINT"
    found = lambda rows: {tuple(row) for row in reviewer_groups(
        {"experts": experts, "reference_links": spark.createDataFrame(rows, schema)}).collect()}
    assert found(links) == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)}
    assert found([]) == {(i, i) for i in (1, 2, 3, 4, 5)}
