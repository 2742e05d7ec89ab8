"""Groups of the tree against brute force, on made-up trees with cycles and loose parents."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from taxaflow.operators.lineage import distinct_in_groups, lineages
from taxaflow.plans import groups, reports
from tests.edge_snapshot import edge_snapshot
from tests.test_tree import EDGES, brute_walk

SCHEMA = "tsn BIGINT, parent_tsn BIGINT"


def below(edges):
    """The descendants of every row: the other rows whose walk reaches it."""
    found = {tsn: set() for tsn, _ in edges}
    for tsn, (path, _) in brute_walk(edges)[1].items():
        for over in path[1:]:
            found[over].add(tsn)
    return found


def random_tree(seed, size=150):
    draw = random.Random(seed)
    return [(i, draw.choice((None, 0, 999, *range(max(1, i - 9), i + (i % 20 == 0) * 5 + 1)))) for i in range(1, size)]


@pytest.mark.parametrize("edges", [EDGES, random_tree(1), []])
def test_distinct_values_of_groups(spark, edges):
    draw = random.Random(3)
    marks = [(tsn, kind, str(draw.randrange(9))) for tsn, _ in edges for kind in "ab" for _ in range(draw.randrange(3))]
    expected = {}
    for tsn, others in below(edges).items():
        for kind in "ab":
            values = {value for at, of, value in marks if of == kind and at in others | {tsn}}
            if values:
                expected[tsn, kind] = len(values)
    lineage = lineages(spark.createDataFrame(edges, SCHEMA))
    assert lineage.count() == len(edges)
    counts = distinct_in_groups(lineage, spark.createDataFrame(marks + marks, "tsn BIGINT, kind STRING, value STRING"))
    assert {(r.tsn, r.kind): r.n for r in lineage.join(counts, "node").collect()} == expected


@pytest.mark.parametrize("earlier", [EDGES, random_tree(1)])
def test_moved_subtrees(spark, earlier):
    draw = random.Random(7)
    current = [(tsn, parent if draw.random() < 0.9 else draw.choice(earlier)[0]) for tsn, parent in earlier
               if draw.random() < 0.97] + [(5000, earlier[3][0]), (5001, None)]
    old, new, was, now = dict(earlier), dict(current), below(earlier), below(current)
    expected = {(t, old[t], new[t], len(was[t]), len(now[t]),
                 was[t] == now[t] and all(old[d] == new[d] for d in was[t])) for t in set(old) & set(new) if old[t] != new[t]}
    got = groups.moved_subtrees(spark.createDataFrame(earlier, SCHEMA), spark.createDataFrame(current, SCHEMA)).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected) > 0
    assert earlier is EDGES or {row.intact for row in got} == {True, False}


def test_scope_and_coverage_of_publications(spark):
    units = [(1, "Regnum", "valid"), (2, "Aus", "valid"), (3, "Aus bus", "valid"), (4, "Aus cus", "valid"),
             (5, "Dus", "valid"), (6, "Aus dus", "invalid"), (9, "Planta", "accepted")]
    tables = dict(edge_snapshot(spark))
    frame = lambda table, rows, columns: spark.createDataFrame([], tables[table].schema).unionByName(
        spark.createDataFrame(rows, columns), allowMissingColumns=True)
    tables |= {
        "taxonomic_units": frame("taxonomic_units", units, "tsn BIGINT, complete_name STRING, name_usage STRING"),
        "hierarchy": frame("hierarchy", [(1, 0), (2, 1), (3, 2), (4, 2), (5, 1), (9, 0)], SCHEMA),
        "synonym_links": frame("synonym_links", [(6, 4)], "tsn BIGINT, tsn_accepted BIGINT"),
        "publications": frame("publications", [(i,) for i in range(1, 5)], "publication_id BIGINT"),
        "geographic_div": frame("geographic_div", [(3, "Asia"), (4, "ASIA "), (5, "Africa")], "tsn BIGINT, geographic_value STRING"),
        "reference_links": frame("reference_links", [
            (3, "PUB", 1), (6, "pub ", 1), (3, "PUB", 2), (3, "PUB", 2), (5, "PUB", 3), (4, "PUB", 3), (9, "PUB", 3),
            (3, "EXP", 4), (3, "PUB", 77)], "tsn BIGINT, doc_id_prefix STRING, documentation_id BIGINT")}
    assert {tuple(row) for row in groups.publication_scope(tables).collect()} == {
        (1, 1, 2, 2, "Aus"), (2, 1, 1, 3, "Aus bus"), (3, 1, 2, 1, "Regnum"), (3, 9, 1, 9, "Planta")}
    assert {tuple(row) for row in groups.taxon_coverage(tables).collect()} == {
        (1, 2, 4), (2, 1, 4), (3, 1, 3), (4, 1, 1), (5, 1, 1), (9, 0, 1)}


def test_shared_areas_equal_counting_all_sets(spark):
    draw = random.Random(9)
    tables = dict(edge_snapshot(spark))
    areas = {tsn: {draw.choice("abcdef") for _ in range(draw.randrange(6))} for tsn in range(1, 121)}
    frame = lambda table, rows, columns: spark.createDataFrame([], tables[table].schema).unionByName(
        spark.createDataFrame(rows, columns), allowMissingColumns=True)
    tables |= {
        "taxonomic_units": frame("taxonomic_units", [(tsn, "valid", 220) for tsn in areas], "tsn BIGINT, name_usage STRING, rank_id INT"),
        "hierarchy": frame("hierarchy", [(tsn, 0) for tsn in areas if tsn > 9], SCHEMA),
        "geographic_div": frame("geographic_div", [(tsn, text) for tsn, own in areas.items() for area in own
                                                   for text in (area, area.upper() + " ")], "tsn BIGINT, geographic_value STRING")}
    kept = [own for tsn, own in areas.items() if tsn > 9 and own]
    sets = [set(part) for size in range(2, 7) for part in combinations("abcdef", size)]
    counted = {tuple(sorted(part)): sum(part <= own for own in kept) for part in sets}
    for share in (0.05, 0.2, 0.001):
        got = {tuple(row.areas): (row.species, row.share) for row in reports.shared_areas(tables, share).collect()}
        assert got == {part: (n, n / len(kept)) for part, n in counted.items() if n and n >= share * len(kept)}
    tables["geographic_div"] = tables["geographic_div"].limit(0)
    assert reports.shared_areas(tables).collect() == []
