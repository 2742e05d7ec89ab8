"""Release comparison on made-up name rows."""

from __future__ import annotations

import random
from datetime import date

from taxaflow.plans.releases import name_history, names_on, release_changes, replaced_ids
from tests.edge_snapshot import make_table


def test_release_changes(spark):
    old = make_table(spark, "taxonomic_units", [
        dict(tsn=1, parent_tsn=0, rank_id=180, complete_name="Aus", name_usage="valid"),
        dict(tsn=2, parent_tsn=1, rank_id=220, complete_name="Aus bus", name_usage="valid"),
        dict(tsn=3, parent_tsn=1, rank_id=220, complete_name="Aus cus", name_usage="valid",
             unaccept_reason=None),
        dict(tsn=4, parent_tsn=1, rank_id=220, complete_name="Aus dus", name_usage="valid"),
    ])
    new = make_table(spark, "taxonomic_units", [
        dict(tsn=1, parent_tsn=0, rank_id=180, complete_name="Aus", name_usage="valid"),
        dict(tsn=2, parent_tsn=5, rank_id=220, complete_name="Aus bus", name_usage="Valid"),
        dict(tsn=3, parent_tsn=1, rank_id=220, complete_name="Aus cus", name_usage="invalid",
             unaccept_reason="junior synonym"),
        dict(tsn=5, parent_tsn=1, rank_id=190, complete_name="Aus (Eus)", name_usage="valid"),
    ])
    got = {r.tsn: (r.change, list(r.changed_columns))
           for r in release_changes(old, new).collect()}
    assert got == {
        2: ("changed", ["parent_tsn", "name_usage"]),
        3: ("changed", ["name_usage", "unaccept_reason"]),
        4: ("removed", []),
        5: ("added", []),
    }


def test_name_history_and_state_on_a_date(spark):
    draw = random.Random(1)
    days = [date(2020, 1, 1), date(2021, 5, 1), date(2021, 6, 1), date(2024, 2, 29)]
    state = lambda: ("Aus", draw.choice(("valid", None)), None, draw.choice((1, 2)))
    held = [{tsn: state() for tsn in range(40) if draw.random() < 0.8} for _ in days]
    frames = [spark.createDataFrame([(tsn, *row) for tsn, row in rows.items()],
                                    "tsn BIGINT, complete_name STRING, name_usage STRING, unaccept_reason STRING, parent_tsn BIGINT")
              for rows in held]
    history = name_history(list(zip(days, frames))[::-1])
    rows = [tuple(row) for row in history.collect()]
    for day, release in zip(days, held):
        applied = {(row[0], row[3:]) for row in rows if row[1] <= day and (row[2] is None or row[2] > day)}
        assert applied == {(tsn, row) for tsn, row in release.items()}
        assert names_on(history, day).count() == len(release)
    for tsn in range(40):
        changes = sum(now.get(tsn) != before.get(tsn) and tsn in now for before, now in zip([{}, *held], held))
        assert sum(row[0] == tsn for row in rows) == changes


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_replaced_ids_equal_greedy_matching(spark):
    draw = random.Random(3)
    name = lambda: "".join(draw.choice("aä b") for _ in range(draw.randrange(8)))
    old = [(i, draw.choice((1, 2)), draw.choice((220, 220, None)), name()) for i in range(100)]
    new = [(i, draw.choice((1, 2)), draw.choice((220, 220, None)), name().upper() + " ") for i in range(80, 180)]
    key = lambda text: text.rstrip(" ").lower()
    pairs = sorted((edits(key(a[3]), key(b[3])), a[0], b[0]) for a in old[:80] for b in new[20:]
                   if a[1:3] == b[1:3] and a[2] and edits(key(a[3]), key(b[3])) <= 2)
    expected, used = set(), set()
    for n, a, b in pairs:
        if not {("a", a), ("b", b)} & used:
            used |= {("a", a), ("b", b)}
            expected.add((a, b, n))
    schema = "tsn BIGINT, kingdom_id INT, rank_id INT, complete_name STRING"
    got = replaced_ids(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {tuple(row) for row in got} == expected and len(got) == len(expected) > 20
