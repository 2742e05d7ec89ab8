"""Updating published tables by their changes."""

from __future__ import annotations

import os
from collections import Counter
from glob import glob

from taxaflow.plans.checklist import BUILDERS
from taxaflow.plans.publish import read_published, row_changes, update_checklist, update_table
from taxaflow.session import scratch_path
from tests.edge_snapshot import edge_snapshot
from tests.test_plans import plan_text

SCHEMA = "ID BIGINT, name STRING, status STRING"


def multiset(frame):
    return Counter(map(tuple, frame.collect()))


def test_updates_apply_only_changes(spark):
    path = scratch_path(spark, "test-published")
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    first = [(i, f"n{i}", "s") for i in range(50)] + [(1, "n1", "s"), (None, None, None), (None, None, None)]
    assert update_table(frame(first), path, ("status",), 8) == (0, 53, 53)
    assert multiset(read_published(spark, path)) == Counter(first)
    files = lambda: {name: os.stat(name).st_mtime_ns for name in glob(f"{path.removeprefix('file:')}/**/*.parquet", recursive=True)}
    stored = files()
    assert stored and update_table(frame(first[::-1]), path, ("status",), 8) == (0, 0, 53) and files() == stored
    # One repeat less, one row renamed, one status changed and one NULL row less.
    second = [(3, "new", "s") if row[0] == 3 else (4, "n4", "t") if row[0] == 4 else row for row in first[:50]] + first[51:52]
    assert update_table(frame(second), path, ("status",), 8) == (3, 1, 51)
    assert multiset(read_published(spark, path)) == Counter(second)
    assert stored.items() <= files().items()
    assert len(glob(f"{path.removeprefix('file:')}/rows/update=2/part=*")) <= 4
    assert update_table(frame([]), path, ("status",), 8) == (51, 0, 0)
    assert read_published(spark, path).collect() == []
    assert update_table(frame(first[:2]), path, ("status",), 8) == (0, 2, 2)
    assert multiset(read_published(spark, path)) == Counter(first[:2])


def test_changes_deal_out_both_sides_once(spark):
    first = [(1, "a", None), (1, "a", None), (1, "a", None), (2, None, "s"), (3, "c", "s"), (None, None, None)]
    second = [(1, "a", None), (2, None, "s"), (3, "d", "s"), (3, "d", "s"), (None, None, None)]
    changes = row_changes(spark.createDataFrame(first, SCHEMA), spark.createDataFrame(second, SCHEMA))
    assert plan_text(changes).count("Arguments: hashpartitioning") == 1
    assert multiset(changes) == Counter({(1, "a", None, "removed"): 2, (3, "c", "s", "removed"): 1, (3, "d", "s", "added"): 2})


def test_checklist_ends_with_the_rows_of_the_new_release(spark):
    tables = dict(edge_snapshot(spark))
    path = scratch_path(spark, "test-checklist")
    older = {name: frame.filter(f"{frame.columns[0]} % 3 <> 0") for name, frame in tables.items()}
    published = {row.table: row for row in update_checklist(older, path).collect()}
    updated = {row.table: row for row in update_checklist(tables, path).collect()}
    for name, build in BUILDERS.items():
        assert multiset(read_published(spark, f"{path}/{name}")) == multiset(build(tables))
        assert updated[name].rows == published[name].rows - updated[name].removed + updated[name].added
    assert sum(row.added for row in updated.values()) > 0
    assert all(row.removed == row.added == 0 for row in update_checklist(tables, path).collect())
