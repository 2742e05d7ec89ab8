"""Species lists and similar names on made-up names, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from taxaflow.plans.convert import publish_latest_release, release_metadata
from taxaflow.plans.matching import match_species_list, similar_species_names
from taxaflow.session import scratch_path
from tests.edge_snapshot import edge_snapshot


def test_species_list_finds_accepted_names(spark):
    texts = ["AUS CUS", "  Aus (Zus) × cus", "aus cus ssp. DUS", "Aus hus", "Aus ius", "Aus jus", "× (x)", "", None]
    entries = spark.createDataFrame(list(enumerate(texts)), "entry long, text string")
    found = {r.entry: (r.names, r.accepted_tsns, r.accepted_tsn)
             for r in match_species_list(entries, edge_snapshot(spark)).collect()}
    none = (0, [], None)
    assert found == {0: (1, [3], 3), 1: (1, [3], 3), 2: (1, [4], 4), 3: (1, [3], 3), 4: none,
                     5: (1, [3], 3), 6: none, 7: none, 8: none}


def one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return short in {long[:i] + long[i + 1:] for i in range(len(long))}


def test_similar_names_equal_brute_force(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice((3, 5)), draw.choice(("Aus", "aus ", "Bus")),
             "".join(draw.choice("abé") for _ in range(draw.randrange(5)))) for i in range(150)]
    found = similar_species_names(spark.createDataFrame(
        rows, "tsn long, kingdom_id int, genus string, specificEpithet string")).collect()
    key = lambda row: (row[1], row[2].lower().rstrip())
    assert sorted(map(tuple, found)) == [
        (a[0], b[0], a[3], b[3]) for a in rows for b in rows
        if a[0] < b[0] and key(a) == key(b) and one_edit(a[3], b[3])]


def test_newest_release_is_published(spark):
    root, out = scratch_path(spark, "test-releases"), scratch_path(spark, "test-package")
    for table, rows in edge_snapshot(spark).items():
        rows.limit(0).write.parquet(f"{root}/dump123125/{table}.parquet")
        rows.write.parquet(f"{root}/dump013126/{table}.parquet")
        rows.limit(0).write.parquet(f"{root}/dump133126/{table}.parquet")
    counts = publish_latest_release(spark, root, out, "dump").collect()
    assert {r.released for r in counts} == {dt.date(2026, 1, 31)}
    assert {r.table: r.rows for r in counts}["Taxon"] == 6
    day = "2026-01-31"
    assert [r.asDict() for r in spark.read.json(f"{out}/metadata").collect()] == [
        {"released": day, "version": day, "issued": day}]
    with pytest.raises(Exception):
        publish_latest_release(spark, out, root, "dump")


def test_release_metadata_keeps_known_fields(spark, tmp_path):
    known = tmp_path / "package.json"
    known.write_text('{\n "title": "Names",\n "issued": "2020-01-01",\n "creator": [{"family": "A"}]\n}')
    stamped = {name: "2026-01-31" for name in ("released", "version", "issued")}
    day = dt.date(2026, 1, 31)
    assert release_metadata(spark, day).first().asDict() == stamped
    assert release_metadata(spark, day, str(known)).first().asDict(recursive=True) == {
        "title": "Names", "creator": [{"family": "A"}], **stamped}
