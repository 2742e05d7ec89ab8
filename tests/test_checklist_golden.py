"""The six checklist tables of a hand-made snapshot, worked out by hand."""

from __future__ import annotations


import pytest

from taxaflow import rules
from taxaflow.plans import checklist
from tests.edge_snapshot import D, edge_snapshot

N = rules.STATUS_URI_PREFIX


@pytest.fixture(scope="module")
def tables(spark):
    return edge_snapshot(spark)


def by_id(df, key="ID"):
    return {r[key]: r for r in df.collect()}


def test_taxon(tables):
    taxa = checklist.build_taxon(tables)
    assert taxa.columns == ["ID", "parentID", "nameID", "provisional", "scrutinizer",
                            "scrutinizerDate", "referenceID", "extinct", "link", "remarks"]
    got = {r.ID: (r.parentID, r.provisional, r.scrutinizer, r.scrutinizerDate, r.referenceID,
                  r.extinct) for r in taxa.collect()}
    assert got == {
        1: (0, False, None, D, None, False),
        2: (1, True, None, D, None, False),
        3: (2, True, "Zed,Abe", D, "9,10", False),
        4: (3, False, None, D, "10", True),
        6: (1, False, None, D, None, False),
        50: (1, False, None, None, None, False),
    }
    row = by_id(taxa)[50]
    assert row.nameID == 50 and row.remarks is None
    assert row.link == rules.RECORD_LINK_PREFIX + "50"


def test_name(tables):
    names = checklist.build_name(tables)
    assert names.columns == ["ID", "scientificName", "authorship", "rank", "uninomial", "genus",
                             "infragenericEpithet", "specificEpithet", "infraspecificEpithet",
                             "original", "publishedInID", "code", "status", "link"]
    got = {r.ID: tuple(r)[1:13] for r in names.collect()}
    z, b = "zoological", "botanical"
    assert got == {
        1: ("Aus", "Roe, 1900", "genus", "Aus", None, None, None, None, False, None, z, N + "0000224"),
        2: ("Bus", "Roe, 1900", "subgenus", "Bus", None, None, None, None, True, None, z, N + "0000224"),
        3: ("Aus (Bus) cus", "(Poe, 1901)", "species", None, "Aus", "Bus", "cus", None, False, 10, z,
            N + "0000224"),
        4: ("Aus cus dus", None, "subspecies", None, "Aus", None, "cus", "dus", True, 10, z,
            N + "0000224"),
        5: ("Aus (Eus) fus gus", None, "subspecies", None, "Aus", "Eus", "fus", "gus", False, None, z,
            N + "0000224"),
        7: ("Aus hus", None, "species", None, "Aus", None, "hus", None, False, None, z, N + "0000276"),
        9: ("Aus jus", None, "species", None, "Aus", None, "jus", None, False, None, z, None),
        10: (None, None, "subgenus", None, None, None, None, None, False, None, b, N + "0000383"),
        11: ("", None, "section", "Lus", None, None, None, None, False, None, b, N + "0000383"),
        180092: ("Aus mus", None, "species", None, "Aus", None, "mus", None, False, None, z,
                 N + "0000224"),
    }


def test_synonym(tables):
    assert [tuple(r) for r in checklist.build_synonym(tables).collect()] == [
        ("3-7", 3, 7, "synonym")]


def test_distribution_keeps_repeats_and_drops_excluded(tables):
    rows = sorted(tuple(r) for r in checklist.build_distribution(tables).collect())
    assert rows == [(3, "Africa", "text", None, None)] * 2


def test_vernacular_name(tables):
    rows = sorted((r.taxonID, r.name, r.language)
                  for r in checklist.build_vernacular_name(tables).collect())
    assert rows == [(3, "Red Aus", "English"), (3, "aus doré", "French"),
                    (180092, "common aus", "English")]


def test_reference(tables):
    rows = sorted(tuple(r) for r in checklist.build_reference(tables).collect())
    assert rows == [(9, None, "Roe", "A\tB", 1900, "Journal", None, "x\ny"),
                    (10, None, "Poe", "C", None, "Journal", None, "")]


def test_status_rules_have_distinct_keys():
    keys = [(k, u, r) for k, u, r, _ in rules.STATUS_RULES]
    assert len(keys) == 66 and len(set(keys)) == 66


def test_results_do_not_depend_on_partitioning(tables):
    spread = {name: df.repartition(5) for name, df in tables.items()}
    for build in (checklist.build_taxon, checklist.build_name, checklist.build_vernacular_name):
        a = sorted(map(repr, build(tables).collect()))
        b = sorted(map(repr, build(spread).collect()))
        assert a == b
