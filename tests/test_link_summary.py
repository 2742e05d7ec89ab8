"""The one-pass link summary the conversion shares gives the same Taxon and Name
rows as the separate per-table aggregations."""

from __future__ import annotations

import os

import pytest

from taxaflow.operators.links import link_summary
from taxaflow.plans import checklist
from taxaflow.sources.snapshot import load_snapshot
from tests.conftest import as_multiset, data_dir


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_shared_summary_matches(spark, snapshot):
    tables = load_snapshot(spark, os.path.join(data_dir(), snapshot))
    summary = link_summary(tables["reference_links"], tables["experts"])
    for build in (checklist.build_taxon, checklist.build_name):
        shared = build(tables, summary=summary)
        alone = build(tables)
        assert shared.columns == alone.columns
        assert as_multiset(shared.collect()) == as_multiset(alone.collect())
