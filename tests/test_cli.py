"""The command line drives the same jobs."""

from __future__ import annotations

import os
import tempfile

from taxaflow.__main__ import main
from tests.conftest import data_dir


def test_convert_and_report(spark, capsys):
    out = tempfile.mkdtemp(prefix="taxaflow-cli-")
    root = os.path.join(data_dir(), "sf0.001")
    main(["convert", root, os.path.join(out, "checklist")])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"Taxon", "Name", "Synonym", "Distribution", "VernacularName",
                            "Reference"}
    assert int(printed["Taxon"]) == spark.read.parquet(os.path.join(root, "hierarchy.parquet")).count()
    main(["report", "children_counts", root, os.path.join(out, "children")])
    assert spark.read.parquet(os.path.join(out, "children")).count() == int(printed["Taxon"])
    main(["changes", root, root, os.path.join(out, "changes")])
    assert spark.read.parquet(os.path.join(out, "changes")).count() == 0
