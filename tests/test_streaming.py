"""New releases are converted once each, and only new ones on a later run."""

from __future__ import annotations

import os
import tempfile

from taxaflow.streaming.releases import convert_new_releases
from tests.edge_snapshot import edge_snapshot


def land(tables, folder):
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_releases_convert_once(spark):
    base = tempfile.mkdtemp(prefix="taxaflow-stream-")
    landing, out, ckpt = (os.path.join(base, p) for p in ("landing", "out", "ckpt"))
    tables = edge_snapshot(spark)
    land(tables, os.path.join(landing, "itisMySQL011526"))
    convert_new_releases(spark, landing, out, ckpt).awaitTermination()
    assert os.listdir(out) == ["itisMySQL011526"]
    first = os.path.join(out, "itisMySQL011526", "Taxon")
    stamp = sorted(os.listdir(first))

    land(tables, os.path.join(landing, "itisMySQL021526"))
    convert_new_releases(spark, landing, out, ckpt).awaitTermination()
    assert sorted(os.listdir(out)) == ["itisMySQL011526", "itisMySQL021526"]
    assert sorted(os.listdir(first)) == stamp
    assert spark.read.parquet(os.path.join(out, "itisMySQL021526", "Name")).count() == 10
