"""The monthly conversion: one snapshot in, six checklist tables out."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from taxaflow import rules
from taxaflow.operators.checks import key_violations
from taxaflow.operators.links import link_summary
from taxaflow.session import shared_dir
from taxaflow.plans.checklist import BUILDERS
from taxaflow.sinks.tables import materialize_table
from taxaflow.sinks.tsv import export_tsv
from taxaflow.sources.release import latest_release
from taxaflow.sources.snapshot import load_snapshot

Tables = Mapping[str, DataFrame]

KEY_REPORT = "key_violations"
METADATA = "metadata"


def convert_checklist(tables: Tables, out: str,
                      link_prefix: str = rules.RECORD_LINK_PREFIX) -> DataFrame:
    """Build Taxon, Name, Synonym, Distribution, VernacularName and Reference
    from ``tables`` and write each as Parquet under ``out/<Table>`` and
    as tab-delimited text under ``out/tsv/<Table>``. NULL or repeated
    extinct-list ids are written to ``out/key_violations`` and do not stop the
    run. Every output is replaced, so a rerun after a stop is safe.

    The per-name link summary feeds both Taxon and Name; it is computed once
    and checkpointed to the shared checkpoint folder, so the largest source
    table is scanned once.

    Returns one (table, rows) row per table, counted from the written Parquet.
    """
    out = out.rstrip("/")
    some = next(iter(tables.values()))
    spark: SparkSession = some.sparkSession
    materialize_table(key_violations(tables["extinct"], ["tsn"]), f"{out}/{KEY_REPORT}")
    shared_dir(spark)
    summary = link_summary(tables["reference_links"], tables["experts"]).checkpoint(eager=True)

    def write_one(name: str) -> DataFrame:
        builder = BUILDERS[name]
        if name in ("Taxon", "Name"):
            built = builder(tables, link_prefix, summary=summary)
        else:
            built = builder(tables)
        path = materialize_table(built, f"{out}/{name}")
        written = spark.read.parquet(path)
        export_tsv(written, f"{out}/tsv/{name}")
        return (written.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table"), "rows"))

    # The six tables are independent jobs; submitting them together lets the
    # scheduler overlap their stages instead of leaving cores idle between them.
    with ThreadPoolExecutor(max_workers=len(BUILDERS)) as pool:
        counts = list(pool.map(write_one, BUILDERS))
    return reduce(DataFrame.unionByName, counts)


def release_metadata(spark: SparkSession, released: date, known: str | None = None) -> DataFrame:
    """One row of package metadata: ``released``, ``version`` and ``issued`` hold the release date
    as text. ``known`` names a JSON file with one object, such as title and license,
    whose other fields are kept."""
    fields = spark.read.json(known, multiLine=True) if known else spark.range(0, 1, 1, 1).select()
    return fields.withColumns({name: F.lit(released.isoformat()) for name in ("released", "version", "issued")})


def publish_latest_release(spark: SparkSession, root: str, out: str,
                           prefix: str = rules.RELEASE_DIR_PREFIX, metadata: str | None = None) -> DataFrame:
    """Convert the newest release folder under ``root`` into the checklist package
    at ``out``, as :func:`convert_checklist` does, and write its metadata to
    ``out/metadata`` as JSON: the fields of the file ``metadata``, if given, with the release date.

    Returns the row count of each table with the date, ``released``. A root without
    a release folder is an error."""
    folder, released = latest_release(spark, root, prefix)
    counts = convert_checklist(load_snapshot(spark, folder), out)
    release_metadata(spark, released, metadata).write.mode("overwrite").json(f"{out.rstrip('/')}/{METADATA}")
    return counts.withColumn("released", F.lit(released))
