"""Command line: ``spark-submit --py-files taxaflow.zip taxaflow/__main__.py <command> ...``
or ``python -m taxaflow <command> ...``.

    convert SNAPSHOT OUT [--format parquet|dump]
    report NAME SNAPSHOT OUT
    watch LANDING OUT CHECKPOINT
    changes OLD_SNAPSHOT NEW_SNAPSHOT OUT
    publish RELEASES OUT

``convert`` builds the six checklist tables of one snapshot and prints their
row counts; ``report`` writes any job of :mod:`taxaflow.jobs` as Parquet;
``watch`` converts every release folder that has not been converted yet;
``changes`` writes the names added, removed or changed between two releases;
``publish`` converts the newest of several release folders and stamps its date.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from taxaflow import jobs
from taxaflow.plans.convert import convert_checklist, publish_latest_release
from taxaflow.plans.releases import release_changes
from taxaflow.session import RECOMMENDED_CONF
from taxaflow.sources.snapshot import load_snapshot
from taxaflow.streaming.releases import convert_new_releases


def _session() -> SparkSession:
    # A running session no longer takes the clean-up of checkpoints as a setting.
    cleaning = "spark.cleaner.referenceTracking.cleanCheckpoints"
    spark = SparkSession.builder.appName("taxaflow").config(cleaning, RECOMMENDED_CONF[cleaning]).getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taxaflow")
    commands = parser.add_subparsers(dest="command", required=True)
    convert = commands.add_parser("convert", help="build the six checklist tables")
    convert.add_argument("snapshot")
    convert.add_argument("out")
    convert.add_argument("--format", default="parquet", choices=["parquet", "dump"])
    report = commands.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("snapshot")
    report.add_argument("out")
    watch = commands.add_parser("watch", help="convert newly landed releases")
    watch.add_argument("landing")
    watch.add_argument("out")
    watch.add_argument("checkpoint")
    changes = commands.add_parser("changes", help="compare two releases name by name")
    changes.add_argument("old")
    changes.add_argument("new")
    changes.add_argument("out")
    publish = commands.add_parser("publish", help="convert the newest release folder")
    publish.add_argument("releases")
    publish.add_argument("out")
    publish.add_argument("--metadata", help="JSON file whose fields the package keeps")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command in ("convert", "publish"):
        if args.command == "convert":
            counts = convert_checklist(load_snapshot(spark, args.snapshot, args.format), args.out)
        else:
            counts = publish_latest_release(spark, args.releases, args.out, metadata=args.metadata)
        for row in counts.collect():
            print(f"{row['table']}\t{row['rows']}")
    elif args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        job(spark, args.snapshot).write.mode("overwrite").parquet(args.out)
    elif args.command == "changes":
        old = load_snapshot(spark, args.old)["taxonomic_units"]
        new = load_snapshot(spark, args.new)["taxonomic_units"]
        release_changes(old, new).write.mode("overwrite").parquet(args.out)
    else:
        convert_new_releases(spark, args.landing, args.out, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
