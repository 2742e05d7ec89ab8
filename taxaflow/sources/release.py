"""Release dates encoded in snapshot folder names (prefix + MMDDYY)."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taxaflow import rules
from taxaflow.sources.snapshot import raw_reader, typed_columns


def release_date_from_path(path: Column | str, prefix: str = rules.RELEASE_DIR_PREFIX) -> Column:
    """The date 20YY-MM-DD of the innermost folder on ``path`` named ``prefix``
    followed by exactly six digits MMDDYY; NULL for other paths and for digits
    that make no calendar date."""
    p = F.col(path) if isinstance(path, str) else path
    pattern = r"^.*/" + re.escape(prefix) + r"([0-9]{2})([0-9]{2})([0-9]{2})/"
    month = F.regexp_extract(p, pattern, 1)
    day = F.regexp_extract(p, pattern, 2)
    year = F.regexp_extract(p, pattern, 3)
    text = F.concat(F.lit("20"), year, F.lit("-"), month, F.lit("-"), day)
    return F.when(month != "", F.try_to_date(text, "yyyy-MM-dd"))


def read_with_release_date(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                           prefix: str = rules.RELEASE_DIR_PREFIX,
                           column: str = "release_date", **options: str) -> DataFrame:
    """A source table read from ``path`` (globs allowed, e.g. one folder per
    release) with each row stamped by the release date of its folder."""
    raw = raw_reader(spark, path, fmt, table, **options)
    stamp = release_date_from_path(F.col("_metadata.file_path"), prefix).alias(column)
    return raw.select(*typed_columns(table, fmt), stamp)


def latest_release(spark: SparkSession, root: str,
                   prefix: str = rules.RELEASE_DIR_PREFIX) -> tuple[str, dt.date]:
    """The release folder directly under ``root`` with the latest date, and that date.

    Folders are found by listing their files, none of which is read, so tables
    without rows count too. Names that are no calendar date are ignored."""
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{root}/{prefix}{'[0-9]' * 6}").select("path"))
    name = F.regexp_extract("path", f"^.*/({re.escape(prefix)}[0-9]{{6}})/", 1)
    dated = files.select(release_date_from_path("path", prefix).alias("released"), name.alias("name"))
    latest = dated.filter("released is not null").agg(F.max(F.struct("released", "name")).alias("latest")).first().latest
    if latest is None:
        raise ValueError(f"no release folder {prefix}MMDDYY under {root}")
    return f"{root}/{latest.name}", latest.released
