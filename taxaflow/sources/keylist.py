"""The hand-kept id list: a tab-separated text file with one header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def scan_key_list(spark: SparkSession, path: str, column: str = "tsn") -> DataFrame:
    """Ids of a one-column, LF-terminated list, skipping the first line of each file.

    Empty lines (the list ends with one) are skipped; repeated ids are kept. Any other line
    that is not an integer, be it quoted, blank or a second header, fails the read. The
    check is a filter, so it also runs when the ids are only counted.
    """
    # Neither a separator nor a quote can occur, so a line is one value as it stands.
    lines = spark.read.csv(path, schema="value string", header=True, sep="\u0001", quote="", lineSep="\n")
    # That reader skips lines of white space; they are read as text, to fail as well.
    lines = lines.unionAll(spark.read.text(path, lineSep="\n").where(r"value rlike '^[\\x00-\\x20]+$'"))
    is_id = F.when(F.col("value").rlike(r"^[+-]?[0-9]+$"), True).otherwise(
        F.raise_error(F.concat(F.lit("not an integer id: "), "value")).cast("boolean"))
    return lines.where(is_id).select(F.col("value").cast("long").alias(column))
