"""Common-name de-duplication under the source's loose text collation."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taxaflow.functions.text import comparison_key


def distinct_vernaculars(df: DataFrame, key: str = "tsn", name: str = "vernacular_name",
                         language: str = "language") -> DataFrame:
    """One row per (id, name, language) group, names and languages compared
    without case or trailing spaces (accents and leading spaces count). Each
    group keeps its smallest (name, language) pair in code-point order, name
    first, NULLs first. ``min`` aggregates partially before the shuffle, so a
    hot group is reduced on the map side."""
    grouped = df.groupBy(key, comparison_key(name).alias("_name_key"),
                         comparison_key(language).alias("_language_key"))
    best = grouped.agg(F.min(F.struct(F.col(name).alias("n"), F.col(language).alias("l")))
                       .alias("_best"))
    return best.select(key, F.col("_best.n").alias(name), F.col("_best.l").alias(language))
