"""Key checks that report offending values instead of failing a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def key_violations(df: DataFrame, keys: Sequence[str] = ("tsn",)) -> DataFrame:
    """Key values that break NOT NULL or uniqueness: one row per distinct key
    that has a NULL part or occurs more than once, with ``n`` its row count. An
    empty result means the key holds."""
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(any_null | (F.col("n") > 1))
