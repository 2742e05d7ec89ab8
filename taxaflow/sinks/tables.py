"""Materialising a table as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the Parquet table at ``path``, replacing an earlier run's
    table there so that a rerun leaves nothing stale."""
    df.write.mode("overwrite").parquet(path)
    return path
