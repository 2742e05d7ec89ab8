"""Convert each snapshot release that lands in a folder, exactly once.

Releases arrive monthly as folders ``<landing>/<prefix>MMDDYY/`` holding the
source tables. A file stream over one marker table notices new release folders;
its checkpoint records which files were seen, so every release is converted
once, and a rerun after a failure replays only the unfinished batch, whose
outputs are overwritten in place. With the default available-now trigger a
scheduled run converts whatever is new and stops. Releases should land
atomically (copied elsewhere, then renamed into the landing folder), so that a
half-copied release is never picked up.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from taxaflow import rules
from taxaflow.plans.convert import convert_checklist
from taxaflow.schemas import SOURCE_DDL
from taxaflow.sources.snapshot import load_snapshot


def release_folder(path: Column, prefix: str = rules.RELEASE_DIR_PREFIX) -> Column:
    """The release folder (up to and including ``<prefix>MMDDYY``) of a file path."""
    return F.regexp_extract(path, r"^(.*/" + re.escape(prefix) + r"[0-9]{6})/", 1)


def _release_name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[-1]


def convert_new_releases(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                         prefix: str = rules.RELEASE_DIR_PREFIX, marker: str = "hierarchy",
                         available_now: bool = True) -> StreamingQuery:
    """Start a stream that converts every new release under ``landing`` into
    ``out_root/<release folder name>``; ``checkpoint`` keeps the stream's
    progress and must be a shared folder. Returns the running query."""
    files = (spark.readStream.schema(SOURCE_DDL[marker])
             .parquet(f"{landing.rstrip('/')}/{prefix}[0-9]*/{marker}.parquet")
             .select(release_folder(F.col("_metadata.file_path"), prefix).alias("folder")))

    def convert_batch(batch: DataFrame, epoch_id: int) -> None:
        # One row per release folder in the batch: a handful of names, not data.
        folders = sorted(r.folder for r in batch.filter(F.col("folder") != "").distinct().collect())
        for folder in folders:
            convert_checklist(load_snapshot(spark, folder),
                              f"{out_root.rstrip('/')}/{_release_name(folder)}").collect()

    writer = (files.writeStream.foreachBatch(convert_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 hour")
    return writer.start()
