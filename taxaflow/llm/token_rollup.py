"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed sums, one row per source, language and version,
and committed under its batch id. Totals are the sums over all batches, so no document
is counted twice, and replaying a batch after a failure replaces its own rows only.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Splits a text before byte pairs are merged; the published rank files go with it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEYS = ["source", "lang", "version"]


def _counted(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        pairs = (line.split() for line in ranks.value.splitlines())
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                    mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        for batch in batches:
            tokens = (len(encoder.encode_ordinary(text.as_py() or "")) for text in batch.column("text"))
            counts = pa.array(np.fromiter(tokens, np.int64, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("change"), batch.column("source"), batch.column("lang"), counts],
                ["change", "source", "lang", "tokens"])
    return run


def commit_batch(changes: DataFrame, path: str, batch: str, rank_file: str, version: str) -> None:
    """Count the tokens of `changes` and commit their signed sums to the rollup at `path`.

    `changes` has change, source, lang and text. An `insert` adds its text's tokens and
    one document, a `delete` takes them away; a revised document is a delete of its old
    text and an insert of the new one. Other or null changes are an error. Null texts
    have no tokens; null sources and languages are groups of their own. `rank_file` is
    read where the job is started and sent to the executors. Committing a batch id
    again replaces what it committed before.
    """
    with open(rank_file, "rb") as file:
        ranks = changes.sparkSession.sparkContext.broadcast(file.read())
    sign = F.expr("case change when 'insert' then 1 when 'delete' then -1 "
                  "else raise_error('change must be insert or delete') end")
    counted = changes.select("change", "source", "lang", "text").mapInArrow(
        _counted(ranks), "change string, source string, lang string, tokens long")
    sums = counted.withColumn("sign", sign).groupBy("source", "lang").agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    # The marker replaces the sums of an earlier commit even if this one has no rows.
    marker = changes.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("lang"),
        F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
    sums.unionByName(marker).select(
        "source", "lang", F.lit(version).alias("version"), "documents", "tokens", F.lit(batch).alias("batch")
    ).write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens over all committed batches: (source, lang, version,
    documents, tokens). Groups whose documents are all deleted are left out."""
    return spark.read.parquet(path).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
