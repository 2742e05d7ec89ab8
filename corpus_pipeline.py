"""Prepare a training corpus from raw documents.

Each stage takes the documents its predecessor kept and returns those it keeps, with the
columns of `documents`; the last one adds each document's shard and place in it. Stages
are written as Parquet to the cluster's shared folder, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from taxaflow.llm import quality
from taxaflow.llm.decontaminate import contamination
from taxaflow.llm.mixing import mixed_documents
from taxaflow.llm.near_dedup import near_duplicates
from taxaflow.llm.sharding import assign_shards
from taxaflow.session import scratch_path

#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality, learnt from the labelled ones, is high enough."""
    model = quality.fit_rules(quality.labelled_sample(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return quality.with_score(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row, `_row`. It is written, so it stays the same
    however often the table is read. Ids of documents can repeat or be missing."""
    path = scratch_path(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group that shares 80 % of its five-word shingles: that with the
    smallest doc_id, or any one of several such rows."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=5, similarity=0.8)
    first = groups.select(F.col("doc_id").alias("_row"), "component_id").join(
        rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no ten consecutive words of a benchmark item occur."""
    rows = _numbered(spark, docs)
    hits = contamination(rows.select(F.col("_row").alias("doc_id"), "text"),
                         spark.read.parquet(f"{root}/benchmark.parquet")).where("contaminated")
    return rows.join(hits.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources weigh 5, 2, 1 in turn."""
    return mixed_documents(docs, (5, 2, 1), 3)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their shard and their place in it."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a snapshot folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
