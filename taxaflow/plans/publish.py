"""A published checklist that is kept up to date by its changes.

Every table is stored in parts, by the hash of its first column. A part's rows live in the
folder of the update that last changed it, and a manifest, one per update, names that
folder for every part along with the part's row count and checksums. An update writes the
changed parts, then what was removed and added, and the manifest last: a run that fails leaves
the published table as it was, and parts without changes are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from taxaflow.plans.checklist import BUILDERS

Tables = Mapping[str, DataFrame]

#: Columns that are kept up to date but do not make two rows different in the report.
NOT_COMPARED = {"Name": ("status",)}
#: Parts per table. More parts leave more of a large table untouched.
PARTS = 64


def _manifest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest manifest below ``path``; NULL before the first update."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/manifest")
    if not files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
        return None
    known = spark.read.parquet(f"{path}/manifest")
    return known.filter(F.col("update") == known.agg(F.max("update")).first()[0])


def read_published(spark: SparkSession, path: str, parts: Sequence[int] | None = None) -> DataFrame:
    """The current rows of the published table at ``path``, or those of some of its parts."""
    stored = [row for row in _manifest(spark, path).collect() if parts is None or row.part in parts]
    whole = spark.read.parquet(f"{path}/rows")
    if not any(row.rows for row in stored):
        return whole.drop("update", "part").limit(0)
    return spark.read.schema(whole.drop("update", "part").schema).parquet(
        *[f"{path}/rows/update={row.written}/part={row.part}" for row in stored if row.rows])


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``old`` without a partner in ``new``, with ``change`` "removed", and those of ``new``
    without one in ``old``, with "added". Both sides are dealt out once, together."""
    columns = old.columns
    sides = old.withColumn("_more", F.lit(-1)).unionByName(new.withColumn("_more", F.lit(1)))
    left = sides.groupBy(columns).agg(F.sum("_more").alias("_more")).filter("_more <> 0")
    return left.select(*columns, F.when(F.col("_more") < 0, "removed").otherwise("added").alias("change"),
                       F.explode(F.expr("array_repeat(true, CAST(abs(_more) AS INT))")).alias("_copy")).drop("_copy")


def update_table(rows: DataFrame, path: str, not_compared: Sequence[str] = (), parts: int = PARTS) -> tuple[int, int, int]:
    """Make the published table at ``path`` hold exactly ``rows``, repeats included.

    Returns how many rows were removed and added, and how many there are now. The removed and
    added ones are written to ``path/changes/update=<n>/change=<removed or added>``. Rows are equal
    if all columns but ``not_compared`` are, NULL being equal to NULL."""
    spark, columns = rows.sparkSession, rows.columns
    last = _manifest(spark, path)
    stored = {row.part: row for row in last.collect()} if last is not None else {}
    update = 1 + max((row.update for row in stored.values()), default=0)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(columns[0]), F.lit(parts)).cast("int"))

    def save(kept: DataFrame) -> DataFrame:
        written = f"{path}/rows/update={update}"
        kept.sortWithinPartitions("part", columns[0]).write.mode("overwrite").partitionBy("part").parquet(written)
        return spark.read.schema(dealt.schema).parquet(written)

    # The first update writes every part, so it needs no copy to find the changed ones in.
    new = dealt.persist(StorageLevel.DISK_ONLY) if stored else save(dealt)
    try:
        checksum = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))
        found = {row.part: tuple(row)[1:] for row in new.groupBy("part").agg(
            F.count(F.lit(1)).alias("rows"), checksum(1).alias("sum_1"), checksum(2).alias("sum_2")).collect()}
        before = {part: (row.rows, row.sum_1, row.sum_2) for part, row in stored.items()}
        empty = (0, None, None)
        changed = [part for part in range(parts) if found.get(part, empty) != before.get(part, empty)]
        total = sum(own[0] for own in found.values())
        if stored and not changed:
            return 0, 0, total
        fresh = save(new.filter(F.col("part").isin(changed))) if stored else new
    finally:
        new.unpersist()
    compared = [column for column in columns if column not in not_compared]
    now = fresh.select(compared)
    changes = row_changes(read_published(spark, path, changed).select(compared), now) if stored else now.withColumn(
        "change", F.lit("added"))
    changes.write.mode("overwrite").partitionBy("change").parquet(f"{path}/changes/update={update}")
    counts = {row.change: row["count"] for row in spark.read.schema(changes.schema).parquet(
        f"{path}/changes/update={update}").groupBy("change").count().collect()}
    listed = [(part, update if part in changed else stored[part].written, *found.get(part, empty)) for part in range(parts)
              if part in changed or part in stored]
    spark.createDataFrame(listed, "part INT, written INT, rows BIGINT, sum_1 DECIMAL(38,0), sum_2 DECIMAL(38,0)").coalesce(
        1).write.mode("overwrite").parquet(f"{path}/manifest/update={update}")
    return counts.get("removed", 0), counts.get("added", 0), total


def update_checklist(tables: Tables, path: str) -> DataFrame:
    """Bring the six published checklist tables below ``path`` up to date with the release in
    ``tables``; the first call publishes them. Returns ``table``, ``removed``, ``added`` and ``rows``, the
    rows it holds afterwards. Applying a release again changes nothing."""
    spark = next(iter(tables.values())).sparkSession
    run = lambda name: (name, *update_table(BUILDERS[name](tables), f"{path}/{name}", NOT_COMPARED.get(name, ())))
    with ThreadPoolExecutor(max_workers=len(BUILDERS)) as pool:
        return spark.createDataFrame(list(pool.map(run, BUILDERS)), "table STRING, removed BIGINT, added BIGINT, rows BIGINT")
