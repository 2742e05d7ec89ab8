"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no ring
table. The key jumps from shard to shard as if shards were added one by one; when one
more is appended, a key either stays or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Each shard is numbered in this many parts, so that no task holds a whole shard.
PARTS = 4096


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to `shards` - 1, of a key of any type.

    The next jump from shard b goes to (b + 1) / u, where u is uniform in (0, 1] and
    hashed from key and b. Jumps only go up, so `shards` steps always suffice.
    """
    seed = F.xxhash64(key)

    def jump(at: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, at.next), 11) + 1) / F.lit(float(1 << 53))
        return F.when(at.next >= shards, at).otherwise(F.struct(
            at.next.alias("shard"),
            F.least(F.floor((at.next + 1) / uniform), F.lit(shards).cast("long")).alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at.shard.cast("int"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard, gapless from 0.

    A shard's order is unrelated to that of the input. Rows with equal keys, null ones
    included, share a shard; they are numbered in several tasks if their other columns,
    apart from texts, differ.
    Columns of `docs` named shard or slot are replaced. An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    others = [name for name, kind in docs.dtypes if kind != "string" and not kind.startswith("map") and name != key]
    part = F.pmod(F.xxhash64(F.lit("part"), key, *others), F.lit(PARTS)).alias("_part")
    counts = docs.select(jump_hash(F.col(key), shards).alias("shard"), part).groupBy("shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("shard", "_part").orderBy(F.xxhash64(key), key)
    return (docs.select("*", jump_hash(F.col(key), shards).alias("shard"), part)
            .withColumn("slot", F.row_number().over(own))
            .join(offsets, ["shard", "_part"])
            .select(*docs.columns, "shard", (F.col("_before") + F.col("slot") - 1).alias("slot")))
