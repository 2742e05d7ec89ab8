"""Document fingerprints by winnowing, in built-in column functions only.

White space is left out. The GRAM characters from every character on are hashed, and of
every WINDOW hashes in a row the least is kept, the rightmost one if several are equal,
together with its position. Two texts that share a passage of WINDOW + GRAM - 1
characters, wherever it starts in each, are sure to share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from taxaflow.llm.components import settle
from taxaflow.session import scratch_path

#: WINDOW is a power of two, as windows are built by doubling.
GRAM, WINDOW = 8, 8
_POSITIONS = (1 << 31) - 1


def _let(value: Column, body) -> Column:
    """Evaluate `value` once per row and use it in `body` several times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _doubled(values: Column, length: int, join) -> Column:
    """Combine every `length` neighbours; at the end of the array, those there are."""
    if length == 1:
        return values
    half = length // 2
    return _let(_doubled(values, half, join), lambda own: F.zip_with(
        own, F.slice(own, half + 1, F.greatest(F.size(own) - half, F.lit(0))), join))


def _full(values: Column, length: int) -> Column:
    """Without the incomplete runs at the end, unless there are no others."""
    return _let(values, lambda own: F.slice(own, 1, F.greatest(F.size(own) - (length - 1), F.lit(1))))


def winnow(text: Column) -> Column:
    """The kept hashes of a text as an array of longs: hash in the upper half, and in
    the lower half 2^31 - 1 less the position, so that ties go to the rightmost.

    Positions count the characters that are not white space. A text of fewer than GRAM
    of them has one hash, of them all; null, empty and blank texts have that of no text.
    """
    solid = F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")
    # The look-ahead takes GRAM characters, the match itself moves on by one.
    grams = F.regexp_extract_all(solid, F.lit(f"(?s)(?=(.{{{GRAM}}}))."), F.lit(1))
    grams = _let(grams, lambda own: F.when(F.size(own) > 0, own).otherwise(F.array(solid)))
    placed = F.transform(grams, lambda gram, at: F.shiftleft(F.hash(gram).cast("long"), 32) + (_POSITIONS - at))
    return F.array_distinct(_full(_doubled(placed, WINDOW, lambda a, b: F.least(a, b)), WINDOW))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: hash:position pairs, comma-joined."""
    return F.array_join(F.transform(kept, lambda one: F.concat_ws(
        ":", F.shiftright(one, 32), _POSITIONS - one.bitwiseAND(F.lit((1 << 32) - 1)))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes, wherever they stand: twice those in both sets, by the
    sum of the two sets' sizes. From 0 to 1; 1 for equal texts."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda one: F.shiftright(one, 32)))
    return _let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), lambda own: (
        2 * F.size(F.array_intersect(own.a, own.b)) / (F.size(own.a) + F.size(own.b))))


def next_lower(keys: DataFrame, bits: int = 18, levels: int = 3) -> DataFrame:
    """For distinct long keys (key), the next lower one (key, next), null for the least.

    Keys are ordered within groups that share their upper bits, so no task orders more
    than 2^bits of them; the groups' own order is found in the same way.
    """
    down = Window.orderBy(F.desc("key"))
    if levels == 1:
        return keys.withColumn("next", F.lead("key").over(down))
    grouped = keys.withColumn("group", F.shiftright("key", bits))
    tops = grouped.groupBy("group").agg(F.max("key").alias("top"))
    after = next_lower(tops.select(F.col("group").alias("key")), bits, levels - 1).join(
        tops.select(F.col("group").alias("next"), "top"), "next", "left").select(F.col("key").alias("group"), "top")
    return grouped.withColumn("own", F.lead("key").over(Window.partitionBy("group").orderBy(F.desc("key")))).join(
        after, "group").select("key", F.coalesce("own", "top").alias("next"))


def with_next(docs: DataFrame, kept: dict[str, Column], bits: int = 9) -> DataFrame:
    """Add `next`, a struct of the columns `kept` of the document with the next lower
    doc_id; the one with the lowest gets that of the highest.

    Documents are ordered within ranges of 2^bits ids. Each range also gets a copy of
    the document that follows it, so texts are moved once. Rows with equal ids follow
    each other. Rows without an id have no next document and are spread by the hash of
    their text.
    """
    ids = docs.select("doc_id").where("doc_id is not null")
    tops = settle(ids.groupBy(F.shiftright("doc_id", bits).alias("range")).agg(F.max("doc_id").alias("top")))
    highest = tops.agg(F.max("range")).first()[0]
    follows = next_lower(tops.select(F.col("range").alias("key"))).select(
        F.col("key").alias("for"), F.coalesce("next", F.lit(highest)).alias("range")
    ).join(tops, "range").select("for", F.col("top").alias("doc_id"))
    # As a written table its size is known, so Spark can join it without moving texts.
    follows.write.parquet(path := scratch_path(docs.sparkSession, "follows"))
    guests = docs.join(docs.sparkSession.read.parquet(path), "doc_id").dropDuplicates(["for"]).select(
        *docs.columns, F.col("for").alias("range"), F.lit(True).alias("guest"))
    own = docs.select("*", F.shiftright("doc_id", bits).alias("range"), F.lit(False).alias("guest"))
    order = Window.partitionBy("range", "spread").orderBy("guest", F.desc("doc_id"))
    follower = F.when(F.col("doc_id").isNotNull(), F.lead(F.struct(*kept)).over(order))
    # What is made of a text is made after the texts have moved, so it need not move.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0).alias("spread")
    placed = own.unionByName(guests).select("*", spread).repartition("range", "spread").withColumns(kept)
    return placed.withColumn("next", follower).where("not guest").drop("range", "spread", "guest")
