"""Find entries of the checklist by words, and names of the source in texts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from taxaflow.operators.tree import checkpoint
from taxaflow.plans.checklist import build_name, build_reference, build_vernacular_name

Tables = Mapping[str, DataFrame]


def checklist_entries(tables: Tables) -> DataFrame:
    """Scientific names, common names and publication titles: ``kind``, ``ID``, ``text``."""
    entry = lambda df, kind, key, text: df.select(F.lit(kind).alias("kind"), F.col(key).alias("ID"), F.col(text).alias("text"))
    return entry(build_name(tables), "name", "ID", "scientificName").unionByName(
        entry(build_reference(tables), "title", "ID", "title")).unionByName(
        entry(build_vernacular_name(tables), "vernacular", "taxonID", "name"))


def search_words(text: Column) -> Column:
    """The words of a text: its longest runs of letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def write_index(entries: DataFrame, path: str) -> None:
    """Write an inverted index of ``entries`` (any columns and ``text``) below ``path``.

    ``entries`` gets an ``entry`` number and its ``length`` in words; entries without words are left out.
    ``postings`` has one row per distinct word of an entry, sorted by word within its files, so that
    a search reads only the parts that can hold its words."""
    spark = entries.sparkSession
    entries.withColumn("length", F.size(search_words(F.col("text")))).filter("length > 0").withColumn(
        "entry", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{path}/entries")
    words = spark.read.parquet(f"{path}/entries").select("entry", "length", F.explode(search_words(F.col("text"))).alias("word"))
    words.groupBy("entry", "length", "word").agg(F.count(F.lit(1)).alias("times")).repartitionByRange(
        "word", "entry").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, searches: Sequence[str], order: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best entries of an index for each of ``searches``: ``search``, ``place``, the
    columns ``order`` and ``score``.

    An entry scores for each distinct word of the search it holds: more for a rare word, for one
    it repeats, and for a short entry (BM25 with k1 = 1.2 and b = 0.75). Ties go by ``order``."""
    entries, postings = spark.read.parquet(f"{path}/entries"), spark.read.parquet(f"{path}/postings")
    total, mean = entries.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search STRING").select(
        "search", F.explode(F.array_distinct(search_words(F.col("search")))).alias("word"))
    wanted = [row.word for row in asked.select("word").distinct().collect()]
    found = postings.filter(F.col("word").isin(wanted))
    rarity = found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.expr(f"ln(1 + ({total} - n + 0.5D) / (n + 0.5D))").alias("rarity"))
    weight = F.expr(f"rarity * 2.2D * times / (times + 0.3D + 0.9D * length / {mean or 1.0!r}D)")
    scored = found.join(rarity, "word").join(asked, "word").groupBy("search", "entry").agg(
        F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), *order)
    return scored.join(entries, "entry").withColumn("place", F.row_number().over(best)).filter(
        F.col("place") <= most).select("search", "place", *order, "score")


def _text_words(text: Column | str) -> Column:
    return F.filter(F.split(text, "[ \t\n,]"), lambda word: word != "")


def find_names(texts: DataFrame, units: DataFrame, key: str) -> DataFrame:
    """Every mention of a complete name of ``units`` in ``texts`` (``key``, text): the key,
    ``position`` of its first word from 1, ``name`` and ``tsns``, all ids of that name.

    Words end at spaces, tabs, line feeds and commas, and must be equal in all characters. A
    mention within a longer one is left out. Only words that begin a name are followed
    further, by as many words as such names have."""
    split = lambda df: df.withColumn("words", _text_words("complete_name")).filter("size(words) > 0")
    names = split(units.select("tsn", "complete_name")).groupBy(F.array_join("words", " ").alias("name")).agg(
        F.sort_array(F.collect_set("tsn")).alias("tsns"), F.first(F.size("words")).alias("size"))
    names = checkpoint(names)
    openings = names.groupBy(F.substring_index("name", " ", 1).alias("word")).agg(F.collect_set("size").alias("sizes"))
    longest = names.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0]
    ahead = F.transform("words", lambda _, at: F.slice("words", at + 1, longest))
    tried = texts.select(key, _text_words("text").alias("words")).select(key, F.posexplode(ahead).alias("start", "ahead")).withColumn(
        "word", F.get("ahead", F.lit(0))).join(openings, "word").select(
        key, "start", "ahead", F.explode("sizes").alias("size")).filter("size <= size(ahead)").select(
        key, "start", (F.col("start") + F.col("size")).alias("end"), F.array_join(F.slice("ahead", 1, F.col("size")), " ").alias("name"))
    found = tried.join(names.select("name", "tsns"), "name")
    # Of two mentions, the one that starts first, or else the longer one, can hold the other.
    before = Window.partitionBy(key).orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("_reach", F.max("end").over(before)).filter("_reach is null or _reach < end").select(
        key, (F.col("start") + 1).cast("int").alias("position"), "name", "tsns")
