"""How far the sources of each language differ in the words they use.

Terms are counted by sorting pointers. Each shard of texts stays one buffer of bytes, and a
pointer stands for every word start in it. The pointers are sorted by the bytes they point
at, eight bytes a step, and only slices that are still equal are sorted on. In the end, a
run of equal pointers is a term; its documents and sources are counted in place, and only
these counts leave the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from taxaflow.llm.components import settle
from taxaflow.llm.words import blocks, byte_class
from taxaflow.session import scratch_path

#: Texts are sorted in shards of about this many bytes.
SHARD_BYTES = 8 << 20

#: ASCII characters that are not letters; all other characters belong to words.
_NOT_LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
#: Keeps the first 0 to 8 bytes of a number that holds eight.
_FIRST = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; no word reaches over a text's bounds."""
    inside = np.append(~_NOT_LETTERS[data], False)
    edge = np.zeros(len(inside), bool)
    edge[bounds] = True
    before = np.append(False, inside[:-1])
    return np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))


def sorted_places(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word data[start:end], its place among all in byte order; equal words share
    the lowest of theirs."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    places = np.zeros(len(starts), np.int64)
    live, depth = np.arange(len(starts)), 0
    while len(live):
        left = np.clip(ends[live] - starts[live] - depth, 0, 8)
        keys = eight[np.minimum(starts[live] + depth, len(data))].astype(np.uint64) & _FIRST[left]
        order = np.lexsort((keys, places[live])) if depth else np.argsort(keys)
        live, keys = live[order], keys[order]
        slices = places[live]
        new = np.append(True, (keys[1:] != keys[:-1]) | (slices[1:] != slices[:-1]))
        run = np.cumsum(new) - 1
        at = np.flatnonzero(new)
        # A slice starts at its own place; runs in it follow by as many words as precede them.
        opens = np.flatnonzero(np.append(True, slices[1:] != slices[:-1]))
        inside = at - opens[np.searchsorted(opens, at, side="right") - 1]
        places[live] = (slices[at] + inside)[run]
        depth += 8
        longer = np.logical_or.reduceat(ends[live] - starts[live] > depth, at) & (np.diff(np.append(at, len(live))) > 1)
        live = live[longer[run]]
    return places


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for part in blocks(batch):
            held.append(part)
            size += part.nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(ends - starts))
    bytes_at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data[bytes_at])).cast(pa.string())


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        texts = pa.concat_arrays(shard.column("text").chunks).cast(pa.large_string())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = _LOWER[np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]]
        bounds = bounds - bounds[0]
        starts, ends = _words(data, bounds)
        if not len(starts):
            continue
        places = sorted_places(data, starts, ends)
        # Texts are numbered by language and source, so a term's counts lie side by side.
        names = shard.select(["lang", "source"]).to_pandas()
        group = names.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        by_group = np.argsort(group, kind="stable")
        number = np.empty(len(texts), np.int64)
        number[by_group] = np.arange(len(texts))
        text = number[np.searchsorted(bounds, starts, side="right") - 1]
        met = np.sort(places * len(texts) + text)
        term, own = met // len(texts), group[by_group][met % len(texts)]
        first = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (own[1:] != own[:-1])))
        word = np.empty(len(starts), np.int64)
        word[places] = np.arange(len(starts))
        word, example = word[term[first]], by_group[met[first] % len(texts)]
        yield pa.RecordBatch.from_arrays([
            *(pa.array(names[name].to_numpy()[example], pa.string()) for name in ("lang", "source")),
            _strings(data, starts[word], ends[word]),
            pa.array(np.diff(np.append(first, len(met)))),
            pa.array(np.add.reduceat(np.append(True, met[1:] != met[:-1]).astype(np.int64), first)),
        ], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences `n` and documents `docs` of each term by lang and source, over the whole
    texts of `docs` (text, lang, source). A null is an empty text, language or source.

    Terms are runs of characters other than ASCII signs and digits; A-Z are lower-cased.
    """
    return _named(docs).mapInArrow(
        _counted, "lang string, source string, term string, n long, docs long"
    ).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")])


def _written(df: DataFrame) -> DataFrame:
    """The table as written to the shared folder. Its size is then known, so Spark can join a
    small one without dealing out the other side by language."""
    df.write.parquet(path := scratch_path(df.sparkSession, "term-groups"))
    return df.sparkSession.read.parquet(path)


def _share(n: str, total: str) -> str:
    """SQL for a smoothed share in billionths, exact for any count."""
    return f"1 + (cast({n} + 2 as decimal(20, 0)) * 1000000000) div ({total} + 2 * terms)"


def _apart(p: str, q: str) -> str:
    """SQL for the divergence of two shares."""
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language in `docs` (text, lang, source) by their terms.

    Terms in at least `least_docs` documents of a language count. A group, a source within a
    language, has for each of them the share p of its occurrences, in billionths and with two
    added to each count. Two shares are (p - q)^2 / (p + q) apart, rounded down.

    Returns lang, source, part, item, value and rank. Part `pair` has, for each group, every
    other source of the language and the sum over all terms. Part `term` has the `top` terms
    that are more frequent in the group than in the whole language. Groups without any term
    are compared too; a language without terms has values of 0.

    Most terms are missing from most sources. The sum over all terms is therefore that of two
    empty groups, corrected for the terms that each group has and for those that both have.
    """
    counts = term_counts(docs)
    terms = settle(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source")
    ).where(F.col("docs") >= least_docs).drop("docs"))
    languages = _written(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("in_lang")))
    own = terms.join(languages, "lang").select(
        "lang", "term", "terms", F.expr(_share("n", "in_lang")).alias("q"), F.inline("by_source"))
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _written(_named(docs).select("lang", "source").distinct().join(languages.drop("in_lang"), "lang", "left").join(
        totals, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total")
    ).withColumn("none", F.expr(f"case when terms > 0 then {_share('0', 'total')} end")))
    own = settle(own.join(groups.select("lang", "source", "total", "none"), ["lang", "source"]).withColumn(
        "p", F.expr(_share("n", "total"))).select("lang", "source", "term", "p", "q", "none"))

    other = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    pairs = groups.join(other, "lang").where("source <> other")
    empty = pairs.select("lang", "source", "other", F.expr(f"coalesce(terms * ({_apart('none', 'other_none')}), 0)").alias("value"))
    # Equal counts in one group have equal shares, so there are few to compare with the other groups.
    alone = own.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("times")).join(other, "lang").where(
        "source <> other").select("lang", "source", "other", F.expr(
            f"times * (({_apart('p', 'other_none')}) - ({_apart('none', 'other_none')}))").alias("value"))
    twin = own.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("other_p"),
                      F.col("none").alias("other_none"))
    both = own.join(twin, ["lang", "term"]).where("source < other").groupBy("lang", "source", "other").agg(F.sum(F.expr(
        f"({_apart('p', 'other_p')}) - ({_apart('p', 'other_none')}) - ({_apart('none', 'other_p')})"
        f" + ({_apart('none', 'other_none')})")).alias("value"))
    turned = lambda df: df.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    apart = empty.unionByName(alone).unionByName(turned(alone)).unionByName(both).unionByName(turned(both)).groupBy(
        "lang", "source", "other").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part, item: df.select(
        "lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value").withColumn(
        "rank", F.row_number().over(order))
    typical = own.where("p > q").withColumn("value", F.expr(_apart("p", "q")))
    return ranked(apart, "pair", "other").unionByName(ranked(typical, "term", "term").where(F.col("rank") <= top))
