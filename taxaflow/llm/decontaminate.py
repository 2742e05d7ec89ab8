"""Benchmark passages in a corpus, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document that contains
a window contains all of its shingles, so it must contain the rarest one: joining on
that single prefix shingle loses nothing and meets few rows. The shingle's offset
and the window's length bound where the window can lie in the document, and there
the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taxaflow.llm.components import settle
from taxaflow.llm.words import NOT_ALPHANUMERIC, Words, blocks, run_hash, word_hashes

#: Bits of the bitmap that tells which hashes are worth sending to a join. Its size
#: is fixed: with more benchmark shingles it lets more rows pass, and loses none.
FILTER_BITS = 1 << 26

#: Lower-cases A-Z and turns separators into spaces.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if NOT_ALPHANUMERIC[b] else b for b in range(256))


def _text_of(words: Words, start: int, stop: int) -> str:
    """Words start to stop, lower-cased and joined by single spaces."""
    end = words.starts[stop] if stop < len(words.starts) else len(words.data)
    end = min(end, words.bounds[np.searchsorted(words.first, start, side="right")])
    return b" ".join(words.data[words.starts[start] : end].tobytes().translate(_PLAIN).split()).decode()


def _windows(window: int, shingle: int):
    """Each item's windows: their words and the hashes of their shingles in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"item_id": [], "words": [], "n_words": [], "size": [], "shingles": []}
            words = word_hashes(batch.column("text"), NOT_ALPHANUMERIC)
            for item, first, n in zip(batch.column("item_id").to_pylist(), words.first, words.counts()):
                length = min(window, int(n))
                size = min(shingle, length)
                for at in range(first, first + n - length + 1) if n else ():
                    own = words.hashes[at : at + length]
                    hashes = run_hash([own[k : length - size + 1 + k] for k in range(size)])
                    for name, value in zip(rows, (item, _text_of(words, at, at + length), length, size,
                                                  hashes.view(np.int64).tolist())):
                        rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([
                ("item_id", pa.string()), ("words", pa.string()), ("n_words", pa.int32()),
                ("size", pa.int32()), ("shingles", pa.list_(pa.int64()))]))
    return run


def _hash_filter(hashes: DataFrame):
    """A broadcast bitmap of FILTER_BITS bits that holds every `hash` of a table."""
    place = f"pmod(hash, {FILTER_BITS})"
    filled = hashes.groupBy(F.expr(f"{place} div 32").alias("slot")).agg(
        F.expr(f"bit_or(1L << int({place} % 32))").alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 32, np.uint32)
    bitmap[[row.slot for row in filled]] = [row.bits for row in filled]
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _hits(words: Words, sizes: list[int], bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that the bitmap lets pass, and the index of each one's first word."""
    found = []
    for size in sizes:
        hashes, at = words.shingles(size)
        bit = hashes & np.uint64(FILTER_BITS - 1)
        kept = np.flatnonzero(bitmap[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & 1)
        found.append((hashes[kept], at[kept]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64), np.empty(0, int))


def _frequencies(sizes: list[int], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                hashes, _ = _hits(word_hashes(part.column("text"), NOT_ALPHANUMERIC), sizes, bitmap.value)
                values, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())],
                                                 ["hash", "n"])
    return run


def _candidates(sizes: list[int], bitmap, window: int):
    """One row per document, with the surroundings of each possible prefix shingle."""
    place = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                words = word_hashes(part.column("text"), NOT_ALPHANUMERIC)
                hashes, at = _hits(words, sizes, bitmap.value)
                places = [[] for _ in range(part.num_rows)]
                text = np.searchsorted(words.first, at, side="right") - 1
                for value, i, row in zip(hashes.view(np.int64).tolist(), at.tolist(), text.tolist()):
                    first, end = int(words.first[row]), int(words.first[row + 1])
                    start = max(first, i - window)
                    places[row].append({"hash": value, "at": i - first, "lead": i - start,
                                        "around": _text_of(words, start, min(end, i + window))})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"), pa.array(words.counts(), pa.int64()),
                     pa.array(places, pa.list_(place))], ["doc_id", "row", "n_words", "places"])
    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """Find the benchmark `items` (item_id, text) whose passages occur in `docs`
    (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Every run of `window` words of an item is searched for; an item with fewer words
    is searched for as a whole. Returns one row per input document: doc_id, n_words,
    n_hit (words inside any occurrence), item_ids (sorted as strings), contaminated.

    Null and empty texts have no words and no hits; items without words match
    nothing; equal items are each reported; the words of an item without an item_id
    count as hit, and no id is listed for it. Repeated documents are each searched.
    """
    windows = settle(items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _windows(window, shingle),
        "item_id string, words string, n_words int, size int, shingles array<long>"))
    sizes = sorted(row[0] for row in windows.select("size").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shingles = windows.dropDuplicates(["words"]).select(
        "words", "n_words", F.posexplode("shingles").alias("offset", "hash"))
    frequency = texts.select("text").mapInArrow(
        _frequencies(sizes, _hash_filter(shingles)), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    # The rarest shingle of each window: of its necessary prefix, the only token.
    prefix = settle(shingles.join(frequency, "hash").groupBy("words", "n_words").agg(
        F.min(F.struct("n", "hash", "offset")).alias("rarest")
    ).select("words", "n_words", "rarest.hash", "rarest.offset"))
    searched = settle(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _candidates(sizes, _hash_filter(prefix), window),
        "doc_id long, row long, n_words long, places array<struct<hash:long,at:int,lead:int,around:string>>"))
    start = F.col("lead") - F.col("offset")
    here = F.slice(F.split("around", " "), F.greatest(start, F.lit(0)) + 1, F.col("n_words"))
    found = (searched.select("row", F.inline("places")).join(prefix, "hash")
             .where((start >= 0) & (F.array_join(here, " ") == F.col("words")))
             .select("row", "words", F.struct((F.col("at") - F.col("offset")).alias("start"), "n_words").alias("span")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, span: F.struct(
            F.greatest(done.end, span.start + span.n_words).alias("end"),
            (done.n + F.greatest(F.lit(0), span.start + span.n_words - F.greatest(done.end, span.start))).alias("n")),
        lambda done: done.n.cast("long"))
    hit = found.join(windows.select("words", "item_id").distinct(), "words").groupBy("row").agg(
        F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return searched.select("doc_id", "row", "n_words").join(
        hit.select("row", covered.alias("n_hit"), "item_ids"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))
