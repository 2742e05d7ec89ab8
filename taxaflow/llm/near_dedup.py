"""Near-duplicate groups by similarity sketches, banding and exact verification.

Every text becomes its set of word shingles. A sketch of that set is filled in
rounds: each round throws all elements into hashed bins, and a bin keeps the least
element of the first round that reaches it; after `size` rounds, one bin per round
takes the least of all elements, so every coordinate is filled. The share of equal
coordinates estimates the Jaccard similarity. Texts that agree on one band of the
sketch belong to one family, and within a family links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from taxaflow.llm.components import connected_components, settle
from taxaflow.llm.words import SPACES, blocks, mix64, run_hash, word_hashes

#: 40 bands of 8 coordinates miss a pair at 0.85 with a chance of 3 in a million,
#: and one at 0.8 with 7 in ten thousand.
BANDS, BAND_ROWS = 40, 8
#: A family is compared in blocks that hold about this many shingles.
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words than
    `size` has its whole word sequence as its one shingle, a blank text has none."""
    words = word_hashes(texts, SPACES)
    hashes, at = words.shingles(size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for i, n in enumerate(words.counts()):
        if 0 < n < size:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(run_hash(list(own[:, None])))
        else:
            sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]))
    return sets


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fill `size` coordinates from a non-empty set of 64-bit elements.

    Rounds may run several at a time: a later round's values are all larger, so
    they only ever fill bins that are still empty.
    """
    sketch = np.full(size, _EMPTY)
    done, step = 0, 1 + 4 * size // len(elements)
    while done < 2 * size and (sketch == _EMPTY).any():
        rounds = np.arange(done, min(done + step, 2 * size), dtype=np.uint64)[:, None]
        draws = mix64(elements[None, :] ^ mix64(rounds + np.uint64(1)))
        bins = np.where(rounds < size, (draws >> np.uint64(32)) * np.uint64(size) >> np.uint64(32),
                        rounds - np.uint64(size))
        values = (rounds << np.uint64(32)) | (draws & np.uint64(0xFFFFFFFF))
        np.minimum.at(sketch, bins.ravel().astype(np.int64), values.ravel())
        done += step
    return sketch


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = shingle_sets(part.column("text"), size)
                keys = np.zeros((len(sets), 2), np.uint64)
                bands = np.zeros((len(sets), BANDS), np.uint64)
                for i, own in enumerate(sets):
                    if len(own):
                        keys[i] = own.sum(), mix64(own + np.uint64(1)).sum()
                        rows = similarity_sketch(own, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS)
                        bands[i] = run_hash([np.arange(BANDS, dtype=np.uint64), *rows.T])
                filled = np.array([len(own) > 0 for own in sets])
                ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(ends, bands[filled].ravel().view(np.int64)),
                ], ["doc_id", "n_shingles", "key_a", "key_b", "bands"])
    return run


def _linked(size: int, similarity: float):
    """Within one block: a star of links for each group of texts that confirmed
    links connect. Pairs without a `probe` text were compared elsewhere."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes = table.column("node").to_numpy()
        probes = np.flatnonzero(table.column("probe").to_numpy(zero_copy_only=False))
        sets = [own for batch in table.to_batches() for part in blocks(batch)
                for own in shingle_sets(part.column("text"), size)]
        sizes = np.array([len(own) for own in sets])
        # A document may also have rows without words; they link to nothing.
        filled = np.flatnonzero(sizes)
        nodes, sets, sizes = nodes[filled], [sets[row] for row in filled], sizes[filled]
        probes = np.flatnonzero(np.isin(filled, probes))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
        group = np.unique(nodes, return_inverse=True)[1]
        held = np.zeros(len(vocabulary), np.int32)
        for x in probes:
            if (group == group[0]).all():
                break
            own = codes[starts[x] : starts[x] + sizes[x]]
            held[own] = 1
            shared = np.add.reduceat(held[codes], starts)
            held[own] = 0
            near = shared >= similarity * (sizes + sizes[x] - shared) - 1e-9
            group[np.isin(group, group[near])] = group[near].min()
        first = nodes[np.unique(group, return_index=True)[1]]
        label = first[np.unique(group, return_inverse=True)[1]]
        other = label != nodes
        return pa.table({"a": nodes[other], "b": label[other]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the texts of `docs` (doc_id, text) that are near copies of each other.

    Two documents are linked if the Jaccard similarity of their sets of `shingle`
    lower-cased words in a row is at least `similarity`; groups are the connected
    components. Returns one row per input row: doc_id, n_shingles, component_id
    (the smallest doc_id of the group) and kept (true for that document).

    Null, empty and blank texts have no shingles and are alone. Rows that share a
    doc_id are one document. Rows without a doc_id are kept; their component_id is
    that of an equal text that has one, or null. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = settle(docs.mapInArrow(
        _sketched(shingle), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"))
    # Equal sets need one comparison: the smallest doc_id stands for all of them.
    texts = settle(sketched.where("n_shingles > 0 and doc_id is not null")
                   .groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("node")))
    banded = (sketched.join(texts.select(F.col("node").alias("doc_id"), "key_a", "key_b"),
                            ["doc_id", "key_a", "key_b"])
              .select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    families = settle(connected_components(
        banded.join(shared.where("low < high"), "band").select(F.col("node").alias("a"), F.col("low").alias("b"))))
    links = _confirmed(docs, texts, families, shingle, similarity)
    groups = connected_components(links)
    found = texts.join(groups, "node", "left").select(
        "key_a", "key_b", F.coalesce("component", "node").alias("component_id"))
    return sketched.join(found, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))


def _confirmed(docs: DataFrame, texts: DataFrame, families: DataFrame,
               shingle: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect exactly what the confirmed pairs of all families do.

    Each family is cut into blocks. Every block also holds the family's first text,
    so one comparison per text joins most of a large family. Only texts that are
    still apart from that first text are then compared with the other blocks.
    """
    total = F.sum("n_shingles")
    blocks_of = families.join(texts, "node").groupBy("component").agg(
        F.ceil(total / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = settle(families.join(blocks_of, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    compare = _linked(shingle, similarity)

    def compared(placed: DataFrame) -> DataFrame:
        with_text = docs.withColumnRenamed("doc_id", "node").join(placed, "node")
        return settle(with_text.groupBy("component", "part").applyInArrow(compare, "a long, b long"))

    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    within = compared(members.select(
        "node", "component", F.lit(True).alias("probe"),
        F.explode(F.when(F.col("node") == F.col("component"), every).otherwise(F.array("block"))).alias("part")))
    split = members.where("blocks > 1")
    if split.isEmpty():
        return within
    joined = connected_components(within).select("node", F.col("component").alias("label"))
    apart = split.join(joined, "node", "left").withColumn(
        "probe", F.coalesce("label", "node") != F.col("component"))
    pair = lambda left, right: F.concat_ws("-", left, right)
    probes = apart.where("probe").select(
        "node", "component", "probe", F.explode(F.transform(every, lambda j: pair(F.col("block"), j))).alias("part"))
    used = apart.where("probe").select("component", F.col("block").alias("left")).distinct()
    others = apart.join(used, "component").where("not (probe and block = left)").select(
        "node", "component", F.lit(False).alias("probe"), pair(F.col("left"), F.col("block")).alias("part"))
    return within.unionByName(compared(probes.unionByName(others)))
