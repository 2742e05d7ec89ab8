"""Mix sources to target weights by pivotal dependent rounding.

Each source has a target number of words, so each of its documents should appear a
fractional number of times. Pivotal rounding pairs two documents with fractional
probabilities and moves words from one to the other, at random in either direction,
until one probability is 0 or 1. The source's expected words stay exactly the same;
what is left at the end is one document. Documents are paired within the leaves of a
tree, and the one left over in each leaf moves up to the next level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from taxaflow.llm.components import settle

#: Nodes of a source at each level of the reduction tree.
TREE = (1024, 32, 1)
#: Documents above the first share of their source's target are rounded first. Each
#: further group makes up for what the larger ones took too much or too little. The last
#: group has no lower bound, so it also holds the blank texts of a source without words.
LARGE = (1 / 8, 1 / 64, None)


def n_words() -> Column:
    """Number of words in `text`; null has none."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    `sizes` has (source, size). Sources in code point order, null last, weigh
    `weights` in turn and share the total of all sizes. A target stops at
    `max_repeats` times its source's size; the excess goes to the others by weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = total.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # A source is capped if its cap per weight is below the common level. The level is
    # the largest of what is left per weight after capping the first 0, 1, 2, ...
    cap = F.col("source_size") * max_repeats
    by_cap = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    left = F.sum("source_size").over(Window.partitionBy()) - F.sum(cap).over(by_cap) + cap
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _paired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle the fractional shares of each node of sorted rows, but for one each."""
    held = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        share, size, draw = (frame[name].to_numpy(copy=True) for name in ("share", "size", "draw"))
        node = pd.factorize(frame["group"])[0]
        fractional = np.flatnonzero((share > 0) & (share < 1))
        last = None
        for i in fractional:
            if last is None or node[last] != node[i]:
                last = i
                continue
            up = min((1 - share[last]) * size[last], share[i] * size[i])
            down = min(share[last] * size[last], (1 - share[i]) * size[i])
            words = up if draw[i] * (up + down) < down else -down
            for k, moved in ((last, words), (i, -words)):
                share[k] += moved / size[k]
                if min(share[k], 1 - share[k]) < 1e-9:
                    share[k] = round(share[k])
            last = next((k for k in (last, i) if 0 < share[k] < 1), None)
        frame["share"] = share
        held = None if last is None else frame.iloc[[last]]
        yield frame if last is None else frame.drop(index=last)
    if held is not None:
        yield held


def _rounded(units: DataFrame) -> DataFrame:
    """Round `share` to 0 or 1, keeping each source's sum of size * share."""
    names = units.columns
    for level, nodes in enumerate(TREE):
        spread = F.pmod(F.xxhash64("doc_id", "size"), F.lit(TREE[0]))
        place = F.when((F.col("share") > 0) & (F.col("share") < 1), spread % nodes).otherwise(spread + nodes)
        drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(level)), 11) / F.lit(float(1 << 53))
        placed = units.withColumn("draw", drawn).withColumn(
            "group", F.concat_ws(" ", place, F.hex(F.coalesce("source", F.lit(""))), F.col("source").isNull()))
        units = placed.repartition("group").sortWithinPartitions("group", "size", "doc_id").mapInPandas(
            _paired, placed.schema).select(*names)
    # One document a source is still open: its draw decides.
    return units.withColumn("share", F.expr(
        "if(shiftrightunsigned(xxhash64(doc_id, size, 'last'), 11) / double(1L << 53) < share, 1D, 0D)"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Decide how often each document of `docs` (doc_id, source, text) is taken.

    Returns doc_id, source, size (words of the text), rows (how many input rows have
    these values), source_size, target (see `source_targets`) and copies, from 0 to
    `max_repeats`. The words taken of a source come close to its target, within 1/64 of
    it where its smaller documents can make up for the larger ones. The same input gives the same
    copies, whatever its order or partitions.

    A null text has no words and is taken 0 times, as is an empty one. Null sources
    are a source of their own. Repeated rows get the same number of copies. An empty
    table gives an empty result.
    """
    sized = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", n_words().alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")))
    words = F.col("size") * F.col("rows")
    targets = settle(source_targets(sized.select("source", words.alias("size")), weights, max_repeats))
    known = F.col("a.source").eqNullSafe(F.col("b.source"))
    aimed = sized.alias("a").join(targets.alias("b"), known).select("a.*", "source_size", "target")
    def copied(units: DataFrame, aim, available) -> DataFrame:
        wanted = F.when(available > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), aim / available))
                        ).otherwise(0.0)
        units = units.withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(0.0))
        whole = units.select("doc_id", "source", "rows", "source_size", "target", words.alias("size"),
                             F.floor("wanted").alias("whole"), (F.col("wanted") - F.floor("wanted")).alias("share"))
        return _rounded(whole).select(
            "doc_id", "source", F.expr("size div rows").alias("size"), "rows", "source_size", "target",
            (F.col("whole") + F.col("share")).cast("int").alias("copies"))

    done = None
    above = None
    for bound in LARGE:
        units = aimed if bound is None else aimed.where(words > F.col("target") * bound)
        units = units if above is None else units.where(words <= F.col("target") * above)
        if done is None:
            units = units.withColumns({"taken": F.lit(0), "seen": F.lit(0)})
        else:
            so_far = done.groupBy("source").agg(F.sum(words * F.col("copies")).alias("taken"), F.sum(words).alias("seen"))
            units = units.alias("a").join(so_far.alias("b"), known, "left").select(
                "a.*", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("seen", F.lit(0)).alias("seen"))
        copies = settle(copied(units, F.col("target") - F.col("taken"), F.col("source_size") - F.col("seen")))
        done = copies if done is None else done.unionByName(copies)
        above = bound
    return done


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The rows of `docs`, each repeated as often as `mix` takes it."""
    copies = mix(docs, weights, max_repeats).where("copies > 0").alias("m")
    rows = docs.withColumn("_words", n_words()).alias("d")
    same = (F.col("d.doc_id").cast("long").eqNullSafe(F.col("m.doc_id"))
            & F.col("d.source").eqNullSafe(F.col("m.source")) & (F.col("d._words") == F.col("m.size")))
    return rows.join(copies, same).select(
        "d.*", F.explode(F.sequence(F.lit(1), F.col("m.copies"))).alias("_copy")).drop("_words", "_copy")
