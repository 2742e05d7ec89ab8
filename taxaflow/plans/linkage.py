"""Find records that were entered twice though their details differ.

How much a detail counts is learnt from the records. Two records taken at random are hardly
ever the same, so they show how often each detail agrees by chance. How often it agrees in
records that are the same is found by expectation maximisation: given a first guess, every
candidate pair is rated, and the ratings give a better guess, until it holds still.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.operators.tree import checkpoint

PUBLICATION_DETAILS = ("title", "reference_author", "publication_name", "listed_pub_date", "actual_pub_date",
                       "publisher", "pub_place", "pages", "pub_comment")
#: How far a detail agrees in two records: not at all, one begins with the other, fully.
LEVELS = 3
#: Stands for a detail that either record lacks; it speaks neither for nor against.
MISSING = 3


def _agreement(details: Sequence[str]) -> Column:
    """The level of every detail of records ``a`` and ``b``, as one text with a digit each."""
    def level(name: str) -> Column:
        one, other = F.col(f"a.{name}"), F.col(f"b.{name}")
        return (F.when(one.isNull() | other.isNull(), str(MISSING)).when(one == other, "2")
                .when(F.startswith(one, other) | F.startswith(other, one), "1").otherwise("0"))
    return F.concat(*[level(name) for name in details]).alias("agreement")


def _levels(counted: Sequence, details: int) -> tuple[np.ndarray, np.ndarray]:
    """Agreements as rows of levels, with how many pairs have each."""
    return (np.array([list(map(int, row.agreement)) for row in counted], int).reshape(-1, details),
            np.array([row["count"] for row in counted], float))


def _shares(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each detail, the share of each level among the pairs that have it; a level never
    met counts as half a pair."""
    counts = np.array([np.bincount(column, weights, MISSING + 1)[:LEVELS] for column in levels.T]) + 0.5
    return counts / counts.sum(axis=1, keepdims=True)


def _likelihood(levels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    known = np.column_stack([shares, np.ones(len(shares))])
    return known[np.arange(len(shares)), levels].prod(axis=1)


def match_probabilities(levels: np.ndarray, counts: np.ndarray, chance: np.ndarray, pairs: float) -> np.ndarray:
    """The probability that pairs of each agreement are the same record, out of ``pairs`` in all.
    ``chance`` has the shares of levels in pairs that are not."""
    same = np.tile([0.1, 0.1, 0.8], (len(chance), 1))
    share, found = counts.sum() / max(pairs, 1) / 2, np.zeros(len(counts))
    for _ in range(200):
        yes, no = share * _likelihood(levels, same), (1 - share) * _likelihood(levels, chance)
        last, found = found, yes / (yes + no)
        if np.abs(found - last).max(initial=0) < 1e-9:
            break
        same, share = _shares(levels, counts * found), max((counts * found).sum(), 0.5) / max(pairs, 1)
    return found


def duplicate_records(records: DataFrame, key: str, details: Sequence[str], blocks: Sequence[Sequence[Column]],
                      least: float = 0.5) -> DataFrame:
    """Pairs of ``records`` that are more likely than ``least`` the same: ``<key>_1`` < ``<key>_2``, ``probability``.

    Details are compared without case and outer spaces; NULL and empty ones are missing. Pairs
    that agree in all columns of any of ``blocks`` are candidates; a NULL there agrees with
    nothing. Blocks should be narrow, as all their pairs are compared."""
    clean = lambda name: F.nullif(F.lower(F.trim(F.col(name).cast("string"))), F.lit(""))
    rows = checkpoint(records.select(key, *[clean(name).alias(name) for name in details]))
    total = rows.count()

    def pairs(keyed: DataFrame) -> DataFrame:
        ids = keyed.filter("_block is not null").select(F.col(key), "_block")
        return ids.alias("a").join(ids.alias("b"), "_block").filter(F.col(f"a.{key}") < F.col(f"b.{key}")).select(
            F.col(f"a.{key}").alias("_1"), F.col(f"b.{key}").alias("_2"))

    def compared(ids: DataFrame) -> DataFrame:
        return ids.join(rows.alias("a"), F.col("_1") == F.col(f"a.{key}")).join(
            rows.alias("b"), F.col("_2") == F.col(f"b.{key}")).select("_1", "_2", _agreement(details))

    block = lambda columns: F.when(reduce(Column.__and__, [column.isNotNull() for column in columns]), F.struct(*columns))
    found = checkpoint(compared(reduce(DataFrame.unionByName, [
        pairs(rows.withColumn("_block", block(columns))) for columns in blocks]).distinct()))
    # Groups of about eight records that have nothing but a hash in common.
    random = compared(pairs(rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("pair"), key), F.lit(total // 8 + 1)))))
    count = lambda df: df.groupBy("agreement").count().orderBy("agreement").collect()
    chance = _shares(*_levels(count(random), len(details)))
    agreements = count(found)
    levels, counts = _levels(agreements, len(details))
    rated = match_probabilities(levels, counts, chance, total * (total - 1) / 2)
    likely = records.sparkSession.createDataFrame(
        [(row.agreement, float(p)) for row, p in zip(agreements, rated) if p > least], "agreement STRING, probability DOUBLE")
    return found.join(likely, "agreement").select(
        F.col("_1").alias(f"{key}_1"), F.col("_2").alias(f"{key}_2"), "probability")


def duplicate_publications(publications: DataFrame) -> DataFrame:
    """Publications that were probably entered twice. Candidates share a journal and a date or
    pages, or the first words of the title and the first author's surname."""
    opening = F.substring_index("title", " ", 3)
    surname = F.substring_index(F.coalesce("reference_author", F.lit("")), ",", 1)
    journal = F.col("publication_name")
    return duplicate_records(publications, "publication_id", PUBLICATION_DETAILS, (
        (journal, F.col("actual_pub_date")), (journal, F.col("listed_pub_date")), (journal, F.col("pages")), (opening, surname)))
