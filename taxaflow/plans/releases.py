"""Comparing releases of the same source, name by name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from taxaflow.functions.text import comparison_key
from taxaflow.operators.tree import checkpoint

# Name attributes whose change between releases a curator reviews.
TRACKED_COLUMNS = ("parent_tsn", "kingdom_id", "rank_id", "complete_name", "name_usage",
                   "unaccept_reason", "taxon_author_id", "uncertain_prnt_ind")


def release_changes(old_units: DataFrame, new_units: DataFrame,
                    columns: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Names added, removed or changed from ``old_units`` to ``new_units``:
    ``tsn``, ``change`` ('added', 'removed' or 'changed') and
    ``changed_columns``, the tracked columns whose stored values differ (NULL
    equal to NULL, text compared exactly), in the order of ``columns``; empty for
    added and removed names. Unchanged names give no row. One full outer join on
    the unique name id."""
    old = old_units.select("tsn", *[F.col(c).alias(f"_old_{c}") for c in columns],
                           F.lit(True).alias("_in_old"))
    new = new_units.select("tsn", *[F.col(c).alias(f"_new_{c}") for c in columns],
                           F.lit(True).alias("_in_new"))
    joined = old.join(new, "tsn", "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c))
                  for c in columns]),
        lambda name: name.isNotNull())
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(differing) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (joined.select("tsn", change.alias("change"), differing.alias("_diff"))
            .filter(F.col("change").isNotNull())
            .select("tsn", "change",
                    F.when(F.col("change") == "changed", F.col("_diff")).otherwise(empty)
                    .alias("changed_columns")))


# What a name's history keeps.
STATE_COLUMNS = ("complete_name", "name_usage", "unaccept_reason", "parent_tsn")


def name_history(releases: Sequence[tuple[date, DataFrame]], columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """The history of every name over dated ``releases`` of the units table, in any order.

    One row per ``tsn`` and longest run of successive releases that hold it with equal
    ``columns`` (compared exactly, NULL equal to NULL): ``valid_from``, the date of the run's
    first release, ``valid_to``, that of the first release after it or NULL, and the columns.
    A release without the name ends a run."""
    ordered = sorted(releases, key=lambda release: release[0])
    days = F.array(*[F.lit(day) for day, _ in ordered])
    rows = reduce(DataFrame.unionByName, [
        units.select("tsn", *columns, F.lit(at).alias("_at")) for at, (_, units) in enumerate(ordered)])
    state = F.struct(*columns)
    by_release = Window.partitionBy("tsn").orderBy("_at")
    continued = (F.lag("_at").over(by_release) == F.col("_at") - 1) & F.lag(state).over(by_release).eqNullSafe(state)
    runs = rows.withColumn("_new", (~F.coalesce(continued, F.lit(False))).cast("int")).withColumn(
        "_run", F.sum("_new").over(by_release))
    return runs.groupBy("tsn", "_run").agg(
        F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.first(state).alias("_state")).select(
        "tsn", F.get(days, F.col("_first")).alias("valid_from"), F.get(days, F.col("_last") + 1).alias("valid_to"), "_state.*")


def names_on(history: DataFrame, day: Column | date) -> DataFrame:
    """The rows of a :func:`name_history` that applied on a date, at most one per name."""
    day = F.lit(day)
    return history.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


#: The three pieces (at, start, size) that a text of `length` characters is cut into.
_PIECES = ("inline(transform(sequence(0, 2), i -> struct(i as at, int(i * (length div 3)) + 1 as start, "
           "int(if(i = 2, length - 2 * (length div 3), length div 3)) as size)))")


def _near_names(old: DataFrame, new: DataFrame, most: int = 2) -> DataFrame:
    """Pairs (earlier_tsn, tsn, edits) with up to two edits between their keys (tsn, group, key).

    A text cut into three pieces keeps one of them through two edits, moved by two places at
    most. Joining on that piece finds all pairs without comparing each name with each other."""
    cut = new.withColumn("length", F.char_length("key")).select("*", F.expr(_PIECES)).select(
        "tsn", "group", F.col("key").alias("new_key"), "length", "at", F.expr("substring(key, start, size)").alias("piece"))
    lengths = F.expr(f"sequence(greatest(char_length(key) - {most}, 0), char_length(key) + {most})")
    places = F.expr(f"sequence(greatest(start - {most}, 1), start + {most})")
    tried = old.select("*", F.explode(lengths).alias("length")).select("*", F.expr(_PIECES)).select(
        "*", F.explode(places).alias("place")).select(
        F.col("tsn").alias("earlier_tsn"), "group", "key", "length", "at",
        F.expr("substring(key, place, size)").alias("piece")).distinct()
    pairs = tried.join(cut, ["group", "length", "at", "piece"]).select("earlier_tsn", "tsn", "key", "new_key").distinct()
    return pairs.withColumn("edits", F.levenshtein("key", "new_key", most)).filter("edits >= 0").select(
        "earlier_tsn", "tsn", "edits")


def replaced_ids(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Names deleted since the ``earlier`` units table, with the id under which they were entered
    anew: ``earlier_tsn``, ``tsn`` and ``edits`` (0 to 2), the characters that differ.

    Names match within one kingdom and rank, ignoring case and trailing spaces. Each is matched
    once: the fewest edits go first, then the smaller ids. A match that comes first for both
    of its names holds whatever else does, so all such matches are settled at once."""
    keyed = lambda units, others: units.join(others.select("tsn"), "tsn", "left_anti").filter("rank_id is not null").select(
        "tsn", F.struct("kingdom_id", "rank_id").alias("group"), comparison_key("complete_name").alias("key"))
    left = checkpoint(_near_names(keyed(earlier, current), keyed(current, earlier)))
    found = left.limit(0)
    order = F.struct("edits", "earlier_tsn", "tsn")
    while not left.isEmpty():
        first = lambda name: F.min(order).over(Window.partitionBy(name))
        held = checkpoint(left.withColumns({"_a": first("earlier_tsn"), "_b": first("tsn")}).filter(
            (F.col("_a") == order) & (F.col("_b") == order)).drop("_a", "_b"))
        found = found.unionByName(held)
        left = checkpoint(left.join(held.select("earlier_tsn"), "earlier_tsn", "left_anti").join(
            held.select("tsn"), "tsn", "left_anti").select("earlier_tsn", "tsn", "edits"))
    return found
