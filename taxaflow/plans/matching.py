"""Match names by their spelling: outside species lists against the checklist, and
species of one genus against each other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from taxaflow import rules
from taxaflow.functions.text import comparison_key
from taxaflow.operators.filters import drop_artifact_names, filter_accepted_usage
from taxaflow.operators.names import split_name_parts
from taxaflow.plans.reports import resolve_accepted_names

Tables = Mapping[str, DataFrame]


def species_key(name: Column | str) -> Column:
    """The words that tell species names apart, lower-cased and joined by single
    spaces: hybrid signs, a subgenus in parentheses and abbreviated rank markers are
    left out."""
    kept = F.filter(F.split(F.lower(name), " "), lambda word: (
        ~word.isin("", "×") & ~word.startswith("(") & ~word.endswith(".")))
    return F.array_join(kept, " ")


def match_species_list(entries: DataFrame, tables: Tables) -> DataFrame:
    """Match a species list, ``entries`` (entry, text), to names of species rank and
    below, and give each entry its accepted name.

    Returns, per entry, ``names``, how many names have the same :func:`species_key`;
    ``accepted_tsns``, the accepted names they lead to, ascending; and
    ``accepted_tsn``, the only one of these, NULL if there are none or several.
    Names are gathered per key before the join, so a key that many entries and many
    names share yields one row per entry."""
    units = tables["taxonomic_units"].select("tsn", "rank_id", "complete_name", "unaccept_reason")
    named = drop_artifact_names(units.filter(F.col("rank_id") >= rules.SPECIES_RANK_ID)).select(
        "tsn", species_key("complete_name").alias("_key"))
    known = (named.filter("_key <> ''").join(resolve_accepted_names(tables), "tsn").groupBy("_key")
             .agg(F.countDistinct("tsn").alias("names"),
                  F.sort_array(F.collect_set("accepted_tsn")).alias("accepted_tsns")))
    found = entries.select("entry", species_key("text").alias("_key")).join(known, "_key", "left")
    accepted = F.coalesce("accepted_tsns", F.array().cast("array<bigint>"))
    return found.select(
        "entry", F.coalesce("names", F.lit(0)).alias("names"), accepted.alias("accepted_tsns"),
        F.when(F.size(accepted) == 1, F.get(accepted, F.lit(0))).alias("accepted_tsn"))


def accepted_species(tables: Tables) -> DataFrame:
    """Accepted names of species rank that have an epithet: ``tsn``, ``kingdom_id``,
    ``genus`` and ``specificEpithet``."""
    units = tables["taxonomic_units"].filter(F.col("rank_id") == rules.SPECIES_RANK_ID)
    return split_name_parts(filter_accepted_usage(units)).select(
        "tsn", "kingdom_id", "genus", "specificEpithet").filter(F.col("specificEpithet").isNotNull())


def similar_species_names(species: DataFrame) -> DataFrame:
    """Pairs of ``species`` (as :func:`accepted_species` gives them) of one kingdom and
    genus whose epithets differ by one character inserted, removed or replaced,
    ignoring case and trailing spaces: ``tsn_1`` < ``tsn_2`` and their epithets.

    Every distinct epithet is cut at each character into what stands before and after
    it. Epithets with an equal cut differ in that character alone, and a cut that
    joins to another epithet lacks one character, so equality joins find all pairs
    without comparing each epithet of a genus with each other."""
    keyed = species.select("tsn", "kingdom_id", "specificEpithet", comparison_key("genus").alias("genus"),
                           comparison_key("specificEpithet").alias("epithet"))
    group = ["kingdom_id", "genus"]
    distinct = keyed.select(*group, "epithet").distinct()
    place = F.explode(F.sequence(F.lit(1), F.char_length("epithet"))).alias("at")
    cut = distinct.filter("epithet <> ''").select(*group, "epithet", place).select(
        *group, "epithet", "at", F.expr("left(epithet, at - 1)").alias("before"),
        F.expr("substring(epithet, at + 1)").alias("after"))
    replaced = (cut.join(cut.withColumnRenamed("epithet", "other"), [*group, "at", "before", "after"])
                .filter("epithet < other"))
    removed = cut.withColumn("other", F.concat("before", "after")).join(
        distinct.withColumnRenamed("epithet", "other"), [*group, "other"])
    near = replaced.select(*group, "epithet", "other").unionByName(
        removed.select(*group, "epithet", "other")).distinct()
    first = keyed.select(*group, "epithet", F.struct("tsn", "specificEpithet").alias("a"))
    second = keyed.select(*group, F.col("epithet").alias("other"), F.struct("tsn", "specificEpithet").alias("b"))
    pairs = near.join(first, [*group, "epithet"]).join(second, [*group, "other"])
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(low["tsn"].alias("tsn_1"), high["tsn"].alias("tsn_2"),
                        low["specificEpithet"].alias("epithet_1"), high["specificEpithet"].alias("epithet_2"))
