"""Operators that shape name records: name parts, subgenus rewrites and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from taxaflow import rules
from taxaflow.functions.names import name_part_columns, route_name_shape
from taxaflow.functions.text import (
    comparison_key, compose_scientific_name, loosely_equals, strip_parentheses,
)

NAME_PART_COLUMNS = ("uninomial", "genus", "infragenericEpithet", "specificEpithet",
                     "infraspecificEpithet")


def with_shape(units: DataFrame, species_rank_id: int = rules.SPECIES_RANK_ID) -> DataFrame:
    """Adds ``shape`` and keeps only names that fit one of the three shapes."""
    return (units.withColumn("shape", route_name_shape("rank_id", "unit_name2", species_rank_id))
            .filter(F.col("shape").isNotNull()))


def split_name_parts(units: DataFrame, species_rank_id: int = rules.SPECIES_RANK_ID) -> DataFrame:
    """Shaped names with their five name parts (uninomial, genus, infrageneric,
    specific and infraspecific epithet) assigned by shape."""
    return with_shape(units, species_rank_id).withColumns(name_part_columns("shape"))


def subgenus_rewrite_columns(rank: str = "rank") -> dict[str, F.Column]:
    """For names whose rank is subgenus: the bare subgenus as uninomial and
    scientific name, from the second name part."""
    is_subgenus = F.coalesce(loosely_equals(rank, rules.SUBGENUS_RANK_NAME), F.lit(False))
    bare = strip_parentheses("unit_name2")
    return {
        "uninomial": F.when(is_subgenus, bare).otherwise(F.col("uninomial")),
        "scientificName": F.when(is_subgenus, bare).otherwise(F.col("scientificName")),
    }


def rewrite_subgenus_names(names: DataFrame, rank: str = "rank") -> DataFrame:
    """Rows of subgenus rank only: ``tsn``, ``uninomial`` and ``scientificName``
    rewritten from 'Genus (Subgenus)' to 'Subgenus'."""
    covered = names.filter(F.coalesce(loosely_equals(rank, rules.SUBGENUS_RANK_NAME), F.lit(False)))
    bare = strip_parentheses("unit_name2")
    return covered.select("tsn", bare.alias("uninomial"), bare.alias("scientificName"))


def subgenus_parents(units: DataFrame, rank_id: int = rules.SUBGENUS_RANK_ID) -> DataFrame:
    """Candidate parents for subgenus inheritance: units of subgenus rank id with
    their second name part, keyed by ``_parent_tsn``."""
    return units.filter(F.col("rank_id") == rank_id).select(
        F.col("tsn").alias("_parent_tsn"), F.col("unit_name2").alias("_parent_name2"))


def attach_subgenus_parent(names: DataFrame, units: DataFrame,
                           rank_id: int = rules.SUBGENUS_RANK_ID) -> DataFrame:
    """Adds ``_parent_tsn`` / ``_parent_name2`` for names whose own parent (one
    hop, from the unit, not the tree) is a subgenus; NULL otherwise."""
    parents = subgenus_parents(units, rank_id)
    return names.join(parents, names.parent_tsn == parents._parent_tsn, "left")


def inherited_subgenus_columns() -> dict[str, F.Column]:
    """Over rows with an attached subgenus parent: its bare name as
    infrageneric epithet, and a scientific name rebuilt from genus, the parent's
    stored second part, and the epithets."""
    under = F.col("_parent_tsn").isNotNull()
    rebuilt = compose_scientific_name("genus", "_parent_name2", "specificEpithet",
                                      "infraspecificEpithet")
    return {
        "infragenericEpithet": F.when(under, strip_parentheses("_parent_name2"))
        .otherwise(F.col("infragenericEpithet")),
        "scientificName": F.when(under, rebuilt).otherwise(F.col("scientificName")),
    }


def inherit_parent_subgenus(names: DataFrame, units: DataFrame,
                            rank_id: int = rules.SUBGENUS_RANK_ID) -> DataFrame:
    """Shaped names directly under a subgenus: ``tsn``, ``infragenericEpithet`` and
    ``scientificName`` as inherited from that parent."""
    attached = attach_subgenus_parent(names, units, rank_id).filter(
        F.col("_parent_tsn").isNotNull())
    return (attached.withColumn("scientificName", F.lit(None).cast("string"))
            .withColumns(inherited_subgenus_columns())
            .select("tsn", "infragenericEpithet", "scientificName"))


def status_rules_frame(spark: SparkSession,
                       status_rules=rules.STATUS_RULES,
                       uri_prefix: str = rules.STATUS_URI_PREFIX) -> DataFrame:
    """The status rules as a small table keyed by kingdom and loose usage and
    reason (a NULL reason is a key of its own)."""
    rows = [(k, usage.rstrip(" ").lower(), None if reason is None else reason.rstrip(" ").lower(),
             uri_prefix + digits) for k, usage, reason, digits in status_rules]
    return spark.createDataFrame(
        rows, "_rule_kingdom INT, _rule_usage STRING, _rule_reason STRING, status STRING")


def map_name_status(names: DataFrame, status_rules=rules.STATUS_RULES,
                    uri_prefix: str = rules.STATUS_URI_PREFIX) -> DataFrame:
    """Adds ``status``, the status term of the rule matching the name's kingdom,
    loose usage and loose reason; NULL when none matches. One broadcast join: the
    rule table is a fixed, literal handful of rows."""
    table = F.broadcast(status_rules_frame(names.sparkSession, status_rules, uri_prefix))
    cond = ((names.kingdom_id == table._rule_kingdom)
            & (comparison_key(names.name_usage) == table._rule_usage)
            & comparison_key(names.unaccept_reason).eqNullSafe(table._rule_reason))
    return (names.join(table, cond, "left")
            .drop("_rule_kingdom", "_rule_usage", "_rule_reason"))
