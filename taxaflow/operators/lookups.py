"""Joins that attach attributes of a lookup table to name-keyed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from taxaflow.functions.text import loosely_equals, normalize_rank


def join_hierarchy_units(hierarchy: DataFrame, units: DataFrame) -> DataFrame:
    """Each tree node with its unit's attributes; a node without a unit stays
    with NULL attributes. Both sides are unique on ``tsn``."""
    nodes = hierarchy.select("tsn", F.col("parent_tsn").alias("tree_parent_tsn"))
    attrs = units.select("tsn", F.col("parent_tsn").alias("unit_parent_tsn"), "kingdom_id",
                         "rank_id", "complete_name", "name_usage", "update_date",
                         "uncertain_prnt_ind")
    return nodes.join(attrs, "tsn", "left")


def author_lookup(authors: DataFrame) -> DataFrame:
    return authors.select("taxon_author_id", F.col("taxon_author").alias("authorship"))


def join_authorship(units: DataFrame, authors: DataFrame) -> DataFrame:
    """Adds ``authorship``, the author string of the unit's author id, unchanged;
    NULL when the id is NULL or unknown."""
    return units.join(author_lookup(authors), "taxon_author_id", "left")


def rank_lookup(rank_types: DataFrame) -> DataFrame:
    return (rank_types.select("kingdom_id", "rank_id", normalize_rank("rank_name").alias("rank"))
        .dropDuplicates(["kingdom_id", "rank_id"]))


def join_rank_name(units: DataFrame, rank_types: DataFrame) -> DataFrame:
    """Adds ``rank``, the lower-cased rank name for the unit's kingdom **and** rank
    id; NULL when the pair is unknown."""
    return units.join(rank_lookup(rank_types), ["kingdom_id", "rank_id"], "left")


def expert_lookup(experts: DataFrame) -> DataFrame:
    return experts.select("expert_id", "expert")


def join_expert_links(links: DataFrame, experts: DataFrame) -> DataFrame:
    """Expert links resolved to the experts' names: links whose prefix is EXP,
    loosely, and whose document id is a known expert. Repeated links repeat."""
    exp = links.filter(loosely_equals("doc_id_prefix", "EXP")).select("tsn", "documentation_id")
    lookup = expert_lookup(experts)
    return (exp.join(lookup, exp.documentation_id == lookup.expert_id, "inner")
            .select("tsn", "documentation_id", "expert"))


def distinct_keys(keys: DataFrame, column: str = "tsn") -> DataFrame:
    """The distinct non-null ids of a key list."""
    return keys.select(column).filter(F.col(column).isNotNull()).distinct()


def flag_extinct(taxa: DataFrame, keys: DataFrame, column: str = "tsn") -> DataFrame:
    """Adds ``extinct``: true for ids on the key list, however often listed;
    false otherwise. Listed ids that are not taxa are ignored."""
    marks = distinct_keys(keys, column).withColumn("_listed", F.lit(True))
    return (taxa.join(marks, column, "left")
            .withColumn("extinct", F.coalesce(F.col("_listed"), F.lit(False)))
            .drop("_listed"))
