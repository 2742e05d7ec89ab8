"""Data-quality checks over a snapshot: rows that the checklist conversion drops,
cannot link, or carries unchecked. Each check returns the offending rows, so an
empty result means the snapshot passes it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from taxaflow import rules
from taxaflow.functions.names import route_name_shape
from taxaflow.functions.text import comparison_key, loosely_equals
from taxaflow.operators.filters import (
    filter_accepted_usage, filter_synonym_reasons, is_accepted, is_artifact,
)
from taxaflow.operators.lookups import distinct_keys
from taxaflow.plans.checklist import (
    build_distribution, build_synonym, build_vernacular_name, usable_names,
)

Tables = Mapping[str, DataFrame]


def taxa_missing_name(tables: Tables) -> DataFrame:
    """Tree nodes with no Name row: ``ID`` and ``has_unit``, true when the node's
    unit exists but was dropped (no shape, or a database artifact)."""
    units = tables["taxonomic_units"].select(
        "tsn",
        (route_name_shape("rank_id", "unit_name2").isNotNull()
         & ~F.coalesce(is_artifact("unaccept_reason"), F.lit(False))).alias("_named"))
    nodes = tables["hierarchy"].select("tsn")
    joined = nodes.join(units, "tsn", "left")
    return joined.filter(~F.coalesce(F.col("_named"), F.lit(False))).select(
        F.col("tsn").alias("ID"), F.col("_named").isNotNull().alias("has_unit"))


def synonyms_missing_taxon(tables: Tables) -> DataFrame:
    """Synonym rows whose accepted id is no tree node."""
    synonyms = build_synonym(tables)
    nodes = tables["hierarchy"].select(F.col("tsn").alias("taxonID"))
    return synonyms.join(nodes, "taxonID", "left_anti").select("ID", "taxonID", "nameID")


def dangling_reference_links(tables: Tables) -> DataFrame:
    """Publication and expert links whose document does not exist, counted per
    kind and document id: ``links`` (repeats counted) and distinct ``taxa``."""
    kind = comparison_key("doc_id_prefix")
    links = tables["reference_links"].select("tsn", "documentation_id", kind.alias("_kind"))
    pubs = tables["publications"].select(F.col("publication_id").alias("documentation_id"))
    exps = tables["experts"].select(F.col("expert_id").alias("documentation_id"))
    dangling = (links.filter(F.col("_kind") == "pub").join(pubs, "documentation_id", "left_anti")
                .unionByName(links.filter(F.col("_kind") == "exp")
                             .join(exps, "documentation_id", "left_anti")))
    return dangling.groupBy(F.upper("_kind").alias("kind"), "documentation_id").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("tsn").alias("taxa"))


def orphan_tree_nodes(tables: Tables) -> DataFrame:
    """Tree nodes whose parent id is set (not NULL, not 0) but is no tree node."""
    nodes = tables["hierarchy"].select("tsn", "parent_tsn")
    ids = tables["hierarchy"].select(F.col("tsn").alias("_id"))
    claimed = nodes.filter(F.col("parent_tsn").isNotNull() & (F.col("parent_tsn") != 0))
    return claimed.join(ids, claimed.parent_tsn == ids._id, "left_anti")


def tree_nodes_without_unit(tables: Tables) -> DataFrame:
    """Tree nodes that have no name record."""
    return (tables["hierarchy"].select("tsn", "parent_tsn")
            .join(tables["taxonomic_units"].select("tsn"), "tsn", "left_anti"))


def hierarchy_parent_mismatch(tables: Tables) -> DataFrame:
    """Tree nodes whose tree parent differs from the parent stored on the name
    (a NULL on one side only counts as a difference)."""
    nodes = tables["hierarchy"].select("tsn", F.col("parent_tsn").alias("tree_parent_tsn"))
    units = tables["taxonomic_units"].select("tsn", F.col("parent_tsn").alias("unit_parent_tsn"))
    joined = nodes.join(units, "tsn", "inner")
    return joined.filter(~F.col("tree_parent_tsn").eqNullSafe(F.col("unit_parent_tsn")))


def tree_placement_errors(tables: Tables) -> DataFrame:
    """Tree nodes that cannot belong under their parent, with the reasons as flags:
    ``rank_not_below``, the node's rank is not lower than its parent's;
    ``kingdom_differs``; and ``genus_differs``, a name below genus rank stands under
    a genus, or a name within one, of another genus name. Nodes whose own or parent
    unit is missing are not judged; an unknown rank raises no flag."""
    units = tables["taxonomic_units"].select(
        "rank_id", "kingdom_id", comparison_key("unit_name1").alias("genus"), F.col("tsn").alias("id"))
    nodes = tables["hierarchy"].select("tsn", "parent_tsn")
    child, parent = units.alias("child"), units.alias("parent")
    joined = (nodes.join(child, F.col("tsn") == F.col("child.id"))
              .join(parent, F.col("parent_tsn") == F.col("parent.id")))
    within_genus = ((F.col("child.rank_id") > rules.GENUS_RANK_ID)
                    & (F.col("parent.rank_id") >= rules.GENUS_RANK_ID))
    flags = {
        "rank_not_below": F.col("child.rank_id") <= F.col("parent.rank_id"),
        "kingdom_differs": ~F.col("child.kingdom_id").eqNullSafe(F.col("parent.kingdom_id")),
        "genus_differs": within_genus & ~F.col("child.genus").eqNullSafe(F.col("parent.genus")),
    }
    judged = joined.select("tsn", "parent_tsn", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    return judged.filter("rank_not_below or kingdom_differs or genus_differs")


def extinct_not_taxa(tables: Tables) -> DataFrame:
    """Extinct-list ids that are no tree node, so the extinct flag cannot reach
    them; ``is_unit`` tells whether the id is a name at all."""
    listed = distinct_keys(tables["extinct"], "tsn")
    outside = listed.join(tables["hierarchy"].select("tsn"), "tsn", "left_anti")
    units = tables["taxonomic_units"].select("tsn", F.lit(True).alias("_unit"))
    return outside.join(units, "tsn", "left").select(
        "tsn", F.coalesce(F.col("_unit"), F.lit(False)).alias("is_unit"))


def synonym_chains(tables: Tables) -> DataFrame:
    """Synonym links whose accepted name is itself not accepted (NULL usage
    included); links to unknown names are not listed."""
    links = tables["synonym_links"].select("tsn", "tsn_accepted")
    units = tables["taxonomic_units"].select(F.col("tsn").alias("_acc"),
                                             F.col("name_usage").alias("accepted_usage"))
    joined = links.join(units, links.tsn_accepted == units._acc, "inner")
    return joined.filter(~F.coalesce(is_accepted("accepted_usage"), F.lit(False))).select(
        "tsn", "tsn_accepted", "accepted_usage")


def pro_parte_synonyms(tables: Tables) -> DataFrame:
    """Synonyms linked to two or more distinct accepted names, with those names
    in ascending order."""
    links = tables["synonym_links"].select("tsn", "tsn_accepted").distinct()
    grouped = links.groupBy("tsn").agg(
        F.count(F.lit(1)).alias("n_accepted"),
        F.array_sort(F.collect_list("tsn_accepted")).alias("accepted"))
    return grouped.filter(F.col("n_accepted") >= 2)


def accepted_without_tree_node(tables: Tables) -> DataFrame:
    """Accepted names that are missing from the tree."""
    accepted = filter_accepted_usage(tables["taxonomic_units"].select(
        "tsn", "kingdom_id", "rank_id", "complete_name", "name_usage"))
    return (accepted.join(tables["hierarchy"].select("tsn"), "tsn", "left_anti")
            .select("tsn", "kingdom_id", "rank_id", "complete_name"))


REFERENCE_LINK_COLUMNS = ("tsn", "doc_id_prefix", "documentation_id", "original_desc_ind",
                          "initial_desc_ind", "change_track_id", "vernacular_name", "update_date")


def reference_link_repeats(tables: Tables) -> DataFrame:
    """Reference links stored more than once with all columns equal (NULLs
    equal, text exact), with the number of ``copies``."""
    counted = tables["reference_links"].groupBy(*REFERENCE_LINK_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2)


def multi_expert_taxa(tables: Tables) -> DataFrame:
    """Names reviewed through more than one expert link: links joined to experts
    by id and prefix (loosely); ``links`` counts the joined rows."""
    links = tables["reference_links"].select(
        "tsn", "documentation_id", comparison_key("doc_id_prefix").alias("_prefix"))
    experts = (tables["experts"].select(
        F.col("expert_id").alias("documentation_id"),
        comparison_key("expert_id_prefix").alias("_prefix")))
    joined = links.join(experts, ["documentation_id", "_prefix"], "inner")
    counted = joined.groupBy("tsn").agg(F.count(F.lit(1)).alias("links"))
    return counted.filter(F.col("links") > 1)


def vernacular_case_variants(tables: Tables) -> DataFrame:
    """Common names stored in several spellings that differ only in case or
    trailing spaces: groups with more than one distinct exact (name, language)."""
    exact = tables["vernaculars"].select("tsn", "vernacular_name", "language").distinct()
    keyed = exact.groupBy("tsn", comparison_key("vernacular_name").alias("name_key"),
                          comparison_key("language").alias("language_key"))
    counted = keyed.agg(F.count(F.lit(1)).alias("spellings"))
    return counted.filter(F.col("spellings") > 1)


def unlinked_synonyms(tables: Tables) -> DataFrame:
    """Names that the Synonym table should carry but cannot: not accepted, with
    a stated reason that is no database artifact, yet without any synonym link.
    They appear in Name with no accepted name to point to."""
    units = tables["taxonomic_units"].select("tsn", "kingdom_id", "name_usage", "unaccept_reason")
    candidates = filter_synonym_reasons(units).filter(
        ~F.coalesce(is_accepted("name_usage"), F.lit(False)))
    return candidates.join(tables["synonym_links"].select("tsn"), "tsn", "left_anti")


def checklist_reference_integrity(tables: Tables) -> DataFrame:
    """References inside the checklist tables that point at no row of the
    table they name, one row per (table, field, row ID, missing id): a Taxon's
    parent (0 and NULL mean none), name and cited publications, a Name's original
    publication, a Synonym's taxon and name, and the taxon of Distribution and
    VernacularName rows.

    All references go through one join on the table they name and the id, which keeps only
    the known ids in memory. With a join per field, a task could hold the rows of all fields at
    once; an anti join would be split up into those. Cited publications are checked before they are
    made distinct, as few of them are missing."""
    name_rows = usable_names(tables).select("tsn")
    reference_ids = tables["publications"].select(F.col("publication_id").alias("_ref"))
    ids = {"Taxon": tables["hierarchy"].select(F.col("tsn").alias("_ref")),
           "Name": name_rows.select(F.col("tsn").alias("_ref")), "Reference": reference_ids}
    known = reduce(DataFrame.unionByName, [rows.select(F.lit(target).alias("_target"), "_ref", F.lit(True).alias("_known"))
                                           for target, rows in ids.items()])

    nodes = tables["hierarchy"].select(F.col("tsn").alias("_row"), "parent_tsn")
    parents = nodes.filter(F.col("parent_tsn").isNotNull() & (F.col("parent_tsn") != 0)).select(
        "_row", F.col("parent_tsn").alias("_ref"))
    names = nodes.select("_row", F.col("_row").alias("_ref"))
    # A Taxon's referenceID lists the ids of its PUB links, so read them from the
    # links directly rather than splitting the joined text.
    cited = (tables["reference_links"].filter(loosely_equals("doc_id_prefix", "PUB"))
             .select(F.col("tsn").alias("_row"), F.col("documentation_id").alias("_ref")))
    uncited = cited.join(reference_ids.hint("shuffle_hash"), "_ref", "left_anti").distinct().join(
        tables["hierarchy"].select(F.col("tsn").alias("_row")), "_row", "left_semi")
    # A Name's publishedInID: the smallest PUB id flagged Y among its links.
    flagged = tables["reference_links"].filter(loosely_equals("doc_id_prefix", "PUB")
                                               & loosely_equals("original_desc_ind", "Y"))
    published = (flagged.groupBy("tsn").agg(F.min("documentation_id").alias("_ref"))
                 .join(name_rows, "tsn", "left_semi")
                 .select(F.col("tsn").alias("_row"), "_ref"))
    synonyms = build_synonym(tables)
    syn_taxa = synonyms.select(F.col("ID").alias("_row"), F.col("taxonID").alias("_ref"))
    syn_names = synonyms.select(F.col("ID").alias("_row"), F.col("nameID").alias("_ref"))
    areas = build_distribution(tables).select(F.col("taxonID").alias("_row"),
                                              F.col("taxonID").alias("_ref")).distinct()
    common = build_vernacular_name(tables).select(F.col("taxonID").alias("_row"),
                                                  F.col("taxonID").alias("_ref")).distinct()
    checks = [
        (parents, "Taxon", "parentID", "Taxon"),
        (names, "Taxon", "nameID", "Name"),
        (published, "Name", "publishedInID", "Reference"),
        (syn_taxa, "Synonym", "taxonID", "Taxon"),
        (syn_names, "Synonym", "nameID", "Name"),
        (areas, "Distribution", "taxonID", "Taxon"),
        (common, "VernacularName", "taxonID", "Taxon"),
    ]
    shaped = lambda rows, table, field, *more: rows.select(
        F.lit(table).alias("table"), F.lit(field).alias("field"), F.col("_row").cast("string").alias("ID"),
        F.col("_ref").alias("missing_id"), *more)
    references = reduce(DataFrame.unionByName, [
        shaped(rows, table, field, "_ref", F.lit(target).alias("_target")) for rows, table, field, target in checks])
    missing = references.join(known.hint("shuffle_hash"), ["_target", "_ref"], "left").filter("_known is null")
    return missing.select("table", "field", "ID", "missing_id").unionByName(shaped(uncited, "Taxon", "referenceID"))


def name_authorship_mismatch(tables: Tables) -> DataFrame:
    """Names whose author id is set but matches no author row, so their Name
    authorship is empty: ``tsn``, ``kingdom_id`` and ``taxon_author_id``."""
    units = tables["taxonomic_units"].select("tsn", "kingdom_id", "taxon_author_id").filter(
        F.col("taxon_author_id").isNotNull())
    authors = tables["taxon_authors_lkp"].select("taxon_author_id")
    return units.join(authors, "taxon_author_id", "left_anti").select(
        "tsn", "kingdom_id", "taxon_author_id")


def duplicate_experts(tables: Tables) -> DataFrame:
    """Experts stored under two or more ids whose names agree once spaces are
    trimmed from both ends and case is ignored, so that their reviews can be
    merged: ``name_key``, ``experts`` (the number of ids) and ``expert_ids`` in
    ascending order."""
    experts = tables["experts"].select("expert_id", F.lower(F.trim("expert")).alias("name_key"))
    grouped = experts.groupBy("name_key").agg(
        F.countDistinct("expert_id").alias("experts"),
        F.array_sort(F.collect_set("expert_id")).alias("expert_ids"))
    return grouped.filter(F.col("experts") >= 2)


def duplicate_author_strings(tables: Tables) -> DataFrame:
    """Authorship texts stored under two or more author ids, so that the ids can be
    merged. Trailing spaces and spaces before a comma are ignored. Returns
    ``authorship`` and ``taxon_author_ids`` in ascending order."""
    authorship = F.rtrim(F.regexp_replace("taxon_author", " +,", ","))
    grouped = tables["taxon_authors_lkp"].groupBy(authorship.alias("authorship")).agg(
        F.array_sort(F.collect_list("taxon_author_id")).alias("taxon_author_ids"))
    return grouped.filter(F.size("taxon_author_ids") >= 2)
