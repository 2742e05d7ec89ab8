"""Runnable jobs, one per report or table, each a function of ``(spark, root)``
where ``root`` is the folder holding one snapshot's source tables as
``<table>.parquet``. Every job returns a lazy DataFrame over the whole snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxaflow import functions as tf
from taxaflow.operators import checks, filters, lookups
from taxaflow.operators import links as links_ops
from taxaflow.operators import names as names_ops
from taxaflow.operators import vernaculars as vernacular_ops
from taxaflow.plans import checklist, convert, groups, quality, releases, reports
from taxaflow.plans import tree as tree_reports
from taxaflow.session import scratch_path
from taxaflow.sinks.tsv import export_tsv, read_lines
from taxaflow.sources.snapshot import load_earlier, load_snapshot


# ---------------------------------------------------------------- checklist tables

def build_taxon(spark: SparkSession, root: str) -> DataFrame:
    """The checklist Taxon table."""
    return checklist.build_taxon(load_snapshot(spark, root))


def build_name(spark: SparkSession, root: str) -> DataFrame:
    """The checklist Name table."""
    return checklist.build_name(load_snapshot(spark, root))


def build_synonym(spark: SparkSession, root: str) -> DataFrame:
    """The checklist Synonym table."""
    return checklist.build_synonym(load_snapshot(spark, root))


def build_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The checklist Distribution table."""
    return checklist.build_distribution(load_snapshot(spark, root))


def build_vernacular_name(spark: SparkSession, root: str) -> DataFrame:
    """The checklist VernacularName table."""
    return checklist.build_vernacular_name(load_snapshot(spark, root))


def build_reference(spark: SparkSession, root: str) -> DataFrame:
    """The checklist Reference table."""
    return checklist.build_reference(load_snapshot(spark, root))


# ---------------------------------------------------------------- name-level steps

def _units(spark: SparkSession, root: str) -> DataFrame:
    return load_snapshot(spark, root)["taxonomic_units"]


def flag_provisional(spark: SparkSession, root: str) -> DataFrame:
    """Per name: whether its placement under the parent is flagged uncertain."""
    return _units(spark, root).select("tsn", tf.flag_provisional("uncertain_prnt_ind")
                                      .alias("provisional"))


def route_name_shape(spark: SparkSession, root: str) -> DataFrame:
    """Per name: its shape (uninomial, plain, parenthesised) or NULL."""
    return _units(spark, root).select("tsn", tf.route_name_shape("rank_id", "unit_name2")
                                      .alias("shape"))


def split_name_parts(spark: SparkSession, root: str) -> DataFrame:
    """Per shaped name: its shape and five name parts."""
    return names_ops.split_name_parts(_units(spark, root)).select(
        "tsn", "shape", *names_ops.NAME_PART_COLUMNS)


def strip_parentheses(spark: SparkSession, root: str) -> DataFrame:
    """Per name: its second name part without enclosing parentheses."""
    return _units(spark, root).select("tsn", tf.strip_parentheses("unit_name2").alias("stripped"))


def nomenclatural_code(spark: SparkSession, root: str) -> DataFrame:
    """Per name: the nomenclatural code of its kingdom."""
    return _units(spark, root).select("tsn", tf.nomenclatural_code("kingdom_id").alias("code"))


def record_link(spark: SparkSession, root: str) -> DataFrame:
    """Per name: the address of its record page at the source."""
    return _units(spark, root).select("tsn", tf.record_link("tsn").alias("link"))


def publication_year(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: the year of its actual publication date."""
    pubs = load_snapshot(spark, root)["publications"]
    return pubs.select("publication_id", tf.publication_year("actual_pub_date").alias("year"))


def drop_artifact_names(spark: SparkSession, root: str) -> DataFrame:
    """Ids of names that are no database artifact (a NULL reason included)."""
    return filters.drop_artifact_names(_units(spark, root)).select("tsn")


def filter_synonym_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Ids of names with a stated reason that is no database artifact."""
    return filters.filter_synonym_reasons(_units(spark, root)).select("tsn")


def filter_accepted_usage(spark: SparkSession, root: str) -> DataFrame:
    """Ids of accepted names."""
    return filters.filter_accepted_usage(_units(spark, root)).select("tsn")


def join_hierarchy_units(spark: SparkSession, root: str) -> DataFrame:
    """Every tree node with its name record's attributes."""
    snap = load_snapshot(spark, root)
    return lookups.join_hierarchy_units(snap["hierarchy"], snap["taxonomic_units"]).select(
        "tsn", "tree_parent_tsn", "unit_parent_tsn", "kingdom_id", "rank_id", "complete_name",
        "name_usage", "update_date")


def join_authorship(spark: SparkSession, root: str) -> DataFrame:
    """Per name: its authorship string."""
    snap = load_snapshot(spark, root)
    units = snap["taxonomic_units"].select("tsn", "taxon_author_id")
    return lookups.join_authorship(units, snap["taxon_authors_lkp"]).select("tsn", "authorship")


def join_rank_name(spark: SparkSession, root: str) -> DataFrame:
    """Per name: its lower-cased rank name."""
    snap = load_snapshot(spark, root)
    units = snap["taxonomic_units"].select("tsn", "kingdom_id", "rank_id")
    return lookups.join_rank_name(units, snap["taxon_unit_types"]).select("tsn", "rank")


def join_expert_links(spark: SparkSession, root: str) -> DataFrame:
    """Expert links resolved to the experts' names."""
    snap = load_snapshot(spark, root)
    return lookups.join_expert_links(snap["reference_links"], snap["experts"])


def flag_extinct(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: whether the extinct list names it."""
    snap = load_snapshot(spark, root)
    return lookups.flag_extinct(snap["hierarchy"].select("tsn"), snap["extinct"]).select(
        "tsn", "extinct")


def agg_scrutinizers(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewed name: its experts' names joined in document-id order."""
    snap = load_snapshot(spark, root)
    return links_ops.agg_scrutinizers(snap["reference_links"], snap["experts"])


def agg_reference_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per cited name: its publication ids joined in ascending order."""
    return links_ops.agg_reference_ids(load_snapshot(spark, root)["reference_links"])


def first_link_original(spark: SparkSession, root: str) -> DataFrame:
    """Per name: whether its first reference link holds the original description."""
    snap = load_snapshot(spark, root)
    return links_ops.first_link_original(snap["taxonomic_units"], snap["reference_links"])


def first_original_publication(spark: SparkSession, root: str) -> DataFrame:
    """Per name: the publication holding its original description, if any."""
    snap = load_snapshot(spark, root)
    return links_ops.first_original_publication(snap["taxonomic_units"], snap["reference_links"])


def distinct_vernaculars(spark: SparkSession, root: str) -> DataFrame:
    """Common names with case and trailing-space variants collapsed."""
    names = load_snapshot(spark, root)["vernaculars"].select("tsn", "vernacular_name", "language")
    return vernacular_ops.distinct_vernaculars(names)


def rewrite_subgenus_names(spark: SparkSession, root: str) -> DataFrame:
    """Subgenus names rewritten from 'Genus (Subgenus)' to 'Subgenus'."""
    snap = load_snapshot(spark, root)
    shaped = names_ops.with_shape(snap["taxonomic_units"].select(
        "tsn", "kingdom_id", "rank_id", "unit_name2"))
    ranked = lookups.join_rank_name(shaped, snap["taxon_unit_types"])
    return names_ops.rewrite_subgenus_names(ranked)


def inherit_parent_subgenus(spark: SparkSession, root: str) -> DataFrame:
    """Names directly under a subgenus with the inherited epithet and name."""
    units = _units(spark, root)
    return names_ops.inherit_parent_subgenus(names_ops.split_name_parts(units), units)


def map_name_status(spark: SparkSession, root: str) -> DataFrame:
    """Per name: the status term its kingdom, usage and reason map to."""
    units = _units(spark, root).select("tsn", "kingdom_id", "name_usage", "unaccept_reason")
    return names_ops.map_name_status(units).select(
        "tsn", "kingdom_id", "name_usage", "unaccept_reason", "status")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Extinct-list ids that are NULL or listed more than once."""
    return checks.key_violations(load_snapshot(spark, root)["extinct"], ["tsn"])


# ---------------------------------------------------------------- quality checks

def taxa_missing_name(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes without a Name row."""
    return quality.taxa_missing_name(load_snapshot(spark, root))


def synonyms_missing_taxon(spark: SparkSession, root: str) -> DataFrame:
    """Synonyms whose accepted name is no tree node."""
    return quality.synonyms_missing_taxon(load_snapshot(spark, root))


def dangling_reference_links(spark: SparkSession, root: str) -> DataFrame:
    """Publication and expert links to documents that do not exist."""
    return quality.dangling_reference_links(load_snapshot(spark, root))


def orphan_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes whose parent is not in the tree."""
    return quality.orphan_tree_nodes(load_snapshot(spark, root))


def tree_nodes_without_unit(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes without a name record."""
    return quality.tree_nodes_without_unit(load_snapshot(spark, root))


def hierarchy_parent_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes whose tree parent differs from the name's parent."""
    return quality.hierarchy_parent_mismatch(load_snapshot(spark, root))


def extinct_not_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Extinct-list ids the extinct flag cannot reach."""
    return quality.extinct_not_taxa(load_snapshot(spark, root))


def synonym_chains(spark: SparkSession, root: str) -> DataFrame:
    """Synonym links whose accepted name is not accepted."""
    return quality.synonym_chains(load_snapshot(spark, root))


def pro_parte_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Synonyms linked to more than one accepted name."""
    return quality.pro_parte_synonyms(load_snapshot(spark, root))


def accepted_without_tree_node(spark: SparkSession, root: str) -> DataFrame:
    """Accepted names missing from the tree."""
    return quality.accepted_without_tree_node(load_snapshot(spark, root))


def reference_link_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Reference links stored more than once."""
    return quality.reference_link_repeats(load_snapshot(spark, root))


def multi_expert_taxa(spark: SparkSession, root: str) -> DataFrame:
    """Names reviewed through more than one expert link."""
    return quality.multi_expert_taxa(load_snapshot(spark, root))


def vernacular_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Common names stored in several case or trailing-space spellings."""
    return quality.vernacular_case_variants(load_snapshot(spark, root))


# ---------------------------------------------------------------- count reports

def usage_reason_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Kingdom, usage and reason combinations with counts."""
    return reports.usage_reason_combinations(load_snapshot(spark, root))


def names_per_rank(spark: SparkSession, root: str) -> DataFrame:
    """Name rows per code and rank."""
    return reports.names_per_rank(load_snapshot(spark, root))


def taxa_per_kingdom_rank(spark: SparkSession, root: str) -> DataFrame:
    """Accepted names per kingdom and rank."""
    return reports.taxa_per_kingdom_rank(load_snapshot(spark, root))


def scrutinizer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per expert: links and distinct names reviewed."""
    return reports.scrutinizer_workload(load_snapshot(spark, root))


def top_cited_publications(spark: SparkSession, root: str) -> DataFrame:
    """The 20 publications cited by the most distinct names."""
    return reports.top_cited_publications(load_snapshot(spark, root))


def publication_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per publication: links, citing names and originally described names."""
    return reports.publication_citation_counts(load_snapshot(spark, root))


def vernacular_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checklist common names and named taxa per language."""
    return reports.vernacular_language_counts(load_snapshot(spark, root))


def distribution_area_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checklist distribution records and named taxa per area."""
    return reports.distribution_area_counts(load_snapshot(spark, root))


def homonym_names(spark: SparkSession, root: str) -> DataFrame:
    """Accepted names spelled alike within one kingdom."""
    return reports.homonym_names(load_snapshot(spark, root))


def taxon_with_name(spark: SparkSession, root: str) -> DataFrame:
    """Every taxon with its name's scientific name, authorship and rank."""
    return reports.taxon_with_name(load_snapshot(spark, root))


def synonym_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every synonym with its own and its accepted scientific name."""
    return reports.synonym_name_pairs(load_snapshot(spark, root))


def species_per_genus(spark: SparkSession, root: str) -> DataFrame:
    """Accepted species per accepted genus, through subgenera too."""
    return reports.species_per_genus(load_snapshot(spark, root))


def resolve_accepted_names(spark: SparkSession, root: str) -> DataFrame:
    """Every name mapped to its accepted name or names."""
    return reports.resolve_accepted_names(load_snapshot(spark, root))


def children_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: its number of direct children."""
    return reports.children_counts(load_snapshot(spark, root))


# ---------------------------------------------------------------- tree walks

def taxon_depth(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: depth and root of its parent walk."""
    return tree_reports.taxon_depth(load_snapshot(spark, root))


def classification_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: nearest kingdom, phylum, class, order, family and genus."""
    return tree_reports.classification_paths(load_snapshot(spark, root))


def descendant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: number of descendants at any depth."""
    return tree_reports.descendant_counts(load_snapshot(spark, root))


def hierarchy_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes that lie on a parent cycle."""
    return tree_reports.hierarchy_cycles(load_snapshot(spark, root))


# ---------------------------------------------------------------- conversion and export

def convert_checklist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Convert the snapshot at ``root`` into the six checklist tables under
    ``out`` (default: a fresh folder under the shared checkpoint folder); one
    (table, rows) line per table."""
    target = out or scratch_path(spark, "checklist")
    return convert.convert_checklist(load_snapshot(spark, root), target)


def _export(spark: SparkSession, table: DataFrame, out: str | None, label: str) -> DataFrame:
    target = out or scratch_path(spark, label)
    export_tsv(table, target)
    return read_lines(spark, target)


def export_reference_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the Reference table as tab-delimited text; its lines."""
    return _export(spark, checklist.build_reference(load_snapshot(spark, root)), out,
                   "reference-tsv")


def export_taxon_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the Taxon table as tab-delimited text; its lines."""
    return _export(spark, checklist.build_taxon(load_snapshot(spark, root)), out, "taxon-tsv")


def export_vernacular_name_tsv(spark: SparkSession, root: str,
                               out: str | None = None) -> DataFrame:
    """Export the VernacularName table as tab-delimited text; its lines."""
    return _export(spark, checklist.build_vernacular_name(load_snapshot(spark, root)), out,
                   "vernacular-tsv")


def unmapped_status_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Name combinations of kingdom, usage and reason that no status rule covers."""
    return reports.unmapped_status_combinations(load_snapshot(spark, root))


def unlinked_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """Unaccepted, non-artifact names with a reason but no synonym link."""
    return quality.unlinked_synonyms(load_snapshot(spark, root))


def checklist_reference_integrity(spark: SparkSession, root: str) -> DataFrame:
    """References inside the checklist tables that point at missing rows."""
    return quality.checklist_reference_integrity(load_snapshot(spark, root))


def tree_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tree node: every tree-walk result at once, from a single walk."""
    return tree_reports.tree_summary(load_snapshot(spark, root))


def name_authorship_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Names whose author id matches no author row."""
    return quality.name_authorship_mismatch(load_snapshot(spark, root))


def duplicate_experts(spark: SparkSession, root: str) -> DataFrame:
    """Experts stored under several ids with the same trimmed, case-free name."""
    return quality.duplicate_experts(load_snapshot(spark, root))


def duplicate_author_strings(spark: SparkSession, root: str) -> DataFrame:
    """Authorship texts that several author ids share."""
    return quality.duplicate_author_strings(load_snapshot(spark, root))


def tree_placement_errors(spark: SparkSession, root: str) -> DataFrame:
    """Tree nodes whose rank, kingdom or genus name disagrees with their parent's."""
    return quality.tree_placement_errors(load_snapshot(spark, root))


def family_area_richness(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and extinct species per family and area."""
    return reports.family_area_richness(load_snapshot(spark, root))


def taxon_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One self-contained record per taxon with its names, areas and references."""
    return reports.taxon_profiles(load_snapshot(spark, root))


def shared_areas(spark: SparkSession, root: str) -> DataFrame:
    """Sets of areas that at least 0.1 % of all species share."""
    return reports.shared_areas(load_snapshot(spark, root))


def replaced_ids(spark: SparkSession, root: str) -> DataFrame:
    """The current id of names deleted since the release before and entered anew."""
    return releases.replaced_ids(load_earlier(spark, root)["taxonomic_units"], _units(spark, root))


# ---------------------------------------------------------------- groups of the tree

def publication_scope(spark: SparkSession, root: str) -> DataFrame:
    """The smallest taxon that holds everything a publication is cited for, per root."""
    return groups.publication_scope(load_snapshot(spark, root))


def moved_subtrees(spark: SparkSession, root: str) -> DataFrame:
    """Groups that moved to another parent since the release before."""
    return groups.moved_subtrees(load_earlier(spark, root)["hierarchy"], load_snapshot(spark, root)["hierarchy"])


def taxon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct areas and publications of each taxon and everything below it."""
    return groups.taxon_coverage(load_snapshot(spark, root))


def reviewer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of experts who review the same names."""
    return groups.reviewer_groups(load_snapshot(spark, root))
