"""The six checklist tables, each one lazy plan over the source tables.

No table reads another, so the six plans are independent; inside each, the big
joins share the key ``tsn``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from taxaflow import rules
from taxaflow.functions.names import (
    flag_provisional, nomenclatural_code, publication_year, record_link, synonym_id,
)
from taxaflow.operators.filters import (
    drop_artifact_names, exclude_ids, filter_accepted_usage, filter_synonym_reasons,
    restrict_to_units,
)
from taxaflow.operators.lookups import (
    flag_extinct, join_authorship, join_rank_name,
)
from taxaflow.operators.links import name_link_summary, taxon_link_summary
from taxaflow.operators.names import (
    inherited_subgenus_columns, map_name_status, split_name_parts, subgenus_parents,
    subgenus_rewrite_columns,
)
from taxaflow.operators.vernaculars import distinct_vernaculars
from taxaflow.schemas import output_columns

Tables = Mapping[str, DataFrame]


def project_to_schema(df: DataFrame, table: str,
                      mapping: Mapping[str, F.Column | str]) -> DataFrame:
    """``df`` shaped as checklist table ``table``: its columns in their published
    order and declared types, each taken from ``mapping`` (a source column name or
    an expression); columns the mapping leaves out are typed NULL placeholders.
    Helper columns of ``df`` are dropped."""
    columns = output_columns(table)
    unknown = set(mapping) - {name for name, _ in columns}
    if unknown:
        raise ValueError(f"{table} has no columns {sorted(unknown)}")
    selected = []
    for name, sql_type in columns:
        source = mapping.get(name)
        value = F.lit(None) if source is None else (
            F.col(source) if isinstance(source, str) else source)
        selected.append(value.cast(sql_type).alias(name))
    return df.select(selected)


def taxon_core(tables: Tables) -> DataFrame:
    """Tree nodes with the Taxon columns that need no reference links: ``tsn``,
    ``parent_tsn``, ``provisional``, ``update_date`` and ``extinct``."""
    nodes = tables["hierarchy"].select("tsn", "parent_tsn")
    units = tables["taxonomic_units"].select("tsn", "uncertain_prnt_ind", "update_date")
    taxa = flag_extinct(nodes.join(units, "tsn", "left"), tables["extinct"], "tsn")
    return taxa.select("tsn", "parent_tsn",
                       flag_provisional("uncertain_prnt_ind").alias("provisional"),
                       "update_date", "extinct")


def build_taxon(tables: Tables, link_prefix: str = rules.RECORD_LINK_PREFIX,
                summary: DataFrame | None = None) -> DataFrame:
    """Taxon: one row per tree node with its tree parent, whether its placement is
    provisional, its reviewers and cited publications, its unit's update date,
    whether it is on the extinct list, and its record link. ``summary`` is a
    precomputed :func:`link_summary` to reuse."""
    if summary is None:
        summary = taxon_link_summary(tables["reference_links"], tables["experts"])
    summary = summary.select("tsn", "scrutinizer", "referenceID")
    taxa = taxon_core(tables).join(summary, "tsn", "left")
    return project_to_schema(taxa, "Taxon", {
        "ID": "tsn", "parentID": "parent_tsn", "nameID": "tsn", "provisional": "provisional",
        "scrutinizer": "scrutinizer", "scrutinizerDate": "update_date",
        "referenceID": "referenceID", "extinct": "extinct",
        "link": record_link("tsn", link_prefix)})


def usable_names(tables: Tables) -> DataFrame:
    """The names of the Name table: units that fit a shape and are no database
    artifact, with their name parts. Reads no other table."""
    units = tables["taxonomic_units"].select(
        "tsn", "parent_tsn", "kingdom_id", "rank_id", "unit_name1", "unit_name2", "unit_name3",
        "unit_name4", "complete_name", "name_usage", "unaccept_reason", "taxon_author_id")
    return split_name_parts(drop_artifact_names(units))


def with_scientific_name(names: DataFrame, tables: Tables) -> DataFrame:
    """Adds ``rank`` and ``scientificName`` to usable names and settles their parts.

    Subgenus names are rewritten to the bare subgenus; names directly under a
    subgenus (by the name's own parent, one hop) take it as infrageneric
    epithet, which wins over the first rewrite."""
    named = join_rank_name(names, tables["taxon_unit_types"])
    named = (named.withColumn("scientificName", F.col("complete_name"))
             .withColumns(subgenus_rewrite_columns("rank")))
    parents = subgenus_parents(tables["taxonomic_units"])
    return (named.join(parents, named.parent_tsn == parents._parent_tsn, "left")
            .withColumns(inherited_subgenus_columns()))


def name_core(tables: Tables) -> DataFrame:
    """Usable names with their final scientific name and parts, authorship and
    rank; no link flags or status yet."""
    return with_scientific_name(join_authorship(usable_names(tables), tables["taxon_authors_lkp"]), tables)


def build_name(tables: Tables, link_prefix: str = rules.RECORD_LINK_PREFIX,
               summary: DataFrame | None = None) -> DataFrame:
    """Name: one row per usable name with its parts, authorship, rank,
    original-description flags, code, status and link. ``summary`` is a
    precomputed :func:`link_summary` to reuse."""
    flags = summary if summary is not None else name_link_summary(tables["reference_links"])
    flags = flags.select("tsn", "original", "publishedInID")
    named = map_name_status(name_core(tables).join(flags, "tsn", "left"))
    return project_to_schema(named, "Name", {
        "ID": "tsn", "scientificName": "scientificName", "authorship": "authorship",
        "rank": "rank", "uninomial": "uninomial", "genus": "genus",
        "infragenericEpithet": "infragenericEpithet", "specificEpithet": "specificEpithet",
        "infraspecificEpithet": "infraspecificEpithet",
        "original": F.coalesce(F.col("original"), F.lit(False)),
        "publishedInID": "publishedInID", "code": nomenclatural_code("kingdom_id"), "status": "status",
        "link": record_link("tsn", link_prefix)})


def build_synonym(tables: Tables) -> DataFrame:
    """Synonym: one row per synonym link whose synonym is a unit with a stated,
    non-artifact reason; the accepted id is not checked."""
    usable = filter_synonym_reasons(tables["taxonomic_units"].select("tsn", "unaccept_reason"))
    links = restrict_to_units(tables["synonym_links"].select("tsn", "tsn_accepted"), usable)
    return project_to_schema(links, "Synonym", {
        "ID": synonym_id("tsn_accepted", "tsn"), "taxonID": "tsn_accepted", "nameID": "tsn",
        "status": F.lit("synonym")})


def accepted_units(tables: Tables) -> DataFrame:
    return filter_accepted_usage(tables["taxonomic_units"].select("tsn", "name_usage"))


def build_distribution(tables: Tables,
                       excluded_ids=rules.DISTRIBUTION_EXCLUDED_IDS) -> DataFrame:
    """Distribution: the area rows of accepted names, repeats kept, except the
    excluded ids."""
    areas = exclude_ids(tables["geographic_div"].select("tsn", "geographic_value"),
                        excluded_ids)
    kept = restrict_to_units(areas, accepted_units(tables))
    return project_to_schema(kept, "Distribution", {
        "taxonID": "tsn", "area": "geographic_value", "gazetteer": F.lit("text")})


def build_vernacular_name(tables: Tables) -> DataFrame:
    """VernacularName: distinct common names of accepted names, spellings that
    differ only in case or trailing spaces collapsed to the smallest one."""
    names = tables["vernaculars"].select("tsn", "vernacular_name", "language")
    kept = distinct_vernaculars(restrict_to_units(names, accepted_units(tables)))
    return project_to_schema(kept, "VernacularName", {
        "taxonID": "tsn", "name": "vernacular_name", "language": "language"})


def build_reference(tables: Tables) -> DataFrame:
    """Reference: every publication, cited or not, with its publication year."""
    return project_to_schema(tables["publications"], "Reference", {
        "ID": "publication_id", "author": "reference_author", "title": "title",
        "year": publication_year("actual_pub_date"), "source": "publication_name",
        "remarks": "pub_comment"})


BUILDERS = {
    "Taxon": build_taxon,
    "Name": build_name,
    "Synonym": build_synonym,
    "Distribution": build_distribution,
    "VernacularName": build_vernacular_name,
    "Reference": build_reference,
}
