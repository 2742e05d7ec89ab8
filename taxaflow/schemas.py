"""Declared column types of the source snapshot and of the six checklist tables.

Sources are read by column name with these types; columns a table carries beyond
them are ignored. Output column order is part of the checklist format.
"""

from __future__ import annotations


# Source tables of one snapshot, in the column order the source dump uses.
SOURCE_DDL: dict[str, str] = {
    "taxonomic_units": (
        "tsn BIGINT, unit_ind1 STRING, unit_name1 STRING, unit_ind2 STRING, unit_name2 STRING, "
        "unit_ind3 STRING, unit_name3 STRING, unit_ind4 STRING, unit_name4 STRING, "
        "name_usage STRING, unaccept_reason STRING, credibility_rtng STRING, phylo_sort_seq INT, "
        "initial_time_stamp TIMESTAMP_NTZ, parent_tsn BIGINT, taxon_author_id BIGINT, "
        "hybrid_author_id BIGINT, kingdom_id INT, rank_id INT, update_date DATE, "
        "uncertain_prnt_ind STRING, complete_name STRING"),
    "hierarchy": "tsn BIGINT, parent_tsn BIGINT",
    "reference_links": (
        "tsn BIGINT, doc_id_prefix STRING, documentation_id BIGINT, original_desc_ind STRING, "
        "initial_desc_ind STRING, change_track_id BIGINT, vernacular_name STRING, update_date DATE"),
    "experts": (
        "expert_id BIGINT, expert_id_prefix STRING, expert STRING, exp_comment STRING, "
        "update_date DATE"),
    "publications": (
        "publication_id BIGINT, pub_id_prefix STRING, reference_author STRING, title STRING, "
        "publication_name STRING, listed_pub_date DATE, actual_pub_date DATE, publisher STRING, "
        "pub_place STRING, pages STRING, pub_comment STRING, update_date DATE"),
    "taxon_authors_lkp": (
        "taxon_author_id BIGINT, taxon_author STRING, kingdom_id INT, update_date DATE"),
    "taxon_unit_types": (
        "kingdom_id INT, rank_id INT, rank_name STRING, dir_parent_rank_id INT, "
        "req_parent_rank_id INT, update_date DATE"),
    "synonym_links": "tsn BIGINT, tsn_accepted BIGINT, update_date DATE",
    "geographic_div": "tsn BIGINT, geographic_value STRING, update_date DATE",
    "vernaculars": (
        "tsn BIGINT, vernacular_name STRING, language STRING, approved_ind STRING, "
        "vern_id BIGINT, update_date DATE"),
    "extinct": "tsn BIGINT",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# The six checklist tables, with their column order.
OUTPUT_DDL: dict[str, str] = {
    "Taxon": (
        "ID BIGINT, parentID BIGINT, nameID BIGINT, provisional BOOLEAN, scrutinizer STRING, "
        "scrutinizerDate DATE, referenceID STRING, extinct BOOLEAN, link STRING, remarks STRING"),
    "Name": (
        "ID BIGINT, scientificName STRING, authorship STRING, rank STRING, uninomial STRING, "
        "genus STRING, infragenericEpithet STRING, specificEpithet STRING, "
        "infraspecificEpithet STRING, original BOOLEAN, publishedInID BIGINT, code STRING, "
        "status STRING, link STRING"),
    "Synonym": "ID STRING, taxonID BIGINT, nameID BIGINT, status STRING",
    "Distribution": (
        "taxonID BIGINT, area STRING, gazetteer STRING, status STRING, referenceID STRING"),
    "VernacularName": (
        "taxonID BIGINT, name STRING, transliteration STRING, language STRING, country STRING, "
        "area STRING, sex STRING, referenceID STRING"),
    "Reference": (
        "ID BIGINT, citation STRING, author STRING, title STRING, year INT, source STRING, "
        "details STRING, remarks STRING"),
}

CHECKLIST_TABLES: tuple[str, ...] = tuple(OUTPUT_DDL)


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """Split a flat DDL column list into (name, SQL type) pairs."""
    pairs = []
    for item in ddl.split(","):
        name, sql_type = item.strip().split(None, 1)
        pairs.append((name, sql_type.strip().lower()))
    return pairs


def source_columns(table: str) -> list[tuple[str, str]]:
    return columns_of(SOURCE_DDL[table])


def output_columns(table: str) -> list[tuple[str, str]]:
    return columns_of(OUTPUT_DDL[table])
