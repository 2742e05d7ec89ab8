"""A tiny hand-made snapshot that exercises every odd rule of the conversion.

All names, authors, experts and publications here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from taxaflow.schemas import SOURCE_DDL, source_columns

D = dt.date(2020, 1, 2)


def make_table(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    names = [name for name, _ in source_columns(table)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 SOURCE_DDL[table])


def _unit(tsn, parent, kingdom, rank, n1, n2, n3, n4, usage, reason, author, uncertain):
    parts = [p for p in (n1, n2, n3, n4) if p is not None]
    return dict(tsn=tsn, parent_tsn=parent, kingdom_id=kingdom, rank_id=rank, unit_name1=n1,
                unit_name2=n2, unit_name3=n3, unit_name4=n4, complete_name=" ".join(parts),
                name_usage=usage, unaccept_reason=reason, taxon_author_id=author,
                uncertain_prnt_ind=uncertain, update_date=D,
                initial_time_stamp=dt.datetime(2019, 5, 6, 7, 8, 9))


UNITS = [
    _unit(1, 0, 5, 180, "Aus", None, None, None, "valid", None, 1, "No"),
    _unit(2, 1, 5, 190, "Aus", "(Bus)", None, None, "valid", None, 1, "Yes"),
    _unit(3, 2, 5, 220, "Aus", "cus", None, None, "valid", None, 2, "yes "),
    _unit(4, 3, 5, 230, "Aus", "cus", "dus", None, "valid", None, 99, None),
    _unit(5, 1, 5, 230, "Aus", "(Eus)", "fus", "gus", "valid", None, None, None),
    _unit(6, 1, 5, 220, "Aus", None, None, None, "valid", None, None, None),
    _unit(7, 0, 5, 220, "Aus", "hus", None, None, "invalid", "junior synonym", None, None),
    _unit(8, 0, 5, 220, "Aus", "ius", None, None, "invalid", "unavailable, database artifact",
          None, None),
    _unit(9, 0, 5, 220, "Aus", "jus", None, None, "invalid", None, None, None),
    _unit(10, 0, 3, 190, "Kus", None, None, None, "accepted", None, None, None),
    _unit(11, 10, 3, 200, "Lus", None, None, None, "accepted", None, None, None),
    _unit(180092, 1, 5, 220, "Aus", "mus", None, None, "valid", None, None, None),
]


def edge_snapshot(spark: SparkSession) -> dict[str, DataFrame]:
    def t(name: str, rows: list[dict]) -> DataFrame:
        return make_table(spark, name, rows)

    return {
        "taxonomic_units": t("taxonomic_units", UNITS),
        "hierarchy": t("hierarchy", [dict(tsn=a, parent_tsn=b) for a, b in
                                     [(1, 0), (2, 1), (3, 2), (4, 3), (6, 1), (50, 1)]]),
        "reference_links": t("reference_links", [
            dict(tsn=a, doc_id_prefix=b, documentation_id=c, original_desc_ind=d)
            for a, b, c, d in [(1, "EXP", 77, None), (2, "SRC", 1, "Y"), (3, "EXP", 1, None),
                               (3, "EXP", 2, None), (3, "PUB", 9, "N"), (3, "PUB", 10, "Y"),
                               (4, "PUB", 10, "Y")]]),
        "experts": t("experts", [dict(expert_id=1, expert_id_prefix="EXP", expert="Zed"),
                                 dict(expert_id=2, expert_id_prefix="EXP", expert="Abe")]),
        "taxon_authors_lkp": t("taxon_authors_lkp", [
            dict(taxon_author_id=1, taxon_author="Roe, 1900"),
            dict(taxon_author_id=2, taxon_author="(Poe, 1901)")]),
        "taxon_unit_types": t("taxon_unit_types", [
            dict(kingdom_id=k, rank_id=r, rank_name=n) for k, r, n in
            [(5, 180, "Genus"), (5, 190, "Subgenus"), (5, 220, "Species"), (5, 230, "Subspecies"),
             (3, 190, "Subgenus"), (3, 200, "Section")]]),
        "synonym_links": t("synonym_links", [dict(tsn=a, tsn_accepted=3) for a in (7, 8, 9, 60)]),
        "geographic_div": t("geographic_div", [
            dict(tsn=a, geographic_value="Africa") for a in (3, 3, 7, 180092)]),
        "vernaculars": t("vernaculars", [
            dict(tsn=a, vernacular_name=b, language=c) for a, b, c in
            [(3, "red aus", "English"), (3, "Red Aus", "English"), (3, "aus doré", "French"),
             (7, "old aus", "English"), (180092, "common aus", "English")]]),
        "publications": t("publications", [
            dict(publication_id=9, pub_id_prefix="PUB", reference_author="Roe", title="A\tB",
                 actual_pub_date=dt.date(1900, 5, 1), publication_name="Journal",
                 pub_comment="x\ny"),
            dict(publication_id=10, pub_id_prefix="PUB", reference_author="Poe", title="C",
                 actual_pub_date=None, publication_name="Journal", pub_comment="")]),
        "extinct": t("extinct", [dict(tsn=4), dict(tsn=70), dict(tsn=None)]),
    }
