"""Count reports over a snapshot and over the checklist tables built from it.

Every count is a grouping with map-side partial aggregation, so a hot key is
reduced before the shuffle; lookups join after the aggregation, on its small
result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window, functions as F

from taxaflow import rules
from taxaflow.functions.names import nomenclatural_code
from taxaflow.functions.text import comparison_key, loosely_equals
from taxaflow.operators.filters import filter_accepted_usage
from taxaflow.operators.lookups import flag_extinct, join_rank_name
from taxaflow.operators.names import map_name_status
from taxaflow.operators.tree import checkpoint
from taxaflow.plans.checklist import (
    build_distribution, build_reference, build_synonym, build_vernacular_name, name_core,
    taxon_core, usable_names, with_scientific_name,
)
from taxaflow.plans.tree import classification_paths

Tables = Mapping[str, DataFrame]


def usage_reason_combinations(tables: Tables) -> DataFrame:
    """Distinct (kingdom, loose usage, loose reason) combinations with counts, to
    maintain the status rules."""
    return tables["taxonomic_units"].groupBy(
        "kingdom_id", comparison_key("name_usage").alias("usage_key"),
        comparison_key("unaccept_reason").alias("reason_key")).agg(
        F.count(F.lit(1)).alias("names"))


def names_per_rank(tables: Tables) -> DataFrame:
    """Name rows per nomenclatural code and rank."""
    ranked = join_rank_name(usable_names(tables), tables["taxon_unit_types"])
    return ranked.groupBy(nomenclatural_code("kingdom_id").alias("code"), "rank").agg(
        F.count(F.lit(1)).alias("names"))


def taxa_per_kingdom_rank(tables: Tables) -> DataFrame:
    """Accepted names per kingdom and rank id, with the rank's stored name."""
    accepted = filter_accepted_usage(
        tables["taxonomic_units"].select("kingdom_id", "rank_id", "name_usage"))
    counted = accepted.groupBy("kingdom_id", "rank_id").agg(F.count(F.lit(1)).alias("taxa"))
    ranks = (tables["taxon_unit_types"].select("kingdom_id", "rank_id", "rank_name")
        .dropDuplicates(["kingdom_id", "rank_id"]))
    return counted.join(ranks, ["kingdom_id", "rank_id"], "left").select(
        "kingdom_id", "rank_id", "rank_name", "taxa")


def expert_link_counts(links: DataFrame) -> DataFrame:
    """Per expert id: EXP link rows and distinct names, aggregated before any join."""
    exp = links.filter(loosely_equals("doc_id_prefix", "EXP"))
    return exp.groupBy(F.col("documentation_id").alias("expert_id")).agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("tsn").alias("taxa"))


def scrutinizer_workload(tables: Tables) -> DataFrame:
    """Per expert: link rows and distinct names reviewed; zeros without links."""
    counts = expert_link_counts(tables["reference_links"])
    experts = tables["experts"].select("expert_id", "expert")
    return experts.join(counts, "expert_id", "left").select(
        "expert_id", "expert", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("taxa", F.lit(0)).alias("taxa"))


def publication_link_counts(links: DataFrame) -> DataFrame:
    """Per publication id: PUB link rows and distinct citing names."""
    pub = links.filter(loosely_equals("doc_id_prefix", "PUB"))
    return pub.groupBy(F.col("documentation_id").alias("publication_id")).agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("tsn").alias("taxa"))


def top_cited_publications(tables: Tables, k: int = 20) -> DataFrame:
    """The ``k`` publications cited by the most distinct names (ties: smaller id
    first), with their title and ``place`` 1..k."""
    counts = publication_link_counts(tables["reference_links"]).select("publication_id", "taxa")
    known = counts.join(tables["publications"].select("publication_id"), "publication_id",
                        "left_semi")
    order = [F.col("taxa").desc(), F.col("publication_id").asc()]
    top = known.orderBy(*order).limit(k)
    # At most k rows from here on: the window and the broadcast are bounded by k.
    titled = tables["publications"].select("publication_id", "title").join(
        F.broadcast(top), "publication_id", "inner")
    return titled.select("publication_id", "title", "taxa",
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"))


def original_publication_ids(tables: Tables) -> DataFrame:
    """Per unit with one: the smallest PUB id flagged as holding its original
    description."""
    links = tables["reference_links"]
    flagged = links.filter(loosely_equals("doc_id_prefix", "PUB")
                           & loosely_equals("original_desc_ind", "Y"))
    firsts = flagged.groupBy("tsn").agg(F.min("documentation_id").alias("publishedInID"))
    return firsts.join(tables["taxonomic_units"].select("tsn"), "tsn", "left_semi")


def publication_citation_counts(tables: Tables) -> DataFrame:
    """Per publication: link rows, distinct citing names, and names whose
    original description it holds; zeros when uncited."""
    counts = publication_link_counts(tables["reference_links"])
    originals = original_publication_ids(tables).groupBy(
        F.col("publishedInID").alias("publication_id")).agg(
        F.count(F.lit(1)).alias("original_for"))
    pubs = tables["publications"].select("publication_id")
    joined = pubs.join(counts, "publication_id", "left").join(originals, "publication_id", "left")
    return joined.select("publication_id",
                         F.coalesce("links", F.lit(0)).alias("links"),
                         F.coalesce("taxa", F.lit(0)).alias("taxa"),
                         F.coalesce("original_for", F.lit(0)).alias("original_for"))


def vernacular_language_counts(tables: Tables) -> DataFrame:
    """VernacularName rows and distinct names per loose language."""
    return build_vernacular_name(tables).groupBy(
        comparison_key("language").alias("language_key")).agg(
        F.count(F.lit(1)).alias("names"), F.countDistinct("taxonID").alias("taxa"))


def distribution_area_counts(tables: Tables) -> DataFrame:
    """Distribution rows and distinct names per loose area."""
    return build_distribution(tables).groupBy(comparison_key("area").alias("area_key")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("taxonID").alias("taxa"))


def homonym_names(tables: Tables) -> DataFrame:
    """Accepted names spelled alike (loosely) within one kingdom, with their ids."""
    accepted = filter_accepted_usage(
        tables["taxonomic_units"].select("tsn", "kingdom_id", "complete_name", "name_usage"))
    grouped = accepted.groupBy("kingdom_id", comparison_key("complete_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("tsn")).alias("tsns"))
    return grouped.filter(F.col("_n") >= 2).select("kingdom_id", "name_key", "tsns")


def taxon_with_name(tables: Tables) -> DataFrame:
    """Every Taxon row with the scientific name, authorship and rank of its Name
    row (NULL when there is none)."""
    taxa = taxon_core(tables).select(F.col("tsn").alias("ID"), F.col("parent_tsn").alias("parentID"),
                                     F.col("tsn").alias("nameID"), "provisional", "extinct")
    names = name_core(tables).select(F.col("tsn").alias("nameID"), "scientificName",
                                     "authorship", "rank")
    return taxa.join(names, "nameID", "left").select(
        "ID", "parentID", "provisional", "extinct", "scientificName", "authorship", "rank")


def synonym_name_pairs(tables: Tables) -> DataFrame:
    """Every Synonym row with its own and its accepted scientific name."""
    synonyms = build_synonym(tables).select("ID", "taxonID", "nameID")
    names = with_scientific_name(usable_names(tables), tables).select(F.col("tsn").alias("ID"), "scientificName")
    own = names.select(F.col("ID").alias("nameID"), F.col("scientificName").alias("synonym_name"))
    acc = names.select(F.col("ID").alias("taxonID"), F.col("scientificName").alias("accepted_name"))
    return (synonyms.join(own, "nameID", "left").join(acc, "taxonID", "left")
            .select("ID", "synonym_name", "accepted_name"))


def species_per_genus(tables: Tables) -> DataFrame:
    """Accepted species directly under each accepted genus, directly or through
    one subgenus, by the names' own parent ids."""
    units = tables["taxonomic_units"].select("tsn", "parent_tsn", "rank_id", "complete_name",
                                             "name_usage")
    genera = filter_accepted_usage(units.filter(F.col("rank_id") == rules.GENUS_RANK_ID))
    species = filter_accepted_usage(units.filter(F.col("rank_id") == rules.SPECIES_RANK_ID))
    subgenera = (units.filter(F.col("rank_id") == rules.SUBGENUS_RANK_ID)
                                     .select(F.col("tsn").alias("_sub"),
                                             F.col("parent_tsn").alias("_sub_parent")))
    placed = species.join(subgenera, species.parent_tsn == subgenera._sub, "left")
    genus_key = F.when(F.col("_sub").isNotNull(), F.col("_sub_parent")).otherwise(F.col("parent_tsn"))
    counted = placed.groupBy(genus_key.alias("tsn")).agg(F.count(F.lit(1)).alias("species"))
    return genera.select("tsn", "complete_name").join(counted, "tsn", "left").select(
        "tsn", "complete_name", F.coalesce("species", F.lit(0)).alias("species"))


def resolve_accepted_names(tables: Tables) -> DataFrame:
    """Every name mapped to its accepted name or names: an accepted name to
    itself, any other to each of its synonym links (NULL without one)."""
    units = tables["taxonomic_units"].select(
        "tsn", F.coalesce(comparison_key("name_usage").isin(*rules.ACCEPTED_USAGES),
                          F.lit(False)).alias("_accepted"))
    accepted = units.filter("_accepted").select("tsn", F.col("tsn").alias("accepted_tsn"))
    others = units.filter(~F.col("_accepted")).select("tsn")
    links = tables["synonym_links"].select("tsn", F.col("tsn_accepted").alias("accepted_tsn"))
    return accepted.unionByName(others.join(links, "tsn", "left"))


def children_counts(tables: Tables) -> DataFrame:
    """Per tree node: the number of tree nodes naming it as parent."""
    nodes = tables["hierarchy"]
    counts = nodes.groupBy(F.col("parent_tsn").alias("tsn")).agg(
        F.count(F.lit(1)).alias("children"))
    return nodes.select("tsn").join(counts, "tsn", "left").select(
        "tsn", F.coalesce("children", F.lit(0)).alias("children"))


def unmapped_status_combinations(tables: Tables) -> DataFrame:
    """(kingdom, loose usage, loose reason) combinations of Name rows that no
    status rule covers, with the number of names left without a status: the
    work list for maintaining the rules."""
    names = usable_names(tables).select("kingdom_id", "name_usage", "unaccept_reason")
    unmapped = map_name_status(names).filter(F.col("status").isNull())
    return unmapped.groupBy(
        "kingdom_id", comparison_key("name_usage").alias("usage_key"),
        comparison_key("unaccept_reason").alias("reason_key")).agg(
        F.count(F.lit(1)).alias("names"))


def family_area_richness(tables: Tables) -> DataFrame:
    """Accepted species, and the extinct ones among them, per family and area.

    A species counts once in each of its areas, and under the NULL area when it has
    none; one outside any family counts under the NULL family."""
    units = tables["taxonomic_units"].select("tsn", "rank_id", "name_usage", "complete_name")
    species = filter_accepted_usage(units.filter(F.col("rank_id") == rules.SPECIES_RANK_ID))
    placed = classification_paths(tables).select("tsn", "family_tsn").join(species.select("tsn"), "tsn")
    areas = build_distribution(tables).select(
        F.col("taxonID").alias("tsn"), comparison_key("area").alias("area_key")).distinct()
    counted = (flag_extinct(placed, tables["extinct"]).join(areas, "tsn", "left")
               .groupBy("family_tsn", "area_key")
               .agg(F.count(F.lit(1)).alias("species"), F.count_if("extinct").alias("extinct_species")))
    families = units.select(F.col("tsn").alias("family_tsn"), F.col("complete_name").alias("family"))
    return counted.join(families, "family_tsn", "left").select(
        "family_tsn", "family", "area_key", "species", "extinct_species")


def shared_areas(tables: Tables, least_share: float = 0.001) -> DataFrame:
    """Sets of two or more areas that at least ``least_share`` of the accepted species in the
    tree all live in: ``areas``, ascending, ``species`` and their ``share`` of the species with any area.

    Species are those of :func:`family_area_richness`. The sets are found by pattern growth
    over the species' area sets, so only sets that are frequent enough are ever formed."""
    species = filter_accepted_usage(tables["taxonomic_units"].filter(F.col("rank_id") == rules.SPECIES_RANK_ID))
    kept = species.join(tables["hierarchy"].select("tsn"), "tsn", "left_semi").select("tsn")
    areas = checkpoint(build_distribution(tables).select(
        F.col("taxonID").alias("tsn"), comparison_key("area").alias("area")).filter("area is not null").join(
        kept, "tsn", "left_semi").groupBy("tsn").agg(F.collect_set("area").alias("items")))
    total = areas.count()
    least = max(1, math.ceil(Fraction(str(least_share)) * total))
    # Half a species less keeps rounding from raising the bound.
    sets = FPGrowth(minSupport=(least - 0.5) / max(total, 1)).fit(areas).freqItemsets
    return sets.filter(F.size("items") > 1).select(
        F.array_sort("items").alias("areas"), F.col("freq").alias("species"), (F.col("freq") / total).alias("share"))


def taxon_profiles(tables: Tables) -> DataFrame:
    """One self-contained record per taxon, to load into a search index: its name,
    authorship, rank and extinct flag, and sorted arrays without repeats of its
    ``synonyms``, ``vernaculars``, ``areas`` and ``references``.

    The parts of all four arrays are gathered in one grouping by taxon, so each
    taxon's details are shuffled once."""
    names = with_scientific_name(usable_names(tables), tables)
    synonyms = build_synonym(tables).select(F.col("taxonID").alias("ID"), F.col("nameID").alias("tsn")).join(
        names.select("tsn", F.col("scientificName").alias("synonyms")), "tsn").drop("tsn")
    vernaculars = build_vernacular_name(tables).select(
        F.col("taxonID").alias("ID"), F.struct("name", "language").alias("vernaculars"))
    areas = build_distribution(tables).select(F.col("taxonID").alias("ID"), F.col("area").alias("areas"))
    cited = tables["reference_links"].filter(loosely_equals("doc_id_prefix", "PUB")).select(
        "tsn", F.col("documentation_id").alias("ID")).distinct()
    references = cited.join(build_reference(tables), "ID").select(
        F.col("tsn").alias("ID"), F.struct("ID", "author", "title", "year").alias("references"))
    parts = synonyms
    for more in (vernaculars, areas, references):
        parts = parts.unionByName(more, allowMissingColumns=True)
    lists = ("synonyms", "vernaculars", "areas", "references")
    gathered = parts.groupBy("ID").agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in lists])
    return taxon_with_name(tables).join(gathered, "ID", "left").select(
        "ID", "extinct", "scientificName", "authorship", "rank",
        *[F.coalesce(c, F.array().cast(gathered.schema[c].dataType)).alias(c) for c in lists])
