"""Reports on groups: taxa with everything below them, and experts who work on the same names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from taxaflow.functions.text import comparison_key, loosely_equals
from taxaflow.operators.communities import communities
from taxaflow.operators.lineage import distinct_in_groups, group_sums, lineages, smallest_common
from taxaflow.operators.tree import checkpoint
from taxaflow.plans.checklist import build_distribution
from taxaflow.plans.reports import resolve_accepted_names

Tables = Mapping[str, DataFrame]


def publication_scope(tables: Tables) -> DataFrame:
    """The smallest taxon that holds everything a publication is cited for, per root: a
    paper on plants and their insects has two. ``taxa`` counts the accepted names behind
    the citing ones, ``scope_tsn`` and ``scope_name`` are that taxon.

    In path order, the first and the last of a publication's taxa lie furthest apart, so
    what holds both holds all: each group is reduced to two paths before the shuffle."""
    cited = tables["reference_links"].filter(loosely_equals("doc_id_prefix", "PUB")).select(
        "tsn", F.col("documentation_id").alias("publication_id")).distinct().join(
        tables["publications"].select("publication_id"), "publication_id", "left_semi")
    taxa = cited.join(resolve_accepted_names(tables), "tsn").select(
        "publication_id", F.col("accepted_tsn").alias("tsn")).distinct()
    placed = taxa.join(lineages(tables["hierarchy"]).filter("not cyclic").select("tsn", "path"), "tsn")
    scopes = placed.groupBy("publication_id", F.col("path")[0].alias("root_tsn")).agg(
        F.count(F.lit(1)).alias("taxa"), smallest_common(F.min("path"), F.max("path")).alias("scope_tsn"))
    names = tables["taxonomic_units"].select(F.col("tsn").alias("scope_tsn"), F.col("complete_name").alias("scope_name"))
    return scopes.join(names, "scope_tsn", "left").select("publication_id", "root_tsn", "taxa", "scope_tsn", "scope_name")


def moved_subtrees(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of both trees whose stored parent differs: both parents, the number of
    descendants in each tree, and ``intact``, whether these are the same rows with the same
    parents. What only moved along with an ancestor is not listed.

    A group is the same in both trees if none of its other rows was added, removed or
    moved, so counting these rows in each group settles it without comparing groups."""
    parents = checkpoint(earlier.select("tsn", F.col("parent_tsn").alias("earlier_parent_tsn"), F.lit(1).alias("_old")).join(
        current.select("tsn", "parent_tsn", F.lit(1).alias("_new")), "tsn", "full").withColumn(
        "changed", (~F.expr("_old <=> _new and earlier_parent_tsn <=> parent_tsn")).cast("int")))

    def below(tree: DataFrame, suffix: str) -> DataFrame:
        lineage = checkpoint(lineages(tree).join(parents.select("tsn", "changed"), "tsn"))
        sums = group_sums(lineage, {"rows": F.lit(1), "different": F.col("changed")})
        return lineage.filter("changed = 1").join(sums, "node").select(
            "tsn", (F.col("rows") - 1).alias(f"{suffix}descendants"), (F.col("different") - 1).alias(f"{suffix}different"))

    moved = parents.filter("_old = _new and changed = 1").join(below(earlier, "earlier_"), "tsn").join(below(current, ""), "tsn")
    return moved.select("tsn", "earlier_parent_tsn", "parent_tsn", "earlier_descendants", "descendants",
                        F.expr("earlier_different + different = 0").alias("intact"))


def taxon_coverage(tables: Tables) -> DataFrame:
    """Per tree node: how many distinct ``areas`` and ``publications`` are recorded for it
    and everything below it. An area or publication of several members counts once."""
    areas = build_distribution(tables).select(
        F.col("taxonID").alias("tsn"), F.lit("areas").alias("kind"), comparison_key("area").alias("value"))
    publications = tables["reference_links"].filter(loosely_equals("doc_id_prefix", "PUB")).select(
        "tsn", F.lit("publications").alias("kind"), F.col("documentation_id").cast("string").alias("value"))
    lineage = checkpoint(lineages(tables["hierarchy"]))
    marks = areas.unionByName(publications).filter("value is not null").distinct()
    counts = distinct_in_groups(lineage, marks).groupBy("node").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ("areas", "publications")])
    return lineage.join(counts, "node", "left").select(
        "tsn", *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in ("areas", "publications")])


def reviewer_groups(tables: Tables) -> DataFrame:
    """Per expert, ``group_id``: the smallest id among the experts that review mostly the same
    names, so that a colleague can take over. Experts who share no name with others are alone.
    Two experts are linked by the number of distinct names that both review."""
    experts = tables["experts"].select("expert_id")
    reviews = checkpoint(tables["reference_links"].filter(loosely_equals("doc_id_prefix", "EXP")).select(
        "tsn", F.col("documentation_id").alias("a")).filter("tsn is not null").distinct().join(
        experts.select(F.col("expert_id").alias("a")), "a", "left_semi"))
    shared = reviews.join(reviews.withColumnRenamed("a", "b"), "tsn").filter("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("weight"))
    found = communities(shared).select(F.col("node").alias("expert_id"), F.col("group").alias("group_id"))
    return experts.join(found, "expert_id", "left").select("expert_id", F.coalesce("group_id", "expert_id").alias("group_id"))
