"""Per-name summaries of reference links: reviewers, cited publications and the
original-description flags.

All of them group links by ``tsn`` once. Ordered concatenation keeps one entry
per link row; the first-link pick is a ``min`` over an ordering struct, which
aggregates partially on the map side, so a name with very many links does not
land whole in one task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from taxaflow.functions.text import comparison_key, loosely_equals
from taxaflow.operators.lookups import expert_lookup


def _ordered_join(value_sql: str, order_sql: str) -> Column:
    """Values joined by ',' in ascending order of ``order_sql``; NULLs skipped; NULL
    when no value is left."""
    return F.expr(f"listagg({value_sql}, ',') WITHIN GROUP (ORDER BY {order_sql})")


def agg_scrutinizers(links: DataFrame, experts: DataFrame) -> DataFrame:
    """Per name with expert links to known experts: ``scrutinizer``, the experts'
    names as stored, joined by ',' in document-id order, one entry per link."""
    exp = links.filter(loosely_equals("doc_id_prefix", "EXP")).select("tsn", "documentation_id")
    lookup = expert_lookup(experts)
    joined = exp.join(lookup, exp.documentation_id == lookup.expert_id, "inner")
    return joined.groupBy("tsn").agg(
        _ordered_join("expert", "documentation_id").alias("scrutinizer"))


def agg_reference_ids(links: DataFrame) -> DataFrame:
    """Per name with publication links: ``referenceID``, the publication ids in
    ascending numeric order joined by ',', repeats kept, unchecked."""
    pub = links.filter(loosely_equals("doc_id_prefix", "PUB")).select("tsn", "documentation_id")
    return pub.groupBy("tsn").agg(
        _ordered_join("CAST(documentation_id AS STRING)", "documentation_id").alias("referenceID"))


def _with_experts(links: DataFrame, experts: DataFrame) -> DataFrame:
    """Links with ``_kind`` (loose prefix) and ``expert``, NULL for other links and
    unknown experts. One scan serves both kinds: links without an expert are keyed
    by name, so that a shuffle spreads them and never gathers one publication's."""
    keyed = links.withColumn("_kind", comparison_key("doc_id_prefix"))
    by_expert = F.coalesce(F.col("_kind") == "exp", F.lit(False))
    lookup = expert_lookup(experts)
    key = F.when(by_expert, F.col("documentation_id")).otherwise(F.col("tsn"))
    return keyed.join(lookup, (key == lookup.expert_id) & by_expert, "left").drop("expert_id")


_SCRUTINIZER = ("CASE WHEN _kind = 'exp' THEN expert END", "documentation_id")
_REFERENCE_IDS = ("CASE WHEN _kind = 'pub' THEN CAST(documentation_id AS STRING) END",
                  "documentation_id")


def taxon_link_summary(links: DataFrame, experts: DataFrame) -> DataFrame:
    """``scrutinizer`` and ``referenceID`` per name in a single grouping over the
    expert and publication links."""
    useful = links.select("tsn", "doc_id_prefix", "documentation_id").filter(
        comparison_key("doc_id_prefix").isin("exp", "pub"))
    rows = _with_experts(useful, experts)
    return rows.groupBy("tsn").agg(_ordered_join(*_SCRUTINIZER).alias("scrutinizer"),
                                   _ordered_join(*_REFERENCE_IDS).alias("referenceID"))


def link_summary(links: DataFrame, experts: DataFrame) -> DataFrame:
    """Everything the checklist needs from the links, per name, in one pass:
    ``scrutinizer``, ``referenceID``, ``original`` and ``publishedInID``. The
    conversion job computes it once for both the Taxon and the Name table."""
    rows = _with_experts(links.select("tsn", "doc_id_prefix", "documentation_id",
                                      "original_desc_ind"), experts)
    flagged_pub = (F.col("_kind") == "pub") & loosely_equals("original_desc_ind", "Y")
    return rows.groupBy("tsn").agg(
        _ordered_join(*_SCRUTINIZER).alias("scrutinizer"),
        _ordered_join(*_REFERENCE_IDS).alias("referenceID"),
        F.min(_first_link_key()).getField("is_original").alias("original"),
        F.min(F.when(flagged_pub, F.col("documentation_id"))).alias("publishedInID"))


def _first_link_key() -> Column:
    """Ordering of a name's links: prefix, document id, then flag, texts compared
    loosely, all ascending with NULLs last; the last field is the answer."""
    prefix, flag = comparison_key("doc_id_prefix"), comparison_key("original_desc_ind")
    doc = F.col("documentation_id")
    return F.struct(prefix.isNull(), prefix, doc.isNull(), doc, flag.isNull(), flag,
                    F.coalesce(flag == "y", F.lit(False)).alias("is_original"))


def name_link_summary(links: DataFrame) -> DataFrame:
    """``original`` and ``publishedInID`` per linked name, in one grouping.

    original: the first link, of any prefix, holds the original description.
    publishedInID: the smallest id among PUB links flagged Y. The two are
    independent and may disagree.
    """
    flagged_pub = loosely_equals("doc_id_prefix", "PUB") & loosely_equals("original_desc_ind", "Y")
    return links.groupBy("tsn").agg(
        F.min(_first_link_key()).getField("is_original").alias("original"),
        F.min(F.when(flagged_pub, F.col("documentation_id"))).alias("publishedInID"))


def first_link_original(units: DataFrame, links: DataFrame) -> DataFrame:
    """Per unit: ``original`` from its first link; false without links."""
    first = links.groupBy("tsn").agg(
        F.min(_first_link_key()).getField("is_original").alias("original"))
    return (units.select("tsn").join(first, "tsn", "left")
            .select("tsn", F.coalesce("original", F.lit(False)).alias("original")))


def first_original_publication(units: DataFrame, links: DataFrame) -> DataFrame:
    """Per unit: ``publishedInID``, the smallest PUB id flagged Y, or NULL."""
    flagged_pub = loosely_equals("doc_id_prefix", "PUB") & loosely_equals("original_desc_ind", "Y")
    firsts = (links.filter(flagged_pub).groupBy("tsn")
              .agg(F.min("documentation_id").alias("publishedInID")))
    return units.select("tsn").join(firsts, "tsn", "left")
