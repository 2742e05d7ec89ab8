"""Row filters over names and name-keyed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from taxaflow import rules
from taxaflow.functions.text import loosely_in


def is_artifact(reason: Column | str = "unaccept_reason",
                reasons: Iterable[str] = rules.ARTIFACT_REASONS) -> Column:
    """True for a database-artifact reason, false for others, NULL for NULL."""
    return loosely_in(reason, reasons)


def drop_artifact_names(names: DataFrame, reason: str = "unaccept_reason",
                        reasons: Iterable[str] = rules.ARTIFACT_REASONS) -> DataFrame:
    """Removes names marked as database artifacts; a name without a reason stays."""
    return names.filter(~F.coalesce(is_artifact(reason, reasons), F.lit(False)))


def filter_synonym_reasons(names: DataFrame, reason: str = "unaccept_reason",
                           reasons: Iterable[str] = rules.ARTIFACT_REASONS) -> DataFrame:
    """Keeps names with a stated reason that is no artifact. Unlike
    :func:`drop_artifact_names`, a NULL reason is dropped here."""
    return names.filter(~is_artifact(reason, reasons))


def is_accepted(usage: Column | str = "name_usage",
                usages: Iterable[str] = rules.ACCEPTED_USAGES) -> Column:
    return loosely_in(usage, usages)


def filter_accepted_usage(names: DataFrame, usage: str = "name_usage",
                          usages: Iterable[str] = rules.ACCEPTED_USAGES) -> DataFrame:
    """Keeps accepted names: usage valid or accepted, loosely."""
    return names.filter(is_accepted(usage, usages))


def exclude_ids(df: DataFrame, ids: Iterable[int] = rules.DISTRIBUTION_EXCLUDED_IDS,
                column: str = "tsn") -> DataFrame:
    """Drops rows whose id is listed."""
    listed = list(ids)
    return df.filter(~F.col(column).isin(*listed)) if listed else df


def restrict_to_units(df: DataFrame, units: DataFrame, key: str = "tsn") -> DataFrame:
    """Keeps rows of ``df`` whose ``key`` is the id of one of ``units``, taking
    no column from them; a semi join, so a repeated unit id cannot repeat rows."""
    return df.join(units.select(key), key, "left_semi")
