"""Reports that walk the taxonomic tree's parent pointers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from taxaflow import rules
from taxaflow.operators import tree

Tables = Mapping[str, DataFrame]


def taxon_depth(tables: Tables) -> DataFrame:
    """Per tree node: its depth and the root its walk stops at (NULL in cycles)."""
    return tree.depth_and_root(tables["hierarchy"])


def classification_paths(tables: Tables,
                         ranks=rules.CLASSIFICATION_RANKS) -> DataFrame:
    """Per tree node: the nearest kingdom, phylum, class, order, family and genus
    on its path, itself included."""
    return tree.nearest_ranked_ancestors(tables["hierarchy"], tables["taxonomic_units"], ranks)


def descendant_counts(tables: Tables) -> DataFrame:
    """Per tree node: how many other nodes descend from it."""
    return tree.descendant_counts(tables["hierarchy"])


def hierarchy_cycles(tables: Tables) -> DataFrame:
    """Tree nodes on a parent cycle, with the cycle's length."""
    return tree.cycle_members(tables["hierarchy"])


def tree_summary(tables: Tables, ranks=rules.CLASSIFICATION_RANKS) -> DataFrame:
    """Per tree node, from one walk: depth, root, nearest kingdom to genus,
    descendants and the length of the cycle it lies on."""
    return tree.tree_summary(tables["hierarchy"], tables["taxonomic_units"], ranks)
