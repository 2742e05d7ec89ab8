"""Column expressions: pure functions from Columns to a Column, all built-in Spark
functions so that they stay inside whole-stage code generation."""

from taxaflow.functions.text import (
    comparison_key, loosely_equals, loosely_in, strip_parentheses,
    compose_scientific_name, normalize_rank,
)
from taxaflow.functions.names import (
    flag_provisional, route_name_shape, nomenclatural_code, record_link,
    synonym_id, publication_year, name_part_columns, NAME_SHAPES,
)

__all__ = [
    "comparison_key", "loosely_equals", "loosely_in", "strip_parentheses",
    "compose_scientific_name", "normalize_rank", "flag_provisional", "route_name_shape",
    "nomenclatural_code", "record_link", "synonym_id", "publication_year",
    "name_part_columns", "NAME_SHAPES",
]
