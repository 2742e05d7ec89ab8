"""Text comparison and rewriting expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comparison_key(text: ColumnOrName) -> Column:
    """The loose comparison key of the source's text collation: lower case with
    trailing spaces removed. Accents and leading spaces still count. Use it only
    to compare or group; output keeps the stored spelling."""
    return F.lower(F.rtrim(_col(text)))


def loosely_equals(text: ColumnOrName, value: str) -> Column:
    """``text = value`` under the loose collation; NULL when text is NULL."""
    return comparison_key(text) == F.lit(value.rstrip(" ").lower())


def loosely_in(text: ColumnOrName, values: Iterable[str]) -> Column:
    """``text IN (values)`` under the loose collation; NULL when text is NULL."""
    keys = sorted({v.rstrip(" ").lower() for v in values})
    return comparison_key(text).isin(*keys)


# The text from the first '(' that has a ')' at least two characters later, up to
# the last ')', is replaced by what lies between them.
_PARENTHESISED = r"(?s)\((.+)\)"


def strip_parentheses(text: ColumnOrName) -> Column:
    """'(Bus)' -> 'Bus'; greedy, so '(A) (B)' -> 'A) (B'. Text without such a pair,
    '()' included, is unchanged; NULL stays NULL."""
    return F.regexp_replace(_col(text), _PARENTHESISED, "$1")


def compose_scientific_name(*parts: ColumnOrName) -> Column:
    """The non-null parts joined by single spaces; '' when all are NULL."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def normalize_rank(rank_name: ColumnOrName) -> Column:
    """Rank names are published in lower case."""
    return F.lower(_col(rank_name))
