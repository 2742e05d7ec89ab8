"""Expressions over name records: shapes, name parts, codes and links."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from taxaflow import rules
from taxaflow.functions.text import ColumnOrName, _col, loosely_equals, strip_parentheses

UNINOMIAL, PLAIN, PARENTHESISED = "uninomial", "plain", "parenthesised"
NAME_SHAPES = (UNINOMIAL, PLAIN, PARENTHESISED)


def flag_provisional(uncertain_parent_ind: ColumnOrName) -> Column:
    """True when the placement under the parent is flagged uncertain ('Yes',
    loosely); anything else, NULL included, is false."""
    return F.coalesce(loosely_equals(uncertain_parent_ind, "Yes"), F.lit(False))


def route_name_shape(rank_id: ColumnOrName = "rank_id",
                     unit_name2: ColumnOrName = "unit_name2",
                     species_rank_id: int = rules.SPECIES_RANK_ID) -> Column:
    """'uninomial' above species rank; at species rank and below 'parenthesised'
    when the second name part is '(...)' and 'plain' otherwise. NULL when the rank
    is unknown, or a species-level name has no second part: such names fit no
    shape and are left out of the Name table."""
    rank, name2 = _col(rank_id), _col(unit_name2)
    enclosed = (F.length(name2) >= 2) & name2.startswith("(") & name2.endswith(")")
    return (F.when(rank < species_rank_id, F.lit(UNINOMIAL))
            .when((rank >= species_rank_id) & enclosed, F.lit(PARENTHESISED))
            .when((rank >= species_rank_id) & name2.isNotNull(), F.lit(PLAIN)))


def name_part_columns(shape: ColumnOrName = "shape") -> dict[str, Column]:
    """The five name parts by shape, over a row that carries ``complete_name`` and
    ``unit_name1``..``unit_name4``.

    uninomial: the complete name; plain: genus, specific and infraspecific
    epithet from name parts 1-3; parenthesised: genus, the bare subgenus, then
    name parts 3 and 4.
    """
    s = _col(shape)
    is_uni, is_plain, is_paren = s == UNINOMIAL, s == PLAIN, s == PARENTHESISED
    return {
        "uninomial": F.when(is_uni, F.col("complete_name")),
        "genus": F.when(is_plain | is_paren, F.col("unit_name1")),
        "infragenericEpithet": F.when(is_paren, strip_parentheses("unit_name2")),
        "specificEpithet": (F.when(is_plain, F.col("unit_name2"))
                            .when(is_paren, F.col("unit_name3"))),
        "infraspecificEpithet": (F.when(is_plain, F.col("unit_name3"))
                                 .when(is_paren, F.col("unit_name4"))),
    }


def nomenclatural_code(kingdom_id: ColumnOrName = "kingdom_id",
                       codes: dict[int, str] | None = None) -> Column:
    """The code that governs names of a kingdom; NULL for unknown kingdoms."""
    mapping = codes or rules.CODE_BY_KINGDOM
    k = _col(kingdom_id)
    expr = None
    for code in sorted(set(mapping.values())):
        ids = sorted(i for i, c in mapping.items() if c == code)
        cond = k.isin(*ids)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def record_link(tsn: ColumnOrName = "tsn", prefix: str = rules.RECORD_LINK_PREFIX) -> Column:
    """Address of a name's record page: the prefix, then the id in decimal."""
    return F.concat(F.lit(prefix), _col(tsn).cast("string"))


def synonym_id(tsn_accepted: ColumnOrName = "tsn_accepted", tsn: ColumnOrName = "tsn") -> Column:
    """Synonym key '<accepted id>-<synonym id>'."""
    return F.concat_ws("-", _col(tsn_accepted).cast("string"), _col(tsn).cast("string"))


def publication_year(date: ColumnOrName = "actual_pub_date") -> Column:
    """Calendar year of a publication date; NULL stays NULL."""
    return F.year(_col(date)).cast("int")
