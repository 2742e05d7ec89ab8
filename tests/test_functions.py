"""Column functions on small made-up rows, edge cases included."""

from __future__ import annotations

import datetime as dt

import pytest

from taxaflow import functions as tf
from taxaflow import rules
from taxaflow.operators.filters import (
    drop_artifact_names, filter_accepted_usage, filter_synonym_reasons,
)
from taxaflow.operators.vernaculars import distinct_vernaculars


def one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("text, expected", [
    ("(Bus)", "Bus"), ("(A) (B)", "A) (B"), ("x(a)y", "xay"), ("()(a)", ")(a"),
    ("Bus", "Bus"), ("()", "()"), ("(", "("), ("(Bus) ", "Bus "), (None, None),
    ("(a\nb)", "a\nb"),
])
def test_strip_parentheses(spark, text, expected):
    df = one_column(spark, [text])
    assert df.select(tf.strip_parentheses("v")).first()[0] == expected


def test_comparison_key_ignores_case_and_trailing_spaces_only(spark):
    df = one_column(spark, ["Yes", "yes ", "YES  ", " yes", "yes\t", None])
    got = [r[0] for r in df.select(tf.loosely_equals("v", "Yes")).collect()]
    assert got == [True, True, True, False, False, None]


def test_flag_provisional(spark):
    df = one_column(spark, ["Yes", "yes ", "YES", "No", "", " yes", "maybe", None])
    got = [r[0] for r in df.select(tf.flag_provisional("v")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_route_name_shape(spark):
    rows = [(180, None), (219, "(x)"), (220, "(Bus)"), (220, "(Bus) "), (220, "()"),
            (220, "("), (220, "bus"), (230, None), (None, "bus"), (220, "")]
    df = spark.createDataFrame(rows, "rank_id INT, unit_name2 STRING")
    got = [r[0] for r in df.select(tf.route_name_shape("rank_id", "unit_name2")).collect()]
    assert got == ["uninomial", "uninomial", "parenthesised", "plain", "parenthesised",
                   "plain", "plain", None, None, "plain"]


def test_nomenclatural_code(spark):
    df = one_column(spark, [1, 2, 3, 4, 5, 6, 7, 8, 0, None], "v INT")
    got = [r[0] for r in df.select(tf.nomenclatural_code("v")).collect()]
    assert got == ["bacterial", "zoological", "botanical", "botanical", "zoological",
                   "botanical", "bacterial", None, None, None]


def test_record_link_and_synonym_id(spark):
    df = spark.createDataFrame([(3, 7)], "tsn_accepted BIGINT, tsn BIGINT")
    row = df.select(tf.record_link("tsn"), tf.synonym_id("tsn_accepted", "tsn")).first()
    assert row[0] == rules.RECORD_LINK_PREFIX + "7" and row[1] == "3-7"


def test_compose_scientific_name_skips_nulls(spark):
    df = spark.createDataFrame([("Aus", None, "cus", None), (None, None, None, None)],
                               "a STRING, b STRING, c STRING, d STRING")
    got = [r[0] for r in df.select(tf.compose_scientific_name("a", "b", "c", "d")).collect()]
    assert got == ["Aus cus", ""]


def test_artifact_and_synonym_filters_differ_on_null(spark):
    reasons = ["junior synonym", "Database Artifact ", "unavailable, database artifact",
               None, " database artifact"]
    df = spark.createDataFrame(list(enumerate(reasons)), "tsn BIGINT, unaccept_reason STRING")
    kept = sorted(r.tsn for r in drop_artifact_names(df).collect())
    synonyms = sorted(r.tsn for r in filter_synonym_reasons(df).collect())
    assert kept == [0, 3, 4]
    assert synonyms == [0, 4]


def test_accepted_usage(spark):
    usages = ["valid", "Valid", "accepted ", "invalid", "not accepted", " valid", None]
    df = spark.createDataFrame(list(enumerate(usages)), "tsn BIGINT, name_usage STRING")
    assert sorted(r.tsn for r in filter_accepted_usage(df).collect()) == [0, 1, 2]


def test_distinct_vernaculars_keeps_smallest_spelling(spark):
    # Made-up common names: case and trailing-space variants, an accent, a leading space.
    rows = [(1, "red aus", "English"), (1, "Red Aus", "english"), (1, "red aus ", "English"),
            (1, "aus doré", "French"), (1, "aus dore", "French"), (1, " red aus", "English"),
            (2, "red aus", "English")]
    df = spark.createDataFrame(rows, "tsn BIGINT, vernacular_name STRING, language STRING")
    got = sorted(tuple(r) for r in distinct_vernaculars(df).collect())
    assert got == [(1, " red aus", "English"), (1, "Red Aus", "english"),
                   (1, "aus dore", "French"), (1, "aus doré", "French"),
                   (2, "red aus", "English")]


def test_publication_year(spark):
    df = spark.createDataFrame([(dt.date(1758, 1, 1),), (None,)], "d DATE")
    years = df.select(tf.publication_year("d").alias("y"))
    assert [r.y for r in years.collect()] == [1758, None]
    assert years.schema["y"].dataType.simpleString() == "int"


def test_duplicate_experts_groups_trimmed_case_free_names(spark):
    from taxaflow.plans.quality import duplicate_experts
    from tests.edge_snapshot import make_table
    # Made-up expert names: one person under three ids, another under one.
    experts = make_table(spark, "experts", [
        dict(expert_id=1, expert_id_prefix="EXP", expert="Zed, A."),
        dict(expert_id=2, expert_id_prefix="EXP", expert=" zed, a. "),
        dict(expert_id=3, expert_id_prefix="EXP", expert="ZED, A."),
        dict(expert_id=4, expert_id_prefix="EXP", expert="Roe, B."),
    ])
    got = [tuple(r) for r in duplicate_experts({"experts": experts}).collect()]
    assert got == [("zed, a.", 3, [1, 2, 3])]


def test_duplicate_author_strings_ignore_stray_spaces_only(spark):
    from taxaflow.plans.quality import duplicate_author_strings
    from tests.edge_snapshot import make_table
    # Made-up authorships: ids 1, 2 and 5 differ in stray spaces, 3 and 4 in more.
    texts = {5: "Aus , 1901 ", 1: "Aus, 1901", 2: "Aus  , 1901", 3: " Aus, 1901", 4: "aus, 1901"}
    authors = make_table(spark, "taxon_authors_lkp", [
        dict(taxon_author_id=i, taxon_author=text, kingdom_id=i) for i, text in texts.items()])
    got = [tuple(r) for r in duplicate_author_strings({"taxon_authors_lkp": authors}).collect()]
    assert got == [("Aus, 1901", [1, 2, 5])]


def test_checklist_tables_have_declared_column_types(spark):
    from taxaflow.plans.checklist import BUILDERS
    from taxaflow.schemas import SOURCE_TABLES, output_columns
    from tests.edge_snapshot import make_table
    tables = {name: make_table(spark, name, []) for name in SOURCE_TABLES}
    for name, build in BUILDERS.items():
        declared = ", ".join(f"{column} {kind}" for column, kind in output_columns(name))
        assert build(tables).dtypes == spark.createDataFrame([], declared).dtypes, name
