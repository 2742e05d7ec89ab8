"""Sources and sinks: exact bytes out, typed rows in, reruns that replace."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import DataFrame

from taxaflow.operators.checks import key_violations
from taxaflow.plans import checklist
from taxaflow.plans.convert import convert_checklist
from taxaflow.sinks.tsv import export_tsv, read_lines
from taxaflow.sources.keylist import scan_key_list
from taxaflow.sources.release import release_date_from_path
from taxaflow.sources.snapshot import read_table
from tests.edge_snapshot import edge_snapshot


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="taxaflow-io-")


def text_of_folder(folder: str) -> str:
    parts = sorted(p for p in glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_reference_tsv_bytes(spark):
    tables = edge_snapshot(spark)
    out = os.path.join(fresh_dir(), "Reference")
    export_tsv(checklist.build_reference(tables).repartition(3), out)
    text = text_of_folder(out)
    lines = text.split("\n")
    assert lines[0] == "ID\tcitation\tauthor\ttitle\tyear\tsource\tdetails\tremarks"
    first_file = sorted(glob.glob(os.path.join(out, "part-*")))[0]
    assert open(first_file, encoding="utf-8").readline().startswith("ID\tcitation")
    assert text.endswith("\n")
    assert sorted(lines[1:-1]) == sorted([
        "9\tNULL\tRoe\tA\\tB\t1900\tJournal\tNULL\tx\\ny",
        "10\tNULL\tPoe\tC\tNULL\tJournal\tNULL\t"])


def test_taxon_tsv_booleans_dates_and_header_first(spark):
    tables = edge_snapshot(spark)
    out = os.path.join(fresh_dir(), "Taxon")
    export_tsv(checklist.build_taxon(tables), out)
    lines = text_of_folder(out).split("\n")
    assert lines[0].startswith("ID\tparentID\tnameID\tprovisional")
    row3 = [line for line in lines if line.startswith("3\t")][0].split("\t")
    assert row3[3] == "1" and row3[4] == "Zed,Abe" and row3[5] == "2020-01-02"
    assert row3[7] == "0" and row3[9] == "NULL"


def test_escaping_round_trip_and_carriage_return(spark):
    # Made-up text with every character the dialect escapes, plus a carriage return.
    values = ["back\\slash", "tab\there", "line\nfeed", "nul\x00byte", "cr\rkept", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id BIGINT, text STRING")
    out = os.path.join(fresh_dir(), "t")
    export_tsv(df, out)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    body = "".join(open(file, encoding="utf-8", newline="").read() for file in files).split("\n")
    assert body[0] == "id\ttext"
    got = dict(line.split("\t", 1) for line in body[1:-1])
    assert got == {"0": "back\\\\slash", "1": "tab\\there", "2": "line\\nfeed",
                   "3": "nul\\0byte", "4": "cr\rkept", "5": "", "6": "NULL"}
    assert read_lines(spark, out).count() == len(values) + 1


def test_export_replaces_previous_run(spark):
    out = os.path.join(fresh_dir(), "t")
    export_tsv(spark.range(10).withColumnRenamed("id", "n"), out)
    export_tsv(spark.range(3).withColumnRenamed("id", "n"), out)
    assert sorted(text_of_folder(out).split("\n")[1:-1]) == ["0", "1", "2"]


def test_key_list_skips_header_and_blank_lines(spark):
    folder = fresh_dir()
    path = os.path.join(folder, "ids.tsv")
    with open(path, "w") as fh:
        fh.write("tsn\n4\n70\n4\n\n")
    rows = sorted(r.tsn for r in scan_key_list(spark, path).collect())
    assert rows == [4, 4, 70]


@pytest.mark.parametrize("line", ["four", "tsn", '"5"', "5\t6", "5 "])
def test_key_list_fails_on_other_lines(spark, line):
    path = os.path.join(fresh_dir(), "ids.tsv")
    with open(path, "w") as fh:
        fh.write(f"tsn\n4\n{line}\n7\n")
    for read in (DataFrame.collect, DataFrame.count):
        with pytest.raises(Exception, match="not an integer id"):
            read(scan_key_list(spark, path))


def test_key_list_of_several_files_skips_each_header(spark):
    folder = fresh_dir()
    for name, text in (("a", "tsn\n1\n\n2\n"), ("b", "tsn\n"), ("c", ""), ("d", "tsn\n3")):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    assert sorted(r.tsn for r in scan_key_list(spark, folder).collect()) == [1, 2, 3]


def test_key_violations_reports_null_and_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,), (3,), (3,)], "tsn BIGINT")
    got = sorted((r.tsn if r.tsn is not None else -1, r.n)
                 for r in key_violations(df, ["tsn"]).collect())
    assert got == [(-1, 1), (2, 2), (3, 3)]


def test_latin1_dump_reader(spark):
    folder = os.path.join(fresh_dir(), "publications")
    os.makedirs(folder)
    # A made-up two-row dump in latin1: escapes, \N, an empty field and a zero date.
    header = ("publication_id\tpub_id_prefix\treference_author\ttitle\tpublication_name\t"
              "listed_pub_date\tactual_pub_date\tpublisher\tpub_place\tpages\tpub_comment\t"
              "update_date\textra\n")
    rows = ("1\tPUB\tMüller\tA\\tB\\\\t\tJ\t\\N\t1901-00-00\t\\N\t\\N\t\\N\t\t2020-01-02\tx\n"
            "2\tPUB\t\\N\tC\\nD\tJ\t\\N\t1950-06-15\t\\N\t\\N\t\\N\t\\N\t\\N\ty\n")
    with open(os.path.join(folder, "part-0.tsv"), "wb") as fh:
        fh.write((header + rows).encode("latin-1"))
    got = {r.publication_id: r for r in read_table(spark, folder, "publications", "dump").collect()}
    assert got[1].reference_author == "Müller"
    assert got[1].title == "A\tB\\t"
    assert got[1].actual_pub_date is None
    assert got[1].pub_comment == ""
    assert got[1].update_date == dt.date(2020, 1, 2)
    assert got[2].reference_author is None and got[2].title == "C\nD"
    assert got[2].actual_pub_date == dt.date(1950, 6, 15)


def test_release_date_from_path(spark):
    paths = ["file:/data/itisMySQL031526/units/part-0.parquet",
             "file:/data/itisMySQL131526/units/part-0.parquet",
             "file:/data/itisMySQL0315267/part-0.parquet",
             "file:/data/other/part-0.parquet",
             "file:/data/itisMySQL022926/part-0.parquet",
             "file:/data/itisMySQL022928/part-0.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "path STRING")
    got = [r.d for r in df.select(release_date_from_path("path").alias("d")).collect()]
    assert got == [dt.date(2026, 3, 15), None, None, None, None, dt.date(2028, 2, 29)]


def test_convert_checklist_rerun_replaces_outputs(spark):
    tables = edge_snapshot(spark)
    out = fresh_dir()
    first = sorted(tuple(r) for r in convert_checklist(tables, out).collect())
    assert first == sorted([("Taxon", 6), ("Name", 10), ("Synonym", 1), ("Distribution", 2),
                            ("VernacularName", 3), ("Reference", 2)])
    second = sorted(tuple(r) for r in convert_checklist(tables, out).collect())
    assert second == first
    assert spark.read.parquet(os.path.join(out, "Taxon")).count() == 6
    lines = read_lines(spark, os.path.join(out, "tsv", "Name")).count()
    assert lines == 11
    report = spark.read.parquet(os.path.join(out, "key_violations"))
    assert [tuple(r) for r in report.collect()] == [(None, 1)]
    assert set(os.listdir(out)) == {"Taxon", "Name", "Synonym", "Distribution",
                                    "VernacularName", "Reference", "tsv", "key_violations"}


def test_headerless_dump_uses_declared_order(spark):
    folder = os.path.join(fresh_dir(), "hierarchy")
    os.makedirs(folder)
    # A made-up dump without a header line, in the declared column order.
    with open(os.path.join(folder, "part-0.tsv"), "wb") as fh:
        fh.write("1\t0\n2\t1\n3\t\\N\n".encode("latin-1"))
    got = sorted(tuple(r) for r in
                 read_table(spark, folder, "hierarchy", "dump", header="false").collect())
    assert got == [(1, 0), (2, 1), (3, None)]


@pytest.mark.parametrize("line", ["four", '"5"', '""', "  "])
def test_key_list_fails_on_lines_that_are_not_ids(spark, tmp_path, line):
    path = tmp_path / "ids.tsv"
    path.write_text(f"tsn\n4\n\n{line}\n4\n")
    for read in (lambda ids: ids.collect(), lambda ids: ids.count()):
        with pytest.raises(Exception, match="not an integer id"):
            read(scan_key_list(spark, str(path)))
    path.write_text("tsn\n4\n\n-7\n4\n")
    assert [r.tsn for r in scan_key_list(spark, str(path)).collect()] == [4, -7, 4]
