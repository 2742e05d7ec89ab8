"""Typed access to the eleven source tables of one snapshot.

Tables are read by column name and cast to the declared types of
:mod:`taxaflow.schemas`; extra columns are ignored and a missing column is an
error. Reads are lazy, so column pruning and filters still reach the scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from taxaflow.schemas import SOURCE_TABLES, source_columns
from taxaflow.sinks.tsv import unescape_text

PARQUET_LAYOUT = "{root}/{table}.parquet"

# Tab-separated text dumps: one header line per file, LF line ends, no quoting,
# backslash escapes (so no raw NUL occurs in a line) and \N for NULL, in a
# single-byte encoding.
DUMP_OPTIONS = {
    "sep": "\t",
    "encoding": "ISO-8859-1",
    "nullValue": "\\N",
    "lineSep": "\n",
}

_LENIENT_TYPES = ("date", "timestamp", "timestamp_ntz")


def _typed_text(column: str, sql_type: str) -> Column:
    """One text-dump column, unescaped and cast to its declared type."""
    text = unescape_text(F.col(f"`{column}`"))
    if sql_type in _LENIENT_TYPES:
        # Zero or partial dates such as 1901-00-00 read as NULL.
        return text.try_cast(sql_type).alias(column)
    return text.cast(sql_type).alias(column)


def typed_columns(table: str, fmt: str = "parquet") -> list[Column]:
    """Select list that reads ``table``'s declared columns by name and type;
    text dumps are unescaped first."""
    columns = source_columns(table)
    if fmt == "parquet":
        return [F.col(f"`{name}`").cast(sql_type).alias(name) for name, sql_type in columns]
    return [_typed_text(name, sql_type) for name, sql_type in columns]


def parquet_casts(table: str) -> list[str]:
    """The Parquet select list as SQL, parsed in one call."""
    return [f"CAST(`{name}` AS {sql_type}) AS `{name}`" for name, sql_type in source_columns(table)]


def _read_dump(spark: SparkSession, path: str, table: str | None = None,
               **options: str) -> DataFrame:
    """Untyped, still-escaped text columns of a dump, NULL tokens resolved.

    Lines are read whole (NUL cannot occur in a line, so it serves as the
    reader's separator) and split on the field separator here: a generic CSV
    reader would turn empty fields into NULL. With ``header="false"`` (dumps
    written without a header line) the columns are the table's declared ones,
    in declared order.
    """
    opts = {**DUMP_OPTIONS, **options}
    sep, null_token = opts["sep"], opts["nullValue"]
    has_header = str(opts.get("header", "true")).lower() != "false"
    common = {"encoding": opts["encoding"], "lineSep": opts["lineSep"], "quote": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if has_header:
        names = spark.read.options(**common, sep=sep, header="true").csv(path).columns
    elif table is not None:
        names = [name for name, _ in source_columns(table)]
    else:
        raise ValueError("a dump without a header needs its table name")
    lines = spark.read.options(**common, sep="\u0000", header="false").csv(path)
    line = F.coalesce(F.col("_c0"), F.lit(""))
    fields = F.split(line, re.escape(sep), -1)
    body = lines.filter(line != sep.join(names)) if has_header else lines
    return body.select([F.when(fields[i] == null_token, None).otherwise(fields[i]).alias(name)
                        for i, name in enumerate(names)])


def raw_reader(spark: SparkSession, path: str, fmt: str = "parquet", table: str | None = None,
               **options: str) -> DataFrame:
    """The untyped file scan behind :func:`read_table`."""
    if fmt == "parquet":
        return spark.read.options(**options).parquet(path)
    if fmt == "dump":
        return _read_dump(spark, path, table, **options)
    raise ValueError(f"unknown source format {fmt!r}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """One source table at ``path`` as a typed DataFrame.

    ``fmt`` is ``parquet`` or ``dump`` (tab-separated text, see DUMP_OPTIONS;
    ``options`` override them, e.g. ``encoding="windows-1252"``).
    """
    raw = raw_reader(spark, path, fmt, table, **options)
    if fmt == "parquet":
        return raw.selectExpr(*parquet_casts(table))
    return raw.select(typed_columns(table, fmt))


class Snapshot(Mapping):
    """The source tables of one snapshot, read on first access.

    ``layout`` maps a table name to its path; the default is
    ``<root>/<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 layout: str | None = None, tables: Iterable[str] = SOURCE_TABLES,
                 **options: str):
        self.spark, self.root, self.fmt, self.options = spark, root.rstrip("/"), fmt, options
        self.layout = layout or (PARQUET_LAYOUT if fmt == "parquet" else "{root}/{table}")
        self.names = tuple(tables)
        self._frames: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root, table=table)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.names:
            raise KeyError(table)
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.path(table), table, self.fmt,
                                             **self.options)
        return self._frames[table]

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)


def load_snapshot(spark: SparkSession, root: str, fmt: str = "parquet",
                  layout: str | None = None, **options: str) -> Snapshot:
    """All source tables of the snapshot under ``root``, typed and lazily read."""
    return Snapshot(spark, root, fmt, layout, **options)


#: Tables that a snapshot folder can also hold as they were in the release before.
EARLIER_TABLES = ("taxonomic_units", "hierarchy", "reference_links", "publications", "synonym_links")


def load_earlier(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The release before the one under ``root``: ``earlier_<table>.parquet`` for each of
    EARLIER_TABLES; the other tables are those of the release itself."""
    snapshot = load_snapshot(spark, root)
    return {table: read_table(spark, f"{snapshot.root}/earlier_{table}.parquet", table) if table in EARLIER_TABLES
            else snapshot[table] for table in snapshot}


def scan_source_tables(spark: SparkSession, root: str, fmt: str = "dump",
                       layout: str | None = None, **options: str) -> dict[str, DataFrame]:
    """Every source table of a snapshot as a typed relation.

    The default reads tab-separated latin1 text dumps, one folder per table.
    """
    snap = Snapshot(spark, root, fmt, layout, **options)
    return {name: snap[name] for name in snap}
