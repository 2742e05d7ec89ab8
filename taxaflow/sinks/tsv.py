"""Tab-delimited text in the database batch-dump dialect the checklist package uses.

A header line of column names; one line per row with fields joined by single
tabs; no quoting. NULL is the word ``NULL``, an empty string an empty field,
booleans 1/0, dates YYYY-MM-DD and integers decimal. In text a backslash becomes
two backslashes, then tab, line feed and NUL become ``\\t``, ``\\n`` and ``\\0``;
a carriage return is kept as is. Files are UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, StringType, TimestampType

NULL_WORD = "NULL"

# (character, escaped form), applied in this order: the backslash first.
_ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\x00", "\\0"))


def escape_text(c: Column) -> Column:
    for raw, escaped in _ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def unescape_text(c: Column) -> Column:
    """Inverse of :func:`escape_text` for text read back from a dump.

    Splitting on escaped backslashes first keeps ``\\\\t`` (a backslash, then t)
    apart from ``\\t`` (a tab).
    """
    def unescape_piece(piece: Column) -> Column:
        for raw, escaped in _ESCAPES[1:]:
            piece = F.replace(piece, F.lit(escaped), F.lit(raw))
        return piece

    pieces = F.split(c, r"\\\\", -1)
    return F.when(c.isNull(), None).otherwise(
        F.array_join(F.transform(pieces, unescape_piece), "\\"))


def format_field(c: Column, dtype: DataType) -> Column:
    """One field's text, NULL written as the word NULL."""
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("1")).when(~c, F.lit("0"))
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, TimestampType):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, StringType):
        text = escape_text(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_WORD))


def tsv_lines(df: DataFrame, column: str = "line") -> DataFrame:
    """The body lines of ``df`` (no header), one string per row."""
    fields = [format_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias(column))


def header_line(df: DataFrame) -> str:
    return "\t".join(escape_header(f.name) for f in df.schema.fields)


def escape_header(name: str) -> str:
    for raw, escaped in _ESCAPES:
        name = name.replace(raw, escaped)
    return name


def export_tsv(df: DataFrame, path: str) -> str:
    """Write ``df`` as tab-delimited text files under the folder ``path``.

    The header is the first line of the first file by name: it is the only row
    of the first partition, ahead of the body's partitions, so the body is
    written in parallel. An earlier export at ``path`` is replaced.
    """
    spark = df.sparkSession
    header = spark.range(0, 1, 1, numPartitions=1).select(F.lit(header_line(df)).alias("line"))
    lines = header.union(tsv_lines(df))
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def read_lines(spark, path: str) -> DataFrame:
    """Lines of an exported folder, split on line feeds only."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
