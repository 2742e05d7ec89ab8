"""Writers for checklist tables: Parquet tables and tab-delimited text."""

from taxaflow.sinks.tsv import escape_text, format_field, tsv_lines, export_tsv, unescape_text
from taxaflow.sinks.tables import materialize_table

__all__ = ["escape_text", "format_field", "tsv_lines", "export_tsv", "unescape_text",
           "materialize_table"]
