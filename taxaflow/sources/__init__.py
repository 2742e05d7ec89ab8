"""Readers for a taxonomy snapshot: typed source tables, the hand-kept key list
and the release date encoded in a snapshot's folder name."""

from taxaflow.sources.snapshot import Snapshot, load_snapshot, scan_source_tables, read_table
from taxaflow.sources.keylist import scan_key_list
from taxaflow.sources.release import release_date_from_path, read_with_release_date

__all__ = ["Snapshot", "load_snapshot", "scan_source_tables", "read_table", "scan_key_list",
           "release_date_from_path", "read_with_release_date"]
