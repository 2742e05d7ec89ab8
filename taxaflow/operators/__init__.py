"""DataFrame operators: each takes and returns DataFrames and adds one step of the
conversion (a filter, a lookup join, a per-name aggregation or a rewrite)."""
