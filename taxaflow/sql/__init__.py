"""DuckDB SQL that states, independently of Spark, what each job in
:mod:`taxaflow.jobs` returns over the source tables registered as views under
their own names. The test suite compares every job with its file here."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The SQL of ``name``; a ``{{other}}`` placeholder stands for the statement
    of another file, as a subquery."""
    text = (_HERE / f"{name}.sql").read_text()
    for other in names():
        token = "{{" + other + "}}"
        if token in text:
            text = text.replace(token, "(" + load(other) + ")")
    return text
