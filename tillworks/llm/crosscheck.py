"""Straightforward DuckDB reference implementations for a subset of the text queries."""

from __future__ import annotations

from importlib.resources import files


def statement(name: str) -> str:
    """Load the statement in `sql/<name>.sql`, which reads a view named `documents`."""
    return (files("tillworks.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
