"""DuckDB reference implementations that the tests compare against the built-in queries.

They are stored in the `sql` directory next to each query's code and favour clarity over
scalability. An `-- include name` line expands to the shared SQL in `sql/steps/name.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tillworks.catalog import QUERY_PACKAGES


def _read_sql_files(subdir: str) -> dict[str, str]:
    sql_dirs = [files("tillworks") / package / subdir for package in QUERY_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def load_crosscheck_sql() -> dict[str, str]:
    """Load the reference SQL by query name. It reads views named after the landing tables."""
    fragments = _read_sql_files("sql/steps")
    return {
        name: re.sub(
            r"-- include (\w+)", lambda match: fragments[match[1]].strip(), statement
        )
        for name, statement in sorted(_read_sql_files("sql").items())
    }
