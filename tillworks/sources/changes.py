"""Storage-independent descriptions of the changes a job makes to its tables."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.operators.joins import splittable_join
from tillworks.schema import Tables
from tillworks.sources.layout import Layout


@dataclass(frozen=True)
class Change:
    """Rows to insert into and delete from a table.

    Without a `key`, the change is an append. With one, existing rows matching the keys in `removed`
    are deleted first. If `removed` is None, the keys in `added` are used, making it an upsert.
    `layout` is used if the table doesn't exist yet. `result` is the full table after the change,
    if the job already has it.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None
    key: Sequence[str] = ()
    layout: Layout | None = None
    result: DataFrame | None = None

    @classmethod
    def from_marked(cls, df: DataFrame, key: str, flag_col: str) -> Change:
        """Build an upsert from the final table `df`, where `flag_col` marks new or updated rows."""
        return cls(
            df.where(flag_col).drop(flag_col), key=[key], result=df.drop(flag_col)
        )

    def applied_to(self, df: DataFrame | None) -> DataFrame:
        """Return the full table with this change applied."""
        if self.result is not None:
            return self.result
        if df is None:
            return self.added
        if self.key:
            deletes_df = self.added if self.removed is None else self.removed
            df = splittable_join(
                df, deletes_df.select(*self.key), self.key, "left_anti"
            )
        return df if self.added is None else df.unionByName(self.added)


# Table name -> an incremental change, or a DataFrame that overwrites the table.
Changes = dict[str, Change | DataFrame]


def apply_changes(tables: Tables, changes: Changes) -> Tables:
    """Return the tables with the changes applied, without writing to storage."""
    updated_tables = {
        name: (
            change.applied_to(tables.get(name))
            if isinstance(change, Change)
            else change
        )
        for name, change in changes.items()
    }
    return ChainMap(updated_tables, tables)
