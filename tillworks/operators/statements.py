"""Atomic bulk insert, update and delete: one invalid row fails the whole statement.

Each function validates first and returns changes that `publish` can write or `apply_changes` can
chain. For queues whose requests fail independently, see `inserts`, `updates` and `deletes`.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from datetime import datetime
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.rules import normalize_enum_value
from tillworks.operators.deletes import (
    find_restricted_keys,
    existing_keys,
    propagate_deletes,
)
from tillworks.operators.joins import union_all
from tillworks.operators.keys import next_key
from tillworks.operators.ordering import assign_keys
from tillworks.operators.rows import apply_defaults, apply_updates
from tillworks.operators.stock import deduct_stock
from tillworks.quality import checks
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.changes import Change, Changes
from tillworks.sources.scratch import materialize

MAX_EXAMPLES = 10


class ConstraintError(ValueError):
    """Raised when a statement would violate constraints. `violations` lists every violation."""

    def __init__(self, violations: DataFrame, examples: list):
        details = "; ".join(
            f"{row.table_name}.{row.column_name} breaks {row.rule} (key {row.row_key})"
            for row in examples
        )
        super().__init__(f"the statement changed nothing: {details}")
        self.violations = violations


def _raise_on_violations(*violation_dfs: DataFrame) -> None:
    violations = union_all(df.select(checks.VIOLATION_COLUMNS) for df in violation_dfs)
    examples = violations.take(MAX_EXAMPLES)
    if examples:
        raise ConstraintError(violations, examples)


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast the columns present in `df` to the entity's types and normalize enum values."""
    fields = [ENTITIES[name].field(column) for column in df.columns]
    if any(df.schema[field.name].dataType != field.type for field in fields):
        _raise_on_violations(checks.find_cast_violations(df, name))
    return df.withColumns(
        {
            field.name: normalize_enum_value(field, F.col(field.name).cast(field.type))
            for field in fields
        }
    )


def _find_key_violations(
    tables: Tables, name: str, df: DataFrame, full_table: DataFrame
) -> list[DataFrame]:
    """Find foreign key and unique constraint violations for the rows and columns in `df`."""
    entity, columns = ENTITIES[name], set(df.columns)
    violation_dfs = []
    foreign_keys = [fk for fk in entity.foreign_keys if fk.column in columns]
    if foreign_keys:
        violation_dfs.append(
            checks.check_foreign_keys(ChainMap({name: df}, tables), foreign_keys)
        )
    written_keys = df.select(F.col(entity.key).alias("row_key"))
    for unique_key in entity.unique:
        if columns & set(unique_key):
            duplicates = checks.find_unique_violations(full_table, name, unique_key)
            violation_dfs.append(duplicates.join(written_keys, "row_key", "left_semi"))
    return violation_dfs


def append_rows(
    tables: Tables,
    name: str,
    df: DataFrame,
    as_of: datetime | None,
    order_by: Sequence[str] | None = None,
) -> Changes:
    """Insert rows, using defaults for omitted columns. Inserting order lines also deducts stock.

    If `df` has no key column, keys are generated in `order_by` order. `order_by` may include extra
    columns that are not stored, and defaults to all input columns.
    """
    entity, target_df = ENTITIES[name], tables[name]
    has_explicit_key = entity.key in df.columns or not entity.generates_key
    if has_explicit_key:
        df = materialize(df)
    else:
        df = assign_keys(df, entity.key, order_by or df.columns, next_key(tables, name))
    df = df.drop(*(column for column in order_by or () if column not in entity.columns))
    df = _cast_to_schema(apply_defaults(df, name, as_of), name)
    violation_dfs = [checks.find_value_violations(df, name, inserting=True)]
    violation_dfs += _find_key_violations(tables, name, df, target_df.unionByName(df))
    if has_explicit_key:
        conflicting_df = target_df.join(df.select(entity.key), entity.key, "left_semi")
        violation_dfs.append(
            checks.check_primary_keys({name: conflicting_df.unionByName(df)})
        )
    _raise_on_violations(*violation_dfs)
    changes = {name: Change(df)}
    if name == "order_items":
        changes |= deduct_stock(tables, df, as_of)
    return changes


def insert_select(
    tables: Tables, name: str, query: str, as_of: datetime | None
) -> Changes:
    """Insert the result of a Spark SQL query that uses table placeholders such as `{products}`."""
    referenced_tables = {table for _, table, _, _ in Formatter().parse(query) if table}
    df = tables[name].sparkSession.sql(
        query, **{table: tables[table] for table in referenced_tables}
    )
    return append_rows(tables, name, df, as_of)


def update_rows(
    tables: Tables, name: str, source_df: DataFrame, as_of: datetime | None
) -> Changes:
    """Update rows by key with the values in `source_df`. Unmatched keys are ignored.

    Each key may appear only once. A last-modified timestamp is refreshed only if a value changes.
    """
    entity, target_df = ENTITIES[name], tables[name]
    columns = [column for column in source_df.columns if column != entity.key]
    source_df = _cast_to_schema(source_df, name)
    source_df = materialize(
        source_df.join(target_df.select(entity.key), entity.key, "left_semi")
    )
    updates = source_df.withColumns({"request_id": F.lit(0), "given": F.lit(columns)})
    merged_df = apply_updates(target_df, name, updates, columns, as_of).select(
        *target_df.columns, "updated"
    )
    violation_dfs = [
        checks.find_value_violations(source_df, name),
        checks.check_primary_keys({name: source_df}),
    ]
    # Tables keyed by their parent have no other key to check, and the primary key is never updated.
    if entity.generates_key:
        violation_dfs += _find_key_violations(tables, name, source_df, merged_df)
    _raise_on_violations(*violation_dfs)
    return {name: Change.from_marked(merged_df, entity.key, "updated")}


def delete_rows(tables: Tables, name: str, keys_df: DataFrame) -> Changes:
    """Delete rows and cascade the deletes, failing if a foreign key restricts any of them."""
    key_col = ENTITIES[name].key
    restricted_keys = find_restricted_keys(tables, name, keys_df)
    _raise_on_violations(
        restricted_keys.select(*checks.finding(name, "restrict", key_col))
    )
    return propagate_deletes(
        tables, {name: materialize(existing_keys(tables, name, keys_df))}
    ).changes
