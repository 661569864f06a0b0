"""Apply column defaults to new rows and merge updates into existing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import timestamp_or_now
from tillworks.functions.rules import any_of, default_value
from tillworks.operators.requests import is_provided
from tillworks.schema import ENTITIES


def apply_defaults(df: DataFrame, name: str, as_of: datetime | None) -> DataFrame:
    """Add an entity's missing columns with their default values. Existing nulls are preserved."""
    entity = ENTITIES[name]
    unknown_columns = sorted(set(df.columns) - set(entity.columns))
    if unknown_columns:
        raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
    missing_fields = [field for field in entity.fields if field.name not in df.columns]
    defaults = {field.name: default_value(field, as_of) for field in missing_fields}
    return df.withColumns(defaults).select(entity.columns)


def _aggregate_updates(column: str) -> Column:
    """Aggregate a column's updates into the last request ID, last value and whether it varied."""
    set_at = F.when(is_provided(column), F.col("request_id"))
    value = F.when(is_provided(column), F.col(column))
    has_null_and_non_null = F.count(value).between(1, F.count(set_at) - 1)
    return F.struct(
        F.max(set_at).alias("set_at"),
        F.max_by(column, set_at).alias("value"),
        any_of([F.min(value) != F.max(value), has_null_and_non_null]).alias("varied"),
    )


def apply_updates(
    target_df: DataFrame,
    name: str,
    updates: DataFrame,
    columns: Sequence[str],
    as_of: datetime | None,
) -> DataFrame:
    """Merge updates into a table as if they were applied in `request_id` order.

    Each update has the table's key, `request_id`, the `columns`, and `given`, which lists the
    columns it sets. Updates are aggregated by key, so a row can have any number of them.

    A last-modified timestamp is refreshed only if a value actually changed, even temporarily:
    either the column was set to two different values or its final value differs from the original.

    The result has the extra columns `updated` and, for each of the columns, `<column>_set_at`.
    """
    entity = ENTITIES[name]
    update_summaries = updates.groupBy(entity.key).agg(
        *(_aggregate_updates(column).alias(f"_{column}") for column in columns)
    )
    new_values, change_conditions = {}, []
    for column in columns:
        summary = F.col(f"_{column}")
        new_values[column] = F.when(summary.set_at.isNull(), F.col(column)).otherwise(
            summary.value
        )
        new_values[f"{column}_set_at"] = summary.set_at
        change_conditions += [
            summary.varied,
            ~new_values[column].eqNullSafe(F.col(column)),
        ]
    new_values["updated"] = F.isnotnull(f"_{columns[0]}")
    for field in entity.fields:
        if field.refreshed_on_change and field.name not in columns:
            new_timestamp = F.when(any_of(change_conditions), timestamp_or_now(as_of))
            new_values[field.name] = new_timestamp.otherwise(F.col(field.name))
    joined_df = target_df.join(update_summaries, entity.key, "left")
    return joined_df.withColumns(new_values).drop(*update_summaries.columns[1:])
