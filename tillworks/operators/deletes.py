"""Delete rows and apply the ON DELETE actions of the foreign keys that reference them.

Only keys are propagated to child tables. They are materialized first so that Spark knows their size
and, when the key set is small, can filter large tables without shuffling them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.rules import any_of
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.requests import (
    DELETED,
    MISSING,
    REFUSED,
    ApplyResult,
    accepted,
    select_requests,
    settle,
)
from tillworks.schema import ENTITIES, Entity, OnDelete, Tables
from tillworks.session import run_concurrently
from tillworks.sources.changes import Change, Changes
from tillworks.sources.scratch import materialize

EFFECTS_TABLE = "delete_effects"

# Table name -> a DataFrame with the table's primary key as a column.
KeysByTable = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DeleteResult:
    """Table changes and an audit log with one record per row-level effect.

    `effects` has table_name, row_key, effect (`deleted` or `<column>_nulled`) and cause_key,
    which is the deleted parent's key, or the row's own key if it was deleted directly.
    """

    changes: Changes
    effects: DataFrame


def existing_keys(tables: Tables, name: str, keys: DataFrame) -> DataFrame:
    """Deduplicate `keys` and return those that exist in the table."""
    key = ENTITIES[name].key
    return tables[name].select(key).join(keys.select(key).distinct(), key, "left_semi")


def _restricting_tables(name: str) -> list[str]:
    foreign_keys = ENTITIES[name].dependants
    return [fk.child for fk in foreign_keys if fk.on_delete is OnDelete.RESTRICT]


def find_restricted_keys(tables: Tables, name: str, keys: DataFrame) -> DataFrame:
    """Return existing keys blocked by ON DELETE RESTRICT, with reference counts per child table."""
    key = ENTITIES[name].key
    child_tables = _restricting_tables(name)
    ref_counts = existing_keys(tables, name, keys)
    for child in child_tables:
        ref_counts = ref_counts.join(
            tables[child].groupBy(key).agg(F.count("*").alias(child)), key, "left"
        )
    return ref_counts.where(
        any_of(F.isnotnull(child) for child in child_tables)
    ).fillna(0)


def _referencing_columns(
    entity: Entity, delete_keys: KeysByTable, action: OnDelete
) -> dict[str, DataFrame]:
    """Map the entity's foreign key columns with this `action` to the parent keys being deleted."""
    return {
        fk.column: delete_keys[fk.parent]
        for fk in entity.foreign_keys
        if fk.on_delete is action and fk.parent in delete_keys
    }


def _delete_causes(
    entity: Entity, requested_keys: KeysByTable, delete_keys: KeysByTable
) -> dict[str, DataFrame]:
    """Map each column that can trigger a direct or cascading delete to the keys that trigger it."""
    causes = _referencing_columns(entity, delete_keys, OnDelete.CASCADE)
    if entity.name in requested_keys:
        direct = requested_keys[entity.name]
        cascaded = causes.get(entity.key)
        causes[entity.key] = (
            direct if cascaded is None else direct.union(cascaded).distinct()
        )
    return causes


def _is_matched(column: str) -> Column:
    return F.isnotnull(f"_{column}_hit")


def _flag_matches(df: DataFrame, keys_by_column: Mapping[str, DataFrame]) -> DataFrame:
    for column, keys in keys_by_column.items():
        df = df.join(keys.withColumn(f"_{column}_hit", F.lit(True)), column, "left")
    return df


def expand_cascade_keys(
    tables: Tables, requested_keys: KeysByTable
) -> dict[str, DataFrame]:
    """Extend the distinct `requested_keys` with cascaded keys of tables that have dependants."""
    delete_keys = dict(requested_keys)
    for name, entity in ENTITIES.items():
        if entity.dependants and _referencing_columns(
            entity, delete_keys, OnDelete.CASCADE
        ):
            causes = _delete_causes(entity, requested_keys, delete_keys)
            matched = _flag_matches(tables[name], causes).where(
                any_of(map(_is_matched, causes))
            )
            delete_keys[name] = materialize(matched.select(entity.key).distinct())
    return delete_keys


def nullify_references(df: DataFrame, name: str, delete_keys: KeysByTable) -> DataFrame:
    """Apply ON DELETE SET NULL to the entity's foreign keys that reference `delete_keys`."""
    set_null_keys = _referencing_columns(ENTITIES[name], delete_keys, OnDelete.SET_NULL)
    updates = {
        column: F.when(~_is_matched(column), F.col(column)) for column in set_null_keys
    }
    return _flag_matches(df, set_null_keys).withColumns(updates).select(df.columns)


def _effect_struct(name: str, effect: str, cause_column: str) -> Column:
    row_fields = f"'{name}' AS table_name, {ENTITIES[name].key} AS row_key"
    return F.expr(f"({row_fields}, '{effect}' AS effect, {cause_column} AS cause_key)")


def _build_effects(
    matched: DataFrame, name: str, causes: KeysByTable, set_null_keys: KeysByTable
) -> DataFrame:
    is_deleted = any_of(map(_is_matched, causes))
    effects = [
        F.when(_is_matched(column), _effect_struct(name, DELETED, column))
        for column in causes
    ]
    effects += [
        F.when(
            _is_matched(column) & ~is_deleted,
            _effect_struct(name, f"{column}_nulled", column),
        )
        for column in set_null_keys
    ]
    return matched.select(F.inline(F.array(*effects))).where("row_key IS NOT NULL")


def propagate_deletes(tables: Tables, requested_keys: KeysByTable) -> DeleteResult:
    """Delete rows by distinct `requested_keys` and cascade, without checking RESTRICT constraints.

    Tables with no matching rows are omitted from the changes to avoid rewriting them.
    """
    delete_keys = expand_cascade_keys(tables, requested_keys)
    changes, matches, effects = {}, [], []
    for name, entity in ENTITIES.items():
        causes = _delete_causes(entity, requested_keys, delete_keys)
        set_null_keys = _referencing_columns(entity, delete_keys, OnDelete.SET_NULL)
        if keys_by_column := {**causes, **set_null_keys}:
            remaining = df = tables[name]
            for column, keys in causes.items():
                remaining = remaining.join(keys, column, "left_anti")
            changes[name] = nullify_references(
                remaining.select(df.columns), name, delete_keys
            )
            matches.append(
                _flag_matches(df, keys_by_column).where(
                    any_of(map(_is_matched, keys_by_column))
                )
            )
            effects.append(_build_effects(matches[-1], name, causes, set_null_keys))
    unchanged_flags = run_concurrently(
        matches[0].sparkSession, lambda matched: matched.isEmpty(), matches
    )
    changed_tables = {
        name: changes[name]
        for name, is_unchanged in zip(changes, unchanged_flags)
        if not is_unchanged
    }
    return DeleteResult(changed_tables, union_all(effects))


def _validate_deletes(tables: Tables, requests: DataFrame, name: str) -> DataFrame:
    """Assign outcomes to one table's delete requests. Only the first for each row can succeed."""
    key = ENTITIES[name].key
    deletes = select_requests(requests, "delete", name)
    targets = deletes.groupBy(key).agg(F.min("request_id").alias("first"))
    targets = targets.join(tables[name].select(key), key)
    is_restricted = F.lit(False)
    if _restricting_tables(name):
        restricted_keys = find_restricted_keys(tables, name, deletes).select(
            key, F.lit(True).alias("held")
        )
        targets = targets.join(restricted_keys, key, "left")
        is_restricted = F.col("held")
    validated = settle(
        splittable_join(deletes, targets, key, "left"), REFUSED, is_restricted
    )
    validated = settle(
        settle(validated, DELETED, F.expr("request_id = first")), MISSING
    )
    return materialize(validated.select(deletes.columns))


def apply_delete_requests(
    tables: Tables, requests: DataFrame, table_names: Sequence[str]
) -> ApplyResult:
    """Apply queued deletes to the given tables and record their effects in `EFFECTS_TABLE`.

    Each request is validated independently against the input tables and rejected if it violates a
    RESTRICT constraint. Deleting order lines never restores stock.
    """
    spark = requests.sparkSession
    validated = run_concurrently(
        spark, lambda name: _validate_deletes(tables, requests, name), table_names
    )
    requested_keys, rejections = {}, []
    for name, deletes in zip(table_names, validated):
        key = ENTITIES[name].key
        requested_keys[name] = accepted(deletes).select(key)
        if _restricting_tables(name):
            rejected = deletes.where(F.col("outcome") == REFUSED)
            rejections.append(
                rejected.select(F.inline(F.array(_effect_struct(name, REFUSED, key))))
            )
    result = propagate_deletes(tables, requested_keys)
    effects = union_all([result.effects, *rejections]).distinct()
    return ApplyResult(
        union_all(validated), {**result.changes, EFFECTS_TABLE: Change(effects)}
    )
