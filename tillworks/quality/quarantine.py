"""Classify the rows of an unvalidated copy to decide which are loaded and which are quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.rules import (
    any_of,
    normalize_enum_value,
    violates_any_constraint,
)
from tillworks.operators.joins import union_all
from tillworks.quality.checks import (
    check_primary_keys,
    find_missing_parents,
    find_unique_violations,
)
from tillworks.schema import ENTITIES, LOG_TABLES, Tables
from tillworks.sources.scratch import materialize

INVALID = "invalid"
DUPLICATE = "duplicate"
ORPHANED = "orphaned"
ACCEPTED = "accepted"
VERDICTS = (INVALID, DUPLICATE, ORPHANED, ACCEPTED)


def _find_duplicate_keys(df: DataFrame, name: str) -> DataFrame:
    """Find primary keys that are duplicated or whose row shares a unique value with a lower-key row."""
    entity = ENTITIES[name]
    duplicates = [
        find_unique_violations(df, name, cols).where("row_key > first_key")
        for cols in entity.unique
    ]
    violations = union_all([check_primary_keys({name: df}), *duplicates])
    return materialize(violations.select(F.col("row_key").alias(entity.key)).distinct())


def classify_rows(df: DataFrame, name: str, accepted_parents: Tables) -> DataFrame:
    """Label each row with the first applicable value in `VERDICTS`, given the accepted parent rows.

    Enum values in accepted rows are normalized, and log tables are deduplicated. Violating keys are
    computed separately so that the rows need not be shuffled as long as those key sets are small.
    """
    entity = ENTITIES[name]
    violating_keys = {
        f"_{fk.column}_missing": find_missing_parents(
            [df], accepted_parents[fk.parent], fk.column
        )
        for fk in entity.foreign_keys
    }
    verdict = F.when(violates_any_constraint(entity.fields), INVALID)
    is_orphan = any_of(F.col(flag) for flag in violating_keys)
    if name in LOG_TABLES:
        df = df.distinct()
    else:
        violating_keys["_duplicate"] = _find_duplicate_keys(df, name)
        verdict = verdict.when(F.col("_duplicate"), DUPLICATE)
    for flag, keys in violating_keys.items():
        df = df.join(keys.withColumn(flag, F.lit(True)), keys.columns, "left")
    verdict = verdict.when(is_orphan, ORPHANED).otherwise(ACCEPTED)
    classified = df.select(*entity.columns, verdict.alias("verdict"))
    for field in entity.fields:
        if field.choices:
            value = F.col(field.name)
            normalized = F.when(
                F.col("verdict") == ACCEPTED, normalize_enum_value(field, value)
            )
            classified = classified.withColumn(field.name, normalized.otherwise(value))
    return classified
