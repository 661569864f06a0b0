"""Surrogate key sequences.

By default a sequence resumes after the largest stored key, so deleting the newest row causes its
key to be reused. Publishing the result of `advance_key_sequences` stores a high-water mark that
prevents this reuse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import union_all
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.changes import Changes
from tillworks.sources.dataset import select_columns

NEXT_KEYS_TABLE = "next_keys"


def next_key(tables: Tables, name: str) -> int:
    """Return the next key after all of an entity's stored or recorded keys, or 1 if it has none.

    If a high-water mark is recorded, the scan skips all stored rows below it.
    """
    key_col = ENTITIES[name].key
    high_water_mark = None
    keys_df = select_columns(tables, name, key_col)
    if NEXT_KEYS_TABLE in tables:
        high_water_mark = dict(tables[NEXT_KEYS_TABLE].collect()).get(name)
    if high_water_mark is not None:
        keys_df = keys_df.where(F.col(key_col) >= high_water_mark)
    return keys_df.agg(
        F.coalesce(F.max(key_col) + 1, F.lit(high_water_mark), F.lit(1))
    ).first()[0]


def advance_key_sequences(
    tables: Tables, used_keys: Mapping[str, DataFrame]
) -> Changes:
    """Advance each entity's high-water mark past its largest key in `used_keys`."""
    high_water_marks = [
        df.selectExpr(
            f"'{name}' AS table_name", f"{ENTITIES[name].key} + 1 AS next_key"
        )
        for name, df in used_keys.items()
    ]
    if NEXT_KEYS_TABLE in tables:
        high_water_marks.append(tables[NEXT_KEYS_TABLE])
    max_next_key = F.max("next_key").alias("next_key")
    return {
        NEXT_KEYS_TABLE: union_all(high_water_marks)
        .groupBy("table_name")
        .agg(max_next_key)
    }
