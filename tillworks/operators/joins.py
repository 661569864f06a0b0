"""Join helpers that handle data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def splittable_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if no other operator shares its shuffle. The shuffle is shared
    when one side was just aggregated by the join key, or when the result is joined or grouped by
    that key again. Adding a join key derived from the real one forces a dedicated shuffle without
    changing which rows match. A side that is known to be small is still broadcast.

    `how` must be an inner or left join type. `condition` is an additional join predicate.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_key_expr = f"hash({', '.join(join_keys)}) > 0 AS _derived"
    lookup_aliases = {key: f"_their_{key}" for key in (*join_keys, "_derived")}
    keys_match = F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in lookup_aliases.items())
    )
    joined_df = rows.selectExpr("*", derived_key_expr).join(
        lookup.selectExpr("*", derived_key_expr).withColumnsRenamed(lookup_aliases),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined_df.drop("_derived", *lookup_aliases.values())


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force the next join of this DataFrame to be a sort-merge join, regardless of file size.

    Spark estimates table size from compressed bytes. A table with millions of keys and mostly
    constant other columns looks small, and would be collected to the driver again for every join.
    """
    return rows.hint("merge")


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether a stored table's estimated size is within the auto-broadcast threshold."""
    size_in_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_in_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def hash_repartition(rows: DataFrame, *keys: str, most: int | None = None) -> DataFrame:
    """Hash-partition by `keys` into the configured number of shuffle partitions, capped at `most`.

    The explicit count prevents AQE from coalescing partitions. AQE sizes tasks by input bytes,
    which gives too little parallelism for rows that are about to fan out or be processed repeatedly.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(num_partitions, most or num_partitions), *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    # Build a balanced union tree so Spark doesn't reanalyze earlier inputs for each later one.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )
