"""Distributed row numbering and running aggregates that avoid single-task bottlenecks.

A window function processes each key in a single task, or the whole table if it is unpartitioned.
This module instead splits rows into range partitions of similar size by (key, order). A hot key
then spans many ranges, each range is processed independently, and one summary row per range
propagates its partial aggregates to later ranges.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.sources.scratch import materialize

RANGE_COLUMN = "_range"

# `monotonically_increasing_id` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

# A key is hot if it adds more than this many rows to the task that processes it.
HOT_ROWS = 500_000

# Hot keys are detected by counting rows in this many hash buckets.
_NUM_BUCKETS = 4096


class _RunningAggregate(NamedTuple):
    """A running aggregate: how to compute it over rows, and how to combine two partial results."""

    name: str
    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _write_range_partitions(
    df: DataFrame, sort_cols: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Materialize sorted rows with `RANGE_COLUMN` and `_position`, and count the files written."""
    materialized_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {RANGE_COLUMN}",
            f"monotonically_increasing_id() % {1 << _POSITION_BITS} AS _position",
        )
    )
    return materialized_df, len(materialized_df.inputFiles())


@dataclass(frozen=True)
class OrderedRows:
    """Rows prepared by `range_partition` for running aggregates within each key.

    `first_keys` holds the first key of each range. Only that key can continue from an earlier
    range, so the state carried across ranges is at most two rows per shuffle partition and is
    safe to broadcast.
    """

    ranged: DataFrame
    keys: Sequence[str]
    first_keys: DataFrame
    range_count: int
    is_partitioned: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.ranged.drop(RANGE_COLUMN, "_position")

    def preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        minima: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add columns that aggregate all preceding rows of the same key, null if there are none."""
        agg_specs = (
            (sums, F.sum, _null_safe_add),
            (minima, F.min, F.least),
            (maxima, F.max, F.greatest),
        )
        aggregates = [
            _RunningAggregate(name, value, aggregate, combine)
            for values, aggregate, combine in agg_specs
            for name, value in (values or {}).items()
        ]
        local_window = _preceding_rows(
            Window.partitionBy(*self.keys, RANGE_COLUMN).orderBy("_position")
        )
        df = self._by_range().withColumns(
            {
                agg.name: agg.aggregate(agg.value).over(local_window)
                for agg in aggregates
            }
        )
        if self.range_count > 1:
            carryover_df = F.broadcast(self._carried(aggregates))
            df = df.join(
                carryover_df,
                _null_safe_equals("_carried", [*self.keys, RANGE_COLUMN]),
                "left",
            )
            df = df.withColumns(
                {
                    agg.name: agg.combine(
                        F.col(f"_carried.{agg.name}"), F.col(agg.name)
                    )
                    for agg in aggregates
                }
            )
        return replace(self, ranged=df.drop("_carried"), is_partitioned=True)

    def _by_range(self) -> DataFrame:
        """Give each range its own partition. Hashing could colocate several ranges of a hot key."""
        if self.is_partitioned:
            return self.ranged
        if self.range_count > 1:
            return self.ranged.repartitionById(self.range_count, RANGE_COLUMN)
        return self.ranged.coalesce(1)

    def _carried(self, aggregates: Sequence[_RunningAggregate]) -> DataFrame:
        """Aggregate the preceding ranges for each key that spans multiple ranges."""
        spanning_df = self.ranged
        if self.keys:
            first_keys = F.broadcast(self.first_keys)
            spanning_df = spanning_df.join(
                first_keys, _null_safe_equals("_first", self.keys), "left_semi"
            )
        range_summaries = spanning_df.groupBy(*self.keys, RANGE_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(agg.name) for agg in aggregates)
        )
        preceding_ranges = _preceding_rows(
            Window.partitionBy(*self.keys).orderBy(RANGE_COLUMN)
        )
        totals = [
            agg.aggregate(agg.name).over(preceding_ranges).alias(agg.name)
            for agg in aggregates
        ]
        return range_summaries.select(
            F.struct(*self.keys, RANGE_COLUMN, *totals).alias("_carried")
        )


def _null_safe_equals(struct_col: str, columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"`{column}` <=> {struct_col}.`{column}`" for column in columns)
    )


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> OrderedRows:
    """Range-partition rows for running aggregates per key. Ties in `order_by` have no fixed order.

    The input partition ID is a tiebreaker, so even duplicate rows can be split across ranges.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df, range_count = _write_range_partitions(
        tagged_df, [*keys, *order_by, "_source"]
    )
    first_keys = partitioned_df.where("_position = 0").select(
        F.struct(*keys, RANGE_COLUMN).alias("_first")
    )
    return OrderedRows(partitioned_df.drop("_source"), keys, first_keys, range_count)


def split_hot_keys(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows that a regular window can handle and hot-key rows (None if there are none).

    Counting by hash bucket keeps the shuffle minimal. Keys that share a bucket with a hot key are
    also treated as hot.
    """
    bucket = F.pmod(F.xxhash64(key_col), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / _NUM_BUCKETS + HOT_ROWS
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return df, None
    return df.where(~bucket.isin(hot_buckets)), df.where(bucket.isin(hot_buckets))


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    where: Column | None = None,
) -> DataFrame:
    """Add a column of consecutive keys beginning at `start`, regardless of input partitioning.

    `order_by` must have no ties. Rows that don't match `where` get null and consume no key. The
    result is materialized, so every reader sees the same keys.
    """
    needs_key = F.lit(True) if where is None else where.eqNullSafe(True)
    sort_cols = order_by if where is None else [needs_key.desc(), *order_by]
    partitioned_df, range_count = _write_range_partitions(df, sort_cols)
    row_number = F.col("_position") + start
    if range_count > 1:
        range_sizes = dict(partitioned_df.groupBy(RANGE_COLUMN).count().collect())
        offsets = list(
            accumulate(
                (range_sizes.get(index, 0) for index in range(max(range_sizes))),
                initial=0,
            )
        )
        row_number += F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
            F.col(RANGE_COLUMN)
        ]
    return partitioned_df.withColumn(key_col, F.when(needs_key, row_number)).drop(
        RANGE_COLUMN, "_position"
    )
