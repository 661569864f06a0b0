"""Physical table layouts that enable partition pruning and file and row group skipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import DAY_PATTERN, MONTH_PATTERN, utc_day

PARTITION_COLUMN = "slice_name"
UNKNOWN_TIME_PARTITION = "unknown"
UNPARTITIONED = "all"


@dataclass(frozen=True)
class Layout:
    """Partitions a table by the UTC day or month of `slice_by` and sorts files by `order_by`."""

    order_by: Sequence[str]
    slice_by: str | None = None
    slice_pattern: str = DAY_PATTERN

    def slice_name(self) -> Column:
        """Return an expression for each row's partition value."""
        if self.slice_by is None:
            return F.lit(UNPARTITIONED)
        partition_value = F.date_format(utc_day(self.slice_by), self.slice_pattern)
        return F.coalesce(partition_value, F.lit(UNKNOWN_TIME_PARTITION))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then range-partition and sort to produce evenly sized files.

        Ties are broken by the first column and then by the input partition ID, so that hot keys
        and duplicate rows can be spread across multiple tasks.
        """
        sort_cols = [PARTITION_COLUMN, *self.order_by]
        return (
            df.withColumns(
                {PARTITION_COLUMN: self.slice_name(), "_source": F.spark_partition_id()}
            )
            .repartitionByRange(*sort_cols, df.columns[0], "_source")
            .drop("_source")
            .sortWithinPartitions(sort_cols)
        )


# Layouts tuned to each table's access patterns: by user, order, product, text, stock and time.
LOOKUP_LAYOUTS = {
    "shop_orders": Layout(("user_id", "order_date"), "order_date", MONTH_PATTERN),
    "order_items": Layout(("order_id", "product_id")),
    "payments": Layout(("order_id",)),
    "reviews": Layout(("product_id",)),
    "products": Layout(("category_id",)),
    "inventory": Layout(("stock",)),
    "product_views": Layout(("product_id", "viewed_at"), "viewed_at"),
    "product_search_logs": Layout(("query_text",), "searched_at"),
}
