"""Definitions of sales and view events shared by all reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import days_before
from tillworks.functions.text import is_one_of
from tillworks.schema import COUNTED_STATUSES, Tables


def is_counted(status: Column | str = "status") -> Column:
    """Return whether an order in this status counts as a sale. The result is never null."""
    return is_one_of(status, COUNTED_STATUSES).eqNullSafe(True)


def counted_orders(tables: Tables) -> DataFrame:
    """Return the orders that count as sales: processing, shipped or delivered."""
    return tables["shop_orders"].where(is_counted())


def dated_orders(tables: Tables) -> DataFrame:
    """Return the counted orders with a non-null `order_date`."""
    return counted_orders(tables).where("order_date IS NOT NULL")


def sold_lines(tables: Tables) -> DataFrame:
    """Return the line items of counted orders, with each order's `user_id` and `order_date`.

    Filters on those two columns are pushed down through the join to the orders scan.
    """
    orders = counted_orders(tables).select("order_id", "user_id", "order_date")
    return tables["order_items"].join(orders, "order_id")


def recent_lines(
    tables: Tables, as_of: datetime | None, lookback_days: int
) -> DataFrame:
    """Return the line items of counted orders from the last `lookback_days` days.

    Recent orders tend to have high keys, so filtering on their minimum key prunes most of the scan.
    """
    orders = counted_orders(tables).where(
        F.col("order_date") >= days_before(as_of, lookback_days)
    )
    order_lines = tables["order_items"].where(
        F.col("order_id") >= orders.agg(F.min("order_id")).scalar()
    )
    return order_lines.join(orders.select("order_id"), "order_id")


def purchases(tables: Tables) -> DataFrame:
    """Return user, product and date for sold lines with a positive quantity, a user and a date."""
    return (
        sold_lines(tables)
        .where("qty > 0 AND user_id IS NOT NULL AND order_date IS NOT NULL")
        .select("user_id", "product_id", "order_date")
    )


def units_by_product(line_items: DataFrame, name: str) -> DataFrame:
    """Sum `qty` per product, including corrections."""
    return line_items.groupBy("product_id").agg(F.sum("qty").alias(name))


def count_events(
    events: DataFrame, event_key: str, group_col: str, name: str
) -> DataFrame:
    """Count events per non-null value of `group_col`, deduplicated by `event_key`."""
    return (
        events.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count_distinct(event_key).alias(name))
    )


def with_product(rows: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Join in the given product columns, dropping rows with no matching product."""
    return rows.join(tables["products"].select("product_id", *columns), "product_id")
