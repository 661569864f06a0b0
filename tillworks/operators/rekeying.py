"""Assign new surrogate keys to existing rows, for example when migrating to a new dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import assign_keys
from tillworks.schema import Tables


def assign_order_keys(tables: Tables) -> DataFrame:
    """Assign gapless keys from 1 to all orders by date, and to non-orphaned lines by order."""
    orders = tables["shop_orders"].select("order_id", "order_date")
    orders = assign_keys(
        orders, "new_order_id", [F.asc_nulls_first("order_date"), "order_id"]
    )
    order_lines = tables["order_items"].join(orders, "order_id")
    order_lines = order_lines.select("order_item_id", "order_id", "new_order_id")
    return assign_keys(
        order_lines, "new_order_item_id", ["new_order_id", "order_item_id"]
    )
