"""Market basket analysis: product pairs and frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.itemsets import (
    PAIR_COLUMNS,
    frequent_itemsets,
    product_supports,
    frequent_pairs,
    with_supports,
)
from tillworks.operators.joins import splittable_join
from tillworks.operators.sales import counted_orders
from tillworks.schema import Tables
from tillworks.sources.scratch import materialize


def _build_baskets(tables: Tables) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs of counted orders, and the basket count."""
    lines = tables["order_items"].where("qty > 0").select("order_id", "product_id")
    purchased_items = splittable_join(
        lines, counted_orders(tables), "order_id", "left_semi"
    )
    basket_items = materialize(purchased_items.distinct())
    return basket_items, basket_items.select("order_id").distinct().count()


def bought_together(tables: Tables, min_baskets: int = 2) -> DataFrame:
    """Return co-purchased product pairs with their lift (observed / expected co-occurrence)."""
    basket_items, basket_count = _build_baskets(tables)
    pairs = with_supports(
        frequent_pairs(basket_items, min_baskets), product_supports(basket_items)
    )
    lift_denominator = F.col("support_a").cast("double") * F.col("support_b")
    lift = F.col("baskets").cast("double") * basket_count / lift_denominator
    return pairs.select(*PAIR_COLUMNS, "baskets", lift.alias("lift"))


def find_frequent_itemsets(
    tables: Tables, min_baskets: int = 5, support_divisor: int = 5000
) -> DataFrame:
    """Find all itemsets in at least `min_baskets` orders and 1 / `support_divisor` of baskets."""
    basket_items, basket_count = _build_baskets(tables)
    min_support = max(
        min_baskets, (basket_count + support_divisor - 1) // support_divisor
    )
    return frequent_itemsets(basket_items, min_support).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        "baskets",
    )
