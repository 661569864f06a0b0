"""The shop's standard reports.

Facts are aggregated per product before joining to the catalog, so best sellers do not skew the
join. Trailing windows have a lower bound but no upper bound, and every sort has a tie-breaker.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import (
    days_before,
    timestamp_or_now,
    utc_day_start,
    format_month,
    utc_day,
    utc_month,
)
from tillworks.functions.numbers import exact_mean, money, money_sum, zero_if_null
from tillworks.functions.text import folded
from tillworks.operators.sales import (
    count_events,
    counted_orders,
    recent_lines,
    sold_lines,
    units_by_product,
    with_product,
)
from tillworks.operators.stock import LOW_STOCK_THRESHOLD
from tillworks.schema import Tables

MAX_LISTED_ORDERS = 1000


def _recent_views(tables: Tables, as_of: datetime | None, days: int) -> DataFrame:
    views_df = tables["product_views"].where(
        F.col("viewed_at") >= days_before(as_of, days)
    )
    return count_events(views_df, "view_id", "product_id", "views")


def _revenue_by_category(
    tables: Tables, items_df: DataFrame, amount: Column
) -> DataFrame:
    product_revenue_df = items_df.groupBy("product_id").agg(
        F.sum(amount).alias("revenue")
    )
    return (
        with_product(product_revenue_df, tables, "category_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )


def best_sellers(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the top products by all-time units sold, for orders that count as sales."""
    return (
        with_product(
            units_by_product(sold_lines(tables), "qty_sold"), tables, "product_name"
        )
        .select("product_id", "product_name", "qty_sold")
        .orderBy(F.desc("qty_sold"), "product_id")
        .limit(limit)
    )


def best_sellers_all(tables: Tables) -> DataFrame:
    """Return units per ordered product, regardless of order status. Product names may repeat."""
    return (
        with_product(
            units_by_product(tables["order_items"], "total_sold"),
            tables,
            "product_name",
        )
        .select("product_name", "total_sold")
        .orderBy(F.desc("total_sold"), "product_name")
    )


def best_selling_30d(
    tables: Tables, as_of: datetime | None, days: int = 30
) -> DataFrame:
    """Return units and revenue per product for sales in the last `days` days."""
    sales_df = (
        recent_lines(tables, as_of, days)
        .groupBy("product_id")
        .agg(
            F.sum("qty").alias("total_qty_sold"),
            money_sum("total_price").alias("revenue"),
        )
    )
    return (
        with_product(sales_df, tables, "product_name")
        .select("product_id", "product_name", "total_qty_sold", "revenue")
        .orderBy(F.desc("total_qty_sold"), "product_id")
    )


def category_revenue(tables: Tables, counted_only: bool = False) -> DataFrame:
    """Return line item revenue per category, or 0 for categories with no sales.

    All order statuses are included by default.
    """
    items_df = sold_lines(tables) if counted_only else tables["order_items"]
    return (
        tables["categories"]
        .join(
            _revenue_by_category(tables, items_df, F.col("total_price")),
            "category_id",
            "left",
        )
        .select("category_id", "category_name", money("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), "category_id")
    )


def category_revenue_orders(tables: Tables) -> DataFrame:
    """Return revenue and distinct order count per category, for orders that count as sales.

    Categories with no sales are omitted.
    """
    return (
        with_product(sold_lines(tables), tables, "category_id")
        .groupBy("category_id")
        .agg(
            money_sum("total_price").alias("revenue"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        .join(tables["categories"], "category_id")
        .select("category_id", "category_name", "revenue", "orders_count")
        .orderBy(F.desc("revenue"), "category_id")
    )


def category_revenue_computed(tables: Tables) -> DataFrame:
    """Sum quantity times unit price per category name, ignoring case and accents."""
    return (
        _revenue_by_category(
            tables, tables["order_items"], F.col("qty") * F.col("unit_price")
        )
        .join(tables["categories"], "category_id")
        .groupBy(folded("category_name"))
        .agg(
            F.min("category_name").alias("category_name"),
            money_sum("revenue").alias("revenue"),
        )
        .select("category_name", "revenue")
        .orderBy(F.desc("revenue"), "category_name")
    )


def monthly_revenue(
    tables: Tables, as_of: datetime | None, months: int = 6
) -> DataFrame:
    """Return monthly revenue from orders that count as sales.

    The window starts at midnight UTC, `months` months before the `as_of` date (today if None).
    """
    window_start = utc_day_start(
        F.add_months(utc_day(timestamp_or_now(as_of)), -months)
    )
    return (
        counted_orders(tables)
        .where(F.col("order_date") >= window_start)
        .groupBy(utc_month("order_date").alias("month"))
        .agg(money_sum("total_amount").alias("revenue"))
        .select(format_month("month").alias("year_month"), "revenue")
        .orderBy("year_month")
    )


def order_history(tables: Tables, user_id: int) -> DataFrame:
    """Return a user's orders in any status with their line items, newest first.

    The order IDs are pushed down as a filter so the scan skips other orders' files and rows. For
    users with more than `MAX_LISTED_ORDERS` orders, the join alone produces the same result.
    """
    order_cols = ["order_id", "order_date", "status", "total_amount"]
    item_cols = [
        "order_item_id",
        "product_id",
        "product_name",
        "qty",
        "unit_price",
        "total_price",
    ]
    orders_df = (
        tables["shop_orders"].where(F.col("user_id") == user_id).select(order_cols)
    )
    ids = [
        str(key)
        for key, in orders_df.select("order_id").dropna().take(MAX_LISTED_ORDERS + 1)
    ]
    items_df = tables["order_items"]
    if len(ids) <= MAX_LISTED_ORDERS:
        items_df = items_df.where(f"order_id IN ({', '.join(ids) or 'NULL'})")
    items_df = items_df.join(orders_df, "order_id")
    return (
        with_product(items_df, tables, "product_name")
        .select(*order_cols, *item_cols)
        .orderBy(F.desc_nulls_last("order_date"), "order_item_id")
    )


def most_viewed(
    tables: Tables, as_of: datetime | None, days: int = 30, limit: int = 20
) -> DataFrame:
    """Return the most viewed products in the last `days` days, including anonymous views."""
    return (
        with_product(_recent_views(tables, as_of, days), tables, "product_name")
        .select("product_id", "product_name", "views")
        .orderBy(F.desc("views"), "product_id")
        .limit(limit)
    )


def views_vs_sales(
    tables: Tables, as_of: datetime | None, days: int = 30, limit: int = 50
) -> DataFrame:
    """Return recent views and units sold for the top products, ranked by units and then views."""
    return (
        tables["products"]
        .join(_recent_views(tables, as_of, days), "product_id", "left")
        .join(
            units_by_product(recent_lines(tables, as_of, days), "units"),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            "product_name",
            zero_if_null("views").alias("views_last_30d"),
            zero_if_null("units").alias("qty_sold_last_30d"),
        )
        .orderBy(F.desc("qty_sold_last_30d"), F.desc("views_last_30d"), "product_id")
        .limit(limit)
    )


def top_searches(tables: Tables, limit: int = 20) -> DataFrame:
    """Return the most frequent full search queries, ignoring case and accents.

    Each query is reported with the spelling that sorts first. Counts are pre-aggregated by exact
    spelling so that each spelling is normalized only once.
    """
    return (
        tables["product_search_logs"]
        .groupBy("query_text")
        .agg(F.count_distinct("search_id").alias("freq"))
        .groupBy(folded("query_text"))
        .agg(F.min("query_text").alias("query_text"), F.sum("freq").alias("freq"))
        .select("query_text", "freq")
        .orderBy(F.desc("freq"), F.asc_nulls_first("query_text"))
        .limit(limit)
    )


def product_ratings(tables: Tables) -> DataFrame:
    """Return each product's average rating and review count, highest first and unrated last."""
    ratings_df = (
        tables["reviews"]
        .groupBy("product_id")
        .agg(
            exact_mean("rating").alias("avg_rating"),
            F.count("*").alias("reviews_count"),
        )
    )
    return (
        tables["products"]
        .select("product_id", "product_name")
        .join(ratings_df, "product_id", "left")
        .withColumn("reviews_count", zero_if_null("reviews_count"))
        .orderBy(F.desc_nulls_last("avg_rating"), "product_id")
    )


def low_stock(tables: Tables, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Return products with non-null stock below the threshold, lowest stock first."""
    return (
        with_product(
            tables["inventory"].where(F.col("stock") < threshold),
            tables,
            "product_name",
        )
        .select("product_id", "product_name", "stock", "reserved")
        .orderBy("stock", "product_id")
    )
