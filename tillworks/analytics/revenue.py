"""Revenue analytics by time, region, category and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import format_month, utc_day, utc_month
from tillworks.functions.numbers import money, money_sum, zero_if_null
from tillworks.functions.text import normalize_text
from tillworks.operators.sales import (
    counted_orders,
    dated_orders,
    is_counted,
    sold_lines,
    with_product,
)
from tillworks.schema import Tables


def revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up units, revenue and distinct orders by month, category and brand.

    `level` distinguishes subtotal rows from groups with a null category or brand.
    """
    lines = sold_lines(tables).where("order_date IS NOT NULL")
    level = F.lit(["brand", "category", "month", "total"])[F.bit_count(F.grouping_id())]
    return (
        with_product(lines, tables, "category_id", "brand")
        .withColumns({"month": utc_month("order_date"), "brand": F.lower("brand")})
        .rollup("month", "category_id", "brand")
        .agg(
            level.alias("level"),
            F.sum("qty").alias("units"),
            money_sum("total_price").alias("revenue"),
            F.count_distinct("order_id").alias("orders_count"),
        )
        .withColumn("year_month", format_month("month"))
        .select(
            "level",
            "year_month",
            "category_id",
            "brand",
            "units",
            "revenue",
            "orders_count",
        )
    )


def revenue_by_region(tables: Tables) -> DataFrame:
    """Aggregate counted orders, buyers and revenue by delivery region (null if unknown)."""
    region_columns = ["country", "state", "city"]
    addresses = tables["addresses"].select(
        "address_id", *(normalize_text(name).alias(name) for name in region_columns)
    )
    return (
        counted_orders(tables)
        .join(addresses, "address_id", "left")
        .groupBy(region_columns)
        .agg(
            F.count("*").alias("orders_count"),
            F.count_distinct("user_id").alias("buyers"),
            money_sum("total_amount").alias("revenue"),
            money_sum("shipping_amount").alias("shipping"),
        )
    )


def daily_revenue_trend(tables: Tables) -> DataFrame:
    """Return daily revenue with a 7-day rolling sum and a running total.

    Gaps between the first and last sale are filled with zeros. The windows run over one row per
    calendar day, regardless of order volume.
    """
    day_window = Window.orderBy("order_day")
    gap_end = F.coalesce(
        F.date_sub(F.lead("order_day").over(day_window), 1), "order_day"
    )
    has_orders = F.col("days_on") == 0
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        dated_orders(tables)
        .groupBy(utc_day("order_date").alias("order_day"))
        .agg(F.count("*").alias("orders_count"), F.sum("total_amount").alias("revenue"))
        .withColumn("days", F.sequence("order_day", gap_end))
        .select(
            F.posexplode("days").alias("days_on", "order_day"),
            "orders_count",
            "revenue",
        )
        .select(
            "order_day",
            zero_if_null(F.when(has_orders, F.col("orders_count"))).alias(
                "orders_count"
            ),
            money(F.when(has_orders, F.col("revenue"))).alias("revenue"),
        )
        .withColumns(
            {
                "revenue_7d": money(
                    F.sum("revenue").over(day_window.rowsBetween(-6, 0))
                ),
                "revenue_to_date": money(F.sum("revenue").over(cumulative_window)),
            }
        )
    )


def _aggregate_category_totals(tables: Tables, orders: DataFrame) -> DataFrame:
    """Aggregate revenue and distinct orders per category, weighting each order by its `sign`."""
    lines = tables["order_items"].join(orders.select("order_id", "sign"), "order_id")
    return (
        with_product(lines, tables, "category_id")
        .groupBy("category_id", "order_id", "sign")
        .agg(F.sum(F.col("total_price") * F.col("sign")).alias("amount"))
        .groupBy("category_id")
        .agg(F.sum("amount").alias("more_revenue"), F.sum("sign").alias("more_orders"))
    )


def _apply_summary_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    return summary.join(deltas, "category_id", "left").select(
        "category_id",
        money(F.col("revenue") + money("more_revenue")).alias("revenue"),
        (F.col("orders_count") + zero_if_null("more_orders")).alias("orders_count"),
    )


def category_summary(tables: Tables) -> DataFrame:
    """Compute every category's revenue and distinct order count from counted orders."""
    initial_summary = tables["categories"].withColumns(
        {"revenue": F.lit(0), "orders_count": F.lit(0)}
    )
    orders = counted_orders(tables).withColumn("sign", F.lit(1))
    return _apply_summary_deltas(
        initial_summary, _aggregate_category_totals(tables, orders)
    )


def update_category_summary(
    tables: Tables, summary: DataFrame, status_changes: DataFrame
) -> DataFrame:
    """Incrementally update `category_summary` from orders whose `is_counted` result changed."""
    sign = is_counted("status").cast("int") - is_counted("old_status").cast("int")
    changed_orders = status_changes.withColumn("sign", sign).where("sign != 0")
    return _apply_summary_deltas(
        summary, _aggregate_category_totals(tables, changed_orders)
    )
