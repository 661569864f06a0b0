"""Sales star schema: a fact table at order line grain and five dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import format_month, utc_day
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join
from tillworks.operators.ordering import range_partition
from tillworks.operators.sales import is_counted
from tillworks.schema import PRICE_TYPE, Tables
from tillworks.sources.dataset import Dataset, save_tables

FACT_TABLE = "fact_sales"


def _lookup_dimension(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Add the given dimension attributes, and set unmatched foreign keys to null."""
    lookup_df = dimension.selectExpr(key, *attributes, f"{key} AS _known")
    return (
        splittable_join(df, lookup_df, key, "left")
        .withColumn(key, F.col("_known"))
        .drop("_known")
    )


def _build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day for every year in which an order was placed."""
    years = orders.select(
        F.trunc(utc_day("order_date"), "year").alias("new_year")
    ).distinct()
    days = F.sequence("new_year", F.last_day(F.add_months("new_year", 11)))
    return years.select(F.explode(days).alias("order_day")).select(
        "order_day",
        F.year("order_day").alias("year"),
        F.quarter("order_day").alias("quarter"),
        format_month("order_day").alias("year_month"),
        (F.weekday("order_day") + 1).alias("iso_weekday"),
    )


def build_dimensions(tables: Tables) -> dict[str, DataFrame]:
    """Build the five dimensions, each with one row per key. Password hashes are excluded."""
    users = tables["shop_users"]
    categories = tables["categories"]
    return {
        "dim_customer": users.drop("password_hash"),
        "dim_address": _lookup_dimension(tables["addresses"], users, "user_id"),
        "dim_product": _lookup_dimension(tables["products"], categories, "category_id"),
        "dim_category": categories,
        "dim_calendar": _build_date_dimension(tables["shop_orders"]),
    }


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(12,0)")


def _prorate(cents: Column, weight: Column, total_weight: Column) -> Column:
    """Return `cents * weight / total_weight` in integer arithmetic, rounded half away from zero."""
    rounded = F.call_function(
        "div", F.abs(cents) * weight * 2 + total_weight, total_weight * 2
    )
    return F.when(cents < 0, -rounded).otherwise(rounded)


def allocate_shipping(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines to their orders, and allocate `shipping_amount` to the lines as `shipping_share`.

    Lines are weighted by total price, floored at 0, or equally if all of an order's weights are 0.
    Rounding is applied to the running total in line order, so the shares sum exactly to the shipping
    amount. Very large orders are split across tasks.
    """
    weighted_lines = lines.withColumn(
        "weight", _to_cents(F.greatest("total_price", F.lit(0)))
    )
    order_totals = weighted_lines.groupBy("order_id").agg(
        F.sum("weight").alias("all_weight"), F.count("*").alias("all_lines")
    )
    running_totals = range_partition(
        weighted_lines, ["order_id"], ["order_item_id"]
    ).preceding(sums={"weight_before": F.col("weight"), "lines_before": F.lit(1)})
    prior_weight = zero_if_null(
        F.expr("IF(all_weight > 0, weight_before, lines_before)")
    )
    line_weight = F.expr("IF(all_weight > 0, weight, 1)")
    total_weight = F.expr("IF(all_weight > 0, all_weight, all_lines)")
    shipping = _to_cents(zero_if_null("shipping_amount"))
    share_cents = _prorate(
        shipping, prior_weight + line_weight, total_weight
    ) - _prorate(shipping, prior_weight, total_weight)
    return (
        splittable_join(
            running_totals.rows, orders.join(order_totals, "order_id"), "order_id"
        )
        .withColumn(
            "shipping_share", (share_cents.cast("decimal(12,0)") / 100).cast(PRICE_TYPE)
        )
        .drop("weight", "weight_before", "lines_before", "all_weight", "all_lines")
    )


def build_sales_facts(tables: Tables, dimensions: Tables) -> DataFrame:
    """Build one fact row per line of an existing order. Unmatched dimension keys are set to null."""
    orders = tables["shop_orders"].select(
        "order_id",
        utc_day("order_date").alias("order_day"),
        "user_id",
        "address_id",
        is_counted().alias("counted"),
        "shipping_amount",
    )
    orders = _lookup_dimension(orders, dimensions["dim_customer"], "user_id")
    orders = _lookup_dimension(orders, dimensions["dim_address"], "address_id")
    lines = allocate_shipping(tables["order_items"].drop("unit_price"), orders)
    return _lookup_dimension(
        lines, dimensions["dim_product"], "product_id", "category_id"
    ).select(
        "order_item_id",
        "order_id",
        "order_day",
        "user_id",
        "address_id",
        "product_id",
        "category_id",
        "counted",
        "qty",
        "total_price",
        "shipping_share",
    )


def build_sales_mart(tables: Tables, output: str) -> Dataset:
    """Publish the facts and dimensions together, replacing any existing mart at `output`."""
    dimensions = build_dimensions(tables)
    return save_tables(
        output, **{FACT_TABLE: build_sales_facts(tables, dimensions)}, **dimensions
    )
