"""Product analytics: revenue rankings, ABC classification, catalog and stock cover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import format_month, utc_month
from tillworks.functions.numbers import money, money_sum, zero_if_null
from tillworks.operators.children import first_where, summarize_children
from tillworks.operators.ordering import range_partition
from tillworks.operators.sales import (
    count_events,
    recent_lines,
    sold_lines,
    units_by_product,
    with_product,
)
from tillworks.operators.stock import available
from tillworks.schema import Tables


def top_products_per_category(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by revenue for each category and month.

    Spark applies the rank limit within each input partition before the window shuffle,
    so a large category never has to be sorted in one task.
    """
    monthly_sales = (
        sold_lines(tables)
        .where("order_date IS NOT NULL")
        .groupBy("product_id", utc_month("order_date").alias("month"))
        .agg(F.sum("qty").alias("units"), money_sum("total_price").alias("revenue"))
    )
    rank_window = Window.partitionBy("month", "category_id").orderBy(
        F.desc("revenue"), "product_id"
    )
    output_columns = [
        "category_id",
        "place",
        "product_id",
        "product_name",
        "units",
        "revenue",
    ]
    return (
        with_product(monthly_sales, tables, "category_id", "product_name")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(tables["categories"].select("category_id"), "category_id")
        .select(format_month("month").alias("year_month"), *output_columns)
    )


def product_abc_classes(
    tables: Tables, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the revenue share of higher-ranked products."""
    sales = (
        sold_lines(tables)
        .groupBy("product_id")
        .agg(money_sum("total_price").alias("revenue"))
    )
    products_with_revenue = with_product(sales.where("revenue > 0"), tables)
    ranked = range_partition(
        products_with_revenue, [], [F.desc("revenue"), "product_id"]
    )
    total_revenue = ranked.rows.agg(money_sum("revenue")).scalar()
    preceding_revenue = money("revenue_ahead")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    running_sums = {"products_ahead": F.lit(1), "revenue_ahead": F.col("revenue")}
    return ranked.preceding(running_sums).rows.select(
        "product_id",
        "revenue",
        (zero_if_null("products_ahead") + 1).alias("place"),
        money(preceding_revenue + F.col("revenue")).alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def product_catalog(tables: Tables) -> DataFrame:
    """Denormalize each product with its category, primary image, stock, sales, views and reviews."""
    primary_image = first_where(lambda image: image.is_primary)
    views = count_events(tables["product_views"], "view_id", "product_id", "views")
    reviews = (
        tables["reviews"].groupBy("product_id").agg(F.count("*").alias("reviews_count"))
    )
    return (
        summarize_children(
            tables, "product_images", ["image_url", "is_primary"], main=primary_image
        )
        .select("product_id", "product_name", "price", "category_id", "main.image_url")
        .join(tables["categories"], "category_id", "left")
        .join(tables["inventory"], "product_id", "left")
        .join(units_by_product(sold_lines(tables), "units_sold"), "product_id", "left")
        .join(views, "product_id", "left")
        .join(reviews, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "price",
            "category_name",
            "image_url",
            available().alias("available"),
            *(
                zero_if_null(column).alias(column)
                for column in ("units_sold", "views", "reviews_count")
            ),
        )
    )


def stock_cover(
    tables: Tables, as_of: datetime | None, lookback_days: int = 30
) -> DataFrame:
    """Compute days of cover at the recent sales rate, and cart shortfall, where stock is known."""
    cart_items = tables["cart_items"].withColumnRenamed("quantity", "qty")
    available_units = F.greatest(available(), F.lit(0))
    units_sold = zero_if_null("sold")
    cart_demand = zero_if_null("wanted")
    return (
        tables["inventory"]
        .where("stock IS NOT NULL")
        .join(
            units_by_product(recent_lines(tables, as_of, lookback_days), "sold"),
            "product_id",
            "left",
        )
        .join(units_by_product(cart_items, "wanted"), "product_id", "left")
        .select(
            "product_id",
            available_units.alias("available"),
            units_sold.alias("units_30d"),
            cart_demand.alias("units_in_carts"),
            F.when(units_sold > 0, available_units * lookback_days / units_sold).alias(
                "days_of_cover"
            ),
            F.greatest(cart_demand - available_units, F.lit(0)).alias("cart_shortfall"),
        )
    )
