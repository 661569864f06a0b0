"""Entry points for running analytics queries on a landing or dataset directory.

Queries that save a table write to `output`, which defaults to a new directory in shared storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import (
    baskets,
    browsing,
    customers,
    fulfilment,
    products,
    revenue,
    search,
    sketches,
)
from tillworks.functions.clock import LANDING_TIME
from tillworks.sources.dataset import open_dataset, save_tables
from tillworks.sources.scratch import resolve_output_folder


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and orders by month, category and brand, with subtotals."""
    return revenue.revenue_rollup(open_dataset(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue by delivery country, state and city."""
    return revenue.revenue_by_region(open_dataset(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day rolling sum and a running total."""
    return revenue.daily_revenue_trend(open_dataset(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return products.top_products_per_category(open_dataset(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.product_abc_classes(open_dataset(spark, data_dir))


def product_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the denormalized product catalog and return the saved table."""
    catalog = products.product_catalog(open_dataset(spark, data_dir))
    return save_tables(resolve_output_folder(spark, output), product_catalog=catalog)[
        "product_catalog"
    ]


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return each product's days of stock cover and its shortfall against open carts."""
    return products.stock_cover(open_dataset(spark, data_dir), as_of)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return baskets.bought_together(open_dataset(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size."""
    return baskets.find_frequent_itemsets(open_dataset(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its orders, spending, cart, reviews, views and searches."""
    return customers.customer_summary(open_dataset(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm_scores(open_dataset(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for buyer cohorts defined by first order month."""
    return customers.cohort_retention(open_dataset(spark, data_dir))


def abandoned_carts(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return non-empty carts idle for over a week, valued at cart and list prices."""
    return customers.abandoned_carts(open_dataset(spark, data_dir), as_of)


def verified_review_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average users' latest ratings per product, for all reviewers and for verified buyers."""
    return customers.verified_review_ratings(open_dataset(spark, data_dir))


def payment_method_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment attempts, outcomes and the amount collected per month and method."""
    return fulfilment.payment_method_outcomes(open_dataset(spark, data_dir))


def carrier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment counts and exact median and p90 transit times per carrier and month."""
    return fulfilment.carrier_delivery_times(open_dataset(spark, data_dir))


def fulfilment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed, shipped, delivered, awaiting shipment and in transit per day."""
    return fulfilment.fulfilment_backlog(open_dataset(spark, data_dir))


def view_to_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sold line to the buyer's last view of the product in the preceding week."""
    return browsing.view_to_order_attribution(open_dataset(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view, order and review conversion funnel for each category."""
    return browsing.category_conversion(open_dataset(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over product-to-product browsing transitions."""
    return browsing.compute_product_page_rank(open_dataset(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are connected by shared browser sessions."""
    return browsing.linked_accounts(open_dataset(spark, data_dir))


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, distinct users and zero-result searches per keyword."""
    return search.search_keywords(open_dataset(spark, data_dir))


def search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for search queries that never return results."""
    return search.search_corrections(open_dataset(spark, data_dir))


def approx_product_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sessions and users that viewed each product."""
    return sketches.approx_product_audience(open_dataset(spark, data_dir))


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per day, and estimate daily, weekly and monthly active users from them."""
    daily_sketches = sketches.daily_user_sketches(open_dataset(spark, data_dir))
    stored = save_tables(
        resolve_output_folder(spark, output), daily_user_sketches=daily_sketches
    )
    return sketches.estimate_rolling_active_users(stored["daily_user_sketches"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return sketches.approx_order_value_quantiles(open_dataset(spark, data_dir))


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent search queries (heavy hitters) with estimated counts."""
    return sketches.approx_frequent_searches(open_dataset(spark, data_dir))
