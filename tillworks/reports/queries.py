"""Entry points that run the standard reports on a landing copy or dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.clock import LANDING_TIME
from tillworks.operators.stock import LOW_STOCK_THRESHOLD
from tillworks.reports import standard
from tillworks.reports.views import (
    BEST_SELLING_VIEW,
    CATEGORY_REVENUE_VIEW,
    publish_view,
)
from tillworks.sources.dataset import open_dataset


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, using only orders that count as sales."""
    return standard.best_sellers(open_dataset(spark, data_dir))


def best_sellers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units ordered for every product with an order line, regardless of order status."""
    return standard.best_sellers_all(open_dataset(spark, data_dir))


def best_selling_30d(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Publish and return the view of units and revenue per product in the last 30 days."""
    report = standard.best_selling_30d(open_dataset(spark, data_dir), as_of)
    return publish_view(report, BEST_SELLING_VIEW)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line revenue per category, regardless of order status."""
    return standard.category_revenue(open_dataset(spark, data_dir))


def category_revenue_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line revenue per category, using only orders that count as sales."""
    return standard.category_revenue(open_dataset(spark, data_dir), counted_only=True)


def category_revenue_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category name, recomputed from quantities and unit prices."""
    return standard.category_revenue_computed(open_dataset(spark, data_dir))


def category_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of revenue and distinct orders per category."""
    report = standard.category_revenue_orders(open_dataset(spark, data_dir))
    return publish_view(report, CATEGORY_REVENUE_VIEW)


def monthly_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return order totals per month over the last six months."""
    return standard.monthly_revenue(open_dataset(spark, data_dir), as_of)


def order_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Return a user's orders with their order lines, newest first."""
    return standard.order_history(open_dataset(spark, data_dir), user_id)


def most_viewed(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return the 20 most viewed products in the last 30 days."""
    return standard.most_viewed(open_dataset(spark, data_dir), as_of)


def views_vs_sales(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Compare views with units sold in the last 30 days for the top 50 products."""
    return standard.views_vs_sales(open_dataset(spark, data_dir), as_of)


def top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent search queries."""
    return standard.top_searches(open_dataset(spark, data_dir))


def product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average rating and review count for every product."""
    return standard.product_ratings(open_dataset(spark, data_dir))


def low_stock(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return products whose stock is below `threshold`."""
    return standard.low_stock(open_dataset(spark, data_dir), threshold)
