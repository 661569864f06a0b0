"""Jobs that store reports and incrementally refresh the category summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillworks.analytics.revenue import update_category_summary, category_summary
from tillworks.operators.requests import read_updates
from tillworks.operators.updates import resolve_status_updates, status_changes
from tillworks.reports import standard
from tillworks.sources.dataset import Dataset, publish, save_tables

CATEGORY_SUMMARY_TABLE = "category_summary"


def run_reports(
    dataset: Dataset, output: str, as_of: datetime, user_id: int
) -> Dataset:
    """Save the eight standard reports, all using the same dataset version and `as_of` timestamp."""
    return save_tables(
        output,
        best_sellers=standard.best_sellers(dataset),
        category_revenue=standard.category_revenue(dataset),
        order_history=standard.order_history(dataset, user_id),
        most_viewed=standard.most_viewed(dataset, as_of),
        top_searches=standard.top_searches(dataset),
        views_vs_sales=standard.views_vs_sales(dataset, as_of),
        product_ratings=standard.product_ratings(dataset),
        monthly_revenue=standard.monthly_revenue(dataset, as_of),
    )


def store_category_summary(dataset: Dataset, output: str) -> Dataset:
    """Fully recompute revenue and order counts per category, and store them in the dataset."""
    return publish(dataset, output, {CATEGORY_SUMMARY_TABLE: category_summary(dataset)})


def refresh_category_summary(
    dataset: Dataset, requests: DataFrame, output: str
) -> Dataset:
    """Apply queued status updates, and incrementally update the summary for the affected orders.

    The orders and the summary are published together, so replaying the same requests is idempotent.
    """
    updated_orders = resolve_status_updates(
        dataset, read_updates(requests, "shop_orders")
    )
    summary = update_category_summary(
        dataset, dataset[CATEGORY_SUMMARY_TABLE], updated_orders
    )
    return publish(
        dataset,
        output,
        {**status_changes(updated_orders), CATEGORY_SUMMARY_TABLE: summary},
    )
