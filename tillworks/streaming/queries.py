"""Entry points that backfill each streaming job from landing data in multiple batches.

Each job writes its tables to `output`, which defaults to a new scratch folder, and returns the
final state of the table it maintains.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.clock import LANDING_TIME
from tillworks.operators.updates import STATUS_VERSIONS_TABLE
from tillworks.sources.dataset import Dataset, open_dataset
from tillworks.sources.landing import REQUESTS_TABLE
from tillworks.sources.scratch import resolve_output_folder
from tillworks.streaming import browsing, orders, stock
from tillworks.streaming.backfill import backfill
from tillworks.streaming.runner import Sink


def _backfill(
    job: Callable,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *table_names: str,
) -> Dataset:
    sink = Sink(open_dataset(spark, data_dir), resolve_output_folder(spark, output))
    return backfill(job, data_dir, table_names, sink)


def stream_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Return the inventory after applying all streamed order lines."""
    job = partial(stock.stream_inventory, as_of=as_of)
    return _backfill(job, spark, data_dir, output, "order_items")["inventory"]


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Return the low-stock and sold-out alerts triggered by streamed order lines."""
    job = partial(stock.stream_stock_alerts, as_of=as_of)
    return _backfill(job, spark, data_dir, output, "order_items")[stock.ALERTS_TABLE]


def stream_checkout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Return the orders created from streamed checkout requests."""
    job = partial(orders.stream_checkout, as_of=as_of)
    return _backfill(job, spark, data_dir, output, REQUESTS_TABLE)[
        orders.CHECKOUTS_TABLE
    ]


def stream_order_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each order's status after all streamed updates, with the request that set it."""
    state = _backfill(
        orders.stream_order_status, spark, data_dir, output, REQUESTS_TABLE
    )
    statuses = state["shop_orders"].select("order_id", "status")
    return statuses.join(state[STATUS_VERSIONS_TABLE], "order_id", "left")


def stream_category_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily units, revenue and order counts per category from streamed order lines."""
    state = _backfill(
        orders.stream_category_sales, spark, data_dir, output, "order_items"
    )
    return state[orders.CATEGORY_SALES_TABLE]


def stream_view_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily view counts per product from streamed views."""
    state = _backfill(
        browsing.stream_view_counts, spark, data_dir, output, "product_views"
    )
    return state[browsing.VIEW_COUNTS_TABLE]


def stream_browse_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return streamed views sessionized into visits using a 30-minute inactivity gap."""
    state = _backfill(
        browsing.stream_browse_visits, spark, data_dir, output, "product_views"
    )
    return state[browsing.VISITS_TABLE]


def stream_search_followups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each streamed search with the count of views that followed within five minutes."""
    log_tables = ("product_search_logs", "product_views")
    state = _backfill(
        browsing.stream_search_followups, spark, data_dir, output, *log_tables
    )
    return state[browsing.FOLLOW_UPS_TABLE].drop("user_id", "time")
