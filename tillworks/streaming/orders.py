"""Streaming jobs that create orders, update order status and aggregate order lines."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import now, utc_day
from tillworks.functions.numbers import money_sum
from tillworks.operators.checkout import checkout
from tillworks.operators.joins import splittable_join
from tillworks.operators.keys import advance_key_sequences
from tillworks.operators.requests import (
    OUTCOMES_TABLE,
    QUARANTINE_TABLE,
    accepted,
    read_updates,
    rejected,
)
from tillworks.operators.sales import dated_orders, with_product
from tillworks.operators.updates import (
    STATUS_VERSIONS_TABLE,
    resolve_status_updates,
    status_changes,
)
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.changes import Change, Changes
from tillworks.sources.scratch import materialize
from tillworks.streaming.runner import (
    Sink,
    filter_to_key_range,
    unseen,
    drop_existing_rows,
)

CHECKOUTS_TABLE = "checkouts"
CATEGORY_SALES_TABLE = "daily_category_sales"
COUNTED_ORDERS_TABLE = "category_orders_counted"
COUNTED_LINES_TABLE = "category_lines_counted"


def _filter_lookup_tables(requests: DataFrame, tables: Tables) -> Tables:
    """Filter the checkout lookup tables to the rows referenced by the requests.

    A batch is small relative to these tables, so they are filtered at scan time without a shuffle.
    """
    cart_ids = requests.select("cart_id").distinct()
    lines = materialize(
        splittable_join(tables["cart_items"], cart_ids, "cart_id", "left_semi")
    )
    filtered = {"cart_items": lines}
    for name, referencing_df in (
        ("shop_users", requests),
        ("addresses", requests),
        ("products", lines),
    ):
        key = ENTITIES[name].key
        filtered[name] = tables[name].join(
            referencing_df.select(key).distinct(), key, "left_semi"
        )
    return ChainMap(filtered, tables)


def stream_checkout(
    requests: DataFrame, sink: Sink, as_of: datetime | None = None
) -> StreamingQuery:
    """Process checkout requests arriving in request_id order and record the orders in `checkouts`.

    Requests redelivered in a later batch are deduplicated against the ledger. Each batch persists
    the next available keys, so the following batch doesn't have to scan all orders to find them.
    """

    def process_batch(tables: Tables, batch: DataFrame) -> Changes:
        new_requests = unseen(batch, tables, OUTCOMES_TABLE, "request_id")
        result = checkout(
            _filter_lookup_tables(new_requests, tables), new_requests, as_of or now()
        )
        orders = accepted(result.requests).selectExpr(
            "request_id",
            "new_key AS order_id",
            "cart_id",
            "user_id",
            "line_count",
            "total_amount",
        )
        inserted = {
            name: result.changes[name].added for name in ("shop_orders", "order_items")
        }
        return {
            **result.with_ledger(),
            **advance_key_sequences(tables, inserted),
            CHECKOUTS_TABLE: Change(orders),
        }

    return sink.start("checkout", process_batch, requests.where("verb = 'checkout'"))


def _compute_order_status_changes(tables: Tables, batch: DataFrame) -> Changes:
    updates = materialize(read_updates(batch, "shop_orders"))
    invalid = rejected(updates)
    if QUARANTINE_TABLE in tables:
        invalid = drop_existing_rows(invalid, tables[QUARANTINE_TABLE], "request_id")
    filtered_tables = {
        name: filter_to_key_range(tables[name], updates, "order_id").join(
            updates, "order_id", "left_semi"
        )
        for name in ("shop_orders", STATUS_VERSIONS_TABLE)
        if name in tables
    }
    return {
        **status_changes(resolve_status_updates(filtered_tables, updates)),
        QUARANTINE_TABLE: Change(invalid),
    }


def stream_order_status(requests: DataFrame, sink: Sink) -> StreamingQuery:
    """Merge possibly out-of-order status updates into `shop_orders` and quarantine invalid ones."""
    updates = requests.where("verb = 'update' AND entity = 'shop_orders'")
    return sink.start("order_status", _compute_order_status_changes, updates)


def _compute_category_sales_changes(tables: Tables, batch: DataFrame) -> Changes:
    batch = unseen(batch, tables, COUNTED_LINES_TABLE, "order_item_id")
    orders = filter_to_key_range(dated_orders(tables), batch, "order_id")
    sales = (
        with_product(batch.join(orders, "order_id"), tables, "category_id")
        .groupBy("order_id", "category_id", utc_day("order_date").alias("order_day"))
        .agg(F.sum("qty").alias("units"), money_sum("total_price").alias("revenue"))
        .withColumn("orders_count", F.lit(1))
    )
    if COUNTED_ORDERS_TABLE in tables:
        counted_orders = filter_to_key_range(
            tables[COUNTED_ORDERS_TABLE], batch, "order_id"
        ).toDF("counted", "under")
        sales = sales.join(
            counted_orders,
            F.expr("order_id = counted AND category_id <=> under"),
            "left",
        )
        sales = sales.withColumn("orders_count", F.isnull("counted").cast("int"))
    sales = materialize(sales)
    totals = sales.select(
        "order_day", "category_id", "units", "revenue", "orders_count"
    )
    if CATEGORY_SALES_TABLE in tables:
        totals = totals.unionByName(tables[CATEGORY_SALES_TABLE])
    return {
        COUNTED_LINES_TABLE: Change(batch.select("order_item_id")),
        COUNTED_ORDERS_TABLE: Change(
            sales.where("orders_count = 1").select("order_id", "category_id")
        ),
        CATEGORY_SALES_TABLE: totals.groupBy("order_day", "category_id").agg(
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            F.sum("orders_count").alias("orders_count"),
        ),
    }


def stream_category_sales(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update `daily_category_sales` from order lines that may arrive out of order.

    State tables track the lines and (order, category) pairs already counted. This avoids double
    counting redelivered lines and orders whose lines span multiple batches.
    """
    return sink.start("category_sales", _compute_category_sales_changes, lines)
