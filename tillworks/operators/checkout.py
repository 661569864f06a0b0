"""Convert carts to orders for a batch of checkout requests.

The result matches sequential processing in request_id order. A rejected request changes nothing
and a successful one empties its cart, so each cart is claimed by the first request with a valid
buyer. This takes one aggregate per cart, regardless of how many requests target it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import is_amount_in_range, zero_if_null
from tillworks.operators.joins import splittable_join
from tillworks.operators.keys import next_key
from tillworks.operators.ordering import assign_keys
from tillworks.operators.requests import (
    EMPTY,
    ORDERED,
    REFUSED,
    ApplyResult,
    is_pending,
    require_row,
    select_requests,
    stored_lifetimes,
)
from tillworks.operators.rows import apply_defaults
from tillworks.operators.stock import deduct_stock
from tillworks.schema import AMOUNT_TYPE, ENTITIES, Tables
from tillworks.sources.changes import Change

# Sort order used when converting cart lines to order lines.
LINE_ORDER = ("request_id", "cart_item_id")


def line_amount() -> Column:
    """Compute a cart line's amount from the price stored in the cart, not the list price."""
    return F.col("quantity") * F.col("unit_price")


def cart_totals(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each checkout request's cart total, which is null for an empty cart or on overflow."""
    carts = (
        tables["cart_items"]
        .groupBy("cart_id")
        .agg(F.count("*").alias("line_count"), F.sum(line_amount()).alias("total"))
    )
    checkouts = select_requests(
        requests.select("request_id", "verb", "cart_id"), "checkout"
    )
    return splittable_join(checkouts, carts, "cart_id", "left").select(
        "request_id",
        "cart_id",
        zero_if_null("line_count").alias("line_count"),
        F.col("total").try_cast(AMOUNT_TYPE).alias("total"),
    )


def validate_buyer(
    checkouts: DataFrame, users: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Reject requests whose user or address (if provided) does not exist."""
    return require_row(
        require_row(checkouts, users, REFUSED), addresses, REFUSED, optional=True
    )


def claim_carts(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each non-empty cart with its line count, total and claiming request, if any.

    Carts with an unknown product or an amount overflow cannot be claimed.
    """
    known_products = tables["products"].select("product_id", F.lit(True).alias("known"))
    carts = (
        tables["cart_items"]
        .join(known_products, "product_id", "left")
        .groupBy("cart_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_amount()).try_cast(AMOUNT_TYPE).alias("total_amount"),
            F.bool_and(F.isnotnull("known") & is_amount_in_range(line_amount())).alias(
                "sound"
            ),
        )
    )
    # No need to deduplicate: duplicates don't affect which request comes first.
    checkouts = validate_buyer(
        requests.where("verb = 'checkout'").withColumn(
            "outcome", F.lit(None).cast("string")
        ),
        stored_lifetimes(tables, "shop_users"),
        stored_lifetimes(tables, "addresses"),
    )
    first_checkouts = (
        checkouts.where(is_pending())
        .groupBy("cart_id")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min_by("user_id", "request_id").alias("user_id"),
            F.min_by("address_id", "request_id").alias("address_id"),
        )
    )
    is_orderable = F.col("sound") & F.isnotnull("total_amount")
    return (
        carts.join(first_checkouts, "cart_id", "left")
        .withColumn("request_id", F.when(is_orderable, F.col("request_id")))
        .drop("sound")
    )


def _filter_claimed(carts: DataFrame) -> DataFrame:
    return carts.where("request_id IS NOT NULL")


def assign_order_ids(tables: Tables, carts: DataFrame) -> DataFrame:
    """Assign an `order_id` to each claimed cart, continuing the existing key sequence."""
    start_key = next_key(tables, "shop_orders")
    is_claimed = F.isnotnull("request_id")
    return assign_keys(
        carts, "order_id", ["request_id", "cart_id"], start_key, is_claimed
    )


def build_order_headers(carts: DataFrame, as_of: datetime | None) -> DataFrame:
    """Build order headers for carts with an `order_id`: pending, dated now and without shipping."""
    headers = _filter_claimed(carts).select(
        "order_id", "user_id", "address_id", "total_amount"
    )
    return apply_defaults(headers, "shop_orders", as_of)


def claimed_cart_lines(cart_items: DataFrame, carts: DataFrame) -> DataFrame:
    """Join cart lines to their claimed carts and add a `qty` column."""
    lines = splittable_join(cart_items, _filter_claimed(carts), "cart_id")
    return lines.withColumn("qty", F.col("quantity"))


def build_order_items(tables: Tables, carts: DataFrame) -> DataFrame:
    """Build order lines for carts with an `order_id`, continuing the existing key sequence."""
    lines = claimed_cart_lines(tables["cart_items"], carts).select(
        *LINE_ORDER,
        "order_id",
        "product_id",
        "qty",
        F.col("unit_price").cast(AMOUNT_TYPE),
        line_amount().cast(AMOUNT_TYPE).alias("total_price"),
    )
    start_key = next_key(tables, "order_items")
    keyed_lines = assign_keys(lines, "order_item_id", LINE_ORDER, start_key)
    return keyed_lines.select(ENTITIES["order_items"].columns)


def clear_carts(carts: DataFrame) -> Change:
    """Delete the lines of claimed carts, leaving the carts themselves unchanged."""
    return Change(removed=_filter_claimed(carts).select("cart_id"), key=["cart_id"])


def checkout(
    tables: Tables, requests: DataFrame, as_of: datetime | None
) -> ApplyResult:
    """Process checkout requests: create orders and order lines, deduct stock and clear the carts.

    Cart ownership and stock availability are not validated. Successful requests include the order's
    key as `new_key`, its `line_count` and its `total_amount`.
    """
    carts = assign_order_ids(tables, claim_carts(tables, requests))
    lines = build_order_items(tables, carts)
    claims = carts.select(
        "cart_id",
        F.col("request_id").alias("claimed_by"),
        F.col("order_id").alias("new_key"),
        "line_count",
        "total_amount",
    )
    is_ordered = F.col("request_id") == F.col("claimed_by")
    is_empty = F.isnull("line_count") | (F.col("request_id") > F.col("claimed_by"))
    order_columns = ("new_key", "line_count", "total_amount")
    checkouts = (
        splittable_join(
            select_requests(requests, "checkout"), claims, "cart_id", "left"
        )
        .withColumn(
            "outcome",
            F.when(is_ordered, ORDERED).when(is_empty, EMPTY).otherwise(REFUSED),
        )
        .withColumns(
            {column: F.when(is_ordered, F.col(column)) for column in order_columns}
        )
        .drop("claimed_by")
    )
    return ApplyResult(
        checkouts,
        {
            "shop_orders": Change(build_order_headers(carts, as_of)),
            "order_items": Change(lines),
            **deduct_stock(tables, lines, as_of),
            "cart_items": clear_carts(carts),
        },
    )
