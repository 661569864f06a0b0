"""Apply queued updates to inventory, products and order statuses, as if run in request_id order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.inserts import validate_inserts
from tillworks.operators.joins import union_all
from tillworks.operators.ordering import range_partition
from tillworks.operators.requests import (
    MAX_POSITION,
    INSERTED,
    MISSING,
    ORPHAN,
    UPDATABLE_COLUMNS,
    UPDATED,
    ApplyResult,
    accepted,
    is_provided,
    is_pending,
    read_updates,
    require_row,
    settle,
    stored_lifetimes,
)
from tillworks.operators.rows import apply_updates
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.changes import Change, Changes
from tillworks.sources.scratch import materialize

# Tracks the request that last set each order's status.
STATUS_VERSIONS_TABLE = "order_status_versions"


def merge_inventory(
    tables: Tables, requests: DataFrame, as_of: datetime | None
) -> ApplyResult:
    """Apply inventory inserts and updates. An update's row must exist at that point in the queue."""
    columns = ENTITIES["inventory"].columns
    inserts = materialize(
        settle(validate_inserts(tables, requests, "inventory", as_of), INSERTED)
    )
    new_rows = accepted(inserts)
    new_lifetimes = new_rows.select(
        "product_id",
        F.col("request_id").alias("born"),
        F.lit(MAX_POSITION).alias("died"),
    )
    lifetimes = stored_lifetimes(tables, "inventory").unionByName(new_lifetimes)
    updates = require_row(read_updates(requests, "inventory"), lifetimes, MISSING)
    updates = materialize(settle(updates, UPDATED))
    combined_df = union_all([tables["inventory"], new_rows.select(*columns, "outcome")])
    merged_df = apply_updates(
        combined_df,
        "inventory",
        accepted(updates),
        UPDATABLE_COLUMNS["inventory"],
        as_of,
    )
    flagged_df = merged_df.select(
        *columns, (F.col("updated") | F.isnotnull("outcome")).alias("touched")
    )
    change = Change.from_marked(flagged_df, "product_id", "touched")
    return ApplyResult(union_all([inserts, updates]), {"inventory": change})


def validate_product_updates(
    requests: DataFrame, product_lifetimes: DataFrame, category_lifetimes: DataFrame
) -> DataFrame:
    """Validate product updates against product and category lifetimes, and assign their outcomes."""
    updates = require_row(
        read_updates(requests, "products"), product_lifetimes, MISSING
    )
    return settle(
        require_row(updates, category_lifetimes, ORPHAN, optional=True), UPDATED
    )


def _product_updates(tables: Tables, requests: DataFrame) -> DataFrame:
    lifetimes = [stored_lifetimes(tables, name) for name in ("products", "categories")]
    return validate_product_updates(requests, *lifetimes)


def update_products(
    tables: Tables, requests: DataFrame, as_of: datetime | None
) -> ApplyResult:
    """Apply price, brand and category updates. Each request is applied or rejected atomically."""
    updates = materialize(_product_updates(tables, requests))
    products = apply_updates(
        tables["products"],
        "products",
        accepted(updates),
        UPDATABLE_COLUMNS["products"],
        as_of,
    )
    flagged_df = products.select(*ENTITIES["products"].columns, "updated")
    return ApplyResult(
        updates, {"products": Change.from_marked(flagged_df, "product_id", "updated")}
    )


def price_history(tables: Tables, requests: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history: the stored price, then a version per change."""
    updates = accepted(_product_updates(tables, requests)).where(is_provided("price"))
    prices = union_all(
        [
            tables["products"].select("product_id", "price"),
            updates.select("product_id", "price", "request_id", "requested_at"),
        ]
    )
    is_new_version = ~F.col("price").eqNullSafe(F.col("previous.price"))
    versions = (
        range_partition(prices, ["product_id"], [F.col("request_id").asc_nulls_first()])
        .preceding(maxima={"previous": F.struct("request_id", "price")})
        .preceding(sums={"earlier": is_new_version.cast("int")})
        .rows.where(is_new_version)
        .withColumn("version", F.coalesce(F.col("earlier") + 1, F.lit(1)).cast("int"))
    )
    # Emit each version twice: once for its own row and once to close the previous version.
    is_own_version = F.col("ends_previous") == 0
    return (
        versions.withColumn("ends_previous", F.explode(F.lit([0, 1])))
        .groupBy(
            "product_id", (F.col("version") - F.col("ends_previous")).alias("version")
        )
        .agg(
            F.max(F.when(is_own_version, F.col("price"))).alias("price"),
            F.max(F.when(is_own_version, F.col("request_id"))).alias("from_request_id"),
            F.max(F.when(~is_own_version, F.col("request_id"))).alias("to_request_id"),
            F.max(F.when(is_own_version, F.col("requested_at"))).alias("changed_at"),
        )
        .where("version > 0")
    )


def resolve_status_updates(tables: Tables, updates: DataFrame) -> DataFrame:
    """Return the orders that have a valid status update, with their new `status` and `old_status`.

    The update with the highest request_id wins, including across runs, which are tracked in
    `STATUS_VERSIONS_TABLE`. Duplicate and stale updates are therefore ignored.
    """
    latest_updates = (
        updates.where(is_pending())
        .groupBy("order_id")
        .agg(
            F.max_by("status", "request_id").alias("status"),
            F.max("request_id").alias("request_id"),
        )
    )
    # Use inner joins with both stored tables so that a small set of updates can be broadcast.
    orders = tables["shop_orders"].withColumnRenamed("status", "old_status")
    updated_orders = orders.join(latest_updates, "order_id")
    if STATUS_VERSIONS_TABLE in tables:
        versions = tables[STATUS_VERSIONS_TABLE].join(latest_updates, "order_id")
        stale_updates = versions.where("request_id <= last_request_id")
        updated_orders = updated_orders.join(stale_updates, "order_id", "left_anti")
    return materialize(updated_orders)


def status_changes(updated_orders: DataFrame) -> Changes:
    """Build the order and status version upserts from the result of `resolve_status_updates`."""
    versions = updated_orders.select(
        "order_id", F.col("request_id").alias("last_request_id")
    )
    return {
        "shop_orders": Change(
            updated_orders.select(ENTITIES["shop_orders"].columns), key=["order_id"]
        ),
        STATUS_VERSIONS_TABLE: Change(versions, key=["order_id"]),
    }
