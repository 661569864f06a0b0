"""Entry points that run the batch jobs on landing data and its write request queue.

Jobs that write publish to `output`, which defaults to a new folder in shared storage, and return a
DataFrame that describes the result.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import LANDING_TIME
from tillworks.operators import accounts, checkout, deletes, rekeying, stock, updates
from tillworks.operators.joins import union_all
from tillworks.operators.requests import (
    INSERTED,
    MALFORMED,
    OUTCOMES_TABLE,
    UPDATED,
    accepted,
    read_inserts,
)
from tillworks.plans import loading, mart, summaries, writes
from tillworks.schema import ENTITIES
from tillworks.sources.dataset import open_dataset, publish, save_tables
from tillworks.sources.landing import read_requests
from tillworks.sources.scratch import resolve_output_folder


def _run_write_job(
    job: Callable[..., writes.JobResult],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    as_of: datetime,
) -> writes.JobResult:
    dataset = open_dataset(spark, data_dir)
    requests = read_requests(spark, data_dir)
    return job(dataset, requests, as_of, resolve_output_folder(spark, output))


def _run_deletes(
    spark: SparkSession, data_dir: str, output: str | None, *table_names: str
) -> DataFrame:
    dataset = open_dataset(spark, data_dir)
    requests = read_requests(spark, data_dir)
    published = writes.run_delete_requests(
        dataset, requests, resolve_output_folder(spark, output), *table_names
    )
    return published[deletes.EFFECTS_TABLE]


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Load all fifteen tables and return the row count and key range of each."""
    dataset = loading.load_dataset(
        spark, data_dir, resolve_output_folder(spark, output), as_of
    )
    return loading.describe_tables(dataset)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the valid rows, quarantine the rest, and count each entity's rows by verdict."""
    dataset = loading.load_with_quarantine(
        spark, data_dir, resolve_output_folder(spark, output)
    )
    return loading.count_verdicts(dataset)


def write_clustered_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster eight tables for lookups and return the row count and key range of each partition."""
    clustered = loading.write_clustered(
        open_dataset(spark, data_dir), resolve_output_folder(spark, output)
    )
    return loading.describe_slices(clustered)


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
    user_id: int = 1,
) -> DataFrame:
    """Save the eight standard reports and return the row count of each."""
    dataset = open_dataset(spark, data_dir)
    reports = summaries.run_reports(
        dataset, resolve_output_folder(spark, output), as_of, user_id
    )
    return union_all(
        df.agg(F.lit(name).alias("report"), F.count("*").alias("row_count"))
        for name, df in reports.items()
    )


def append_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Insert queued addresses, products, order lines, payments and reviews; return the outcomes."""
    result = _run_write_job(writes.append_rows, spark, data_dir, output, as_of)
    return result.dataset[OUTCOMES_TABLE].select(
        "request_id", "entity", "outcome", "new_key"
    )


def append_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Register queued accounts and return each request's outcome and new user_id."""
    result = _run_write_job(writes.append_users, spark, data_dir, output, as_of)
    return result.dataset[OUTCOMES_TABLE].selectExpr(
        "request_id", "outcome", "new_key AS user_id"
    )


def append_cart_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Add queued lines to carts and return each request's outcome and new line."""
    is_inserted = F.col("outcome") == INSERTED
    return _run_write_job(
        writes.append_cart_items, spark, data_dir, output, as_of
    ).requests.select(
        "request_id",
        "outcome",
        F.col("new_key").alias("cart_item_id"),
        *(
            F.when(is_inserted, F.col(column)).alias(column)
            for column in ("quantity", "unit_price")
        ),
    )


def append_order_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Insert queued order lines and return the lines added and the remaining stock per product."""
    result = _run_write_job(writes.append_order_items, spark, data_dir, output, as_of)
    return (
        accepted(result.requests)
        .groupBy("product_id")
        .agg(F.count("*").alias("lines_added"), F.sum("qty").alias("units_added"))
        .join(result.dataset["inventory"].drop("last_updated"), "product_id", "left")
    )


def apply_address_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued address inserts with defaults for omitted columns, before validation."""
    addresses = read_inserts(read_requests(spark, data_dir), "addresses", as_of=None)
    parsed_addresses = addresses.where(~F.col("outcome").eqNullSafe(MALFORMED))
    return parsed_addresses.select("request_id", *ENTITIES["addresses"].columns[1:])


def insert_missing_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Backfill missing inventory rows and return the inventory with the new rows flagged."""
    dataset = open_dataset(spark, data_dir)
    published = writes.insert_missing_inventory(
        dataset, as_of, resolve_output_folder(spark, output)
    )
    existing_keys = dataset["inventory"].select(
        "product_id", F.lit(False).alias("is_new")
    )
    return (
        published["inventory"]
        .join(existing_keys, "product_id", "left")
        .fillna(True, "is_new")
    )


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart totals for each queued checkout request, without checking out."""
    return checkout.cart_totals(
        open_dataset(spark, data_dir), read_requests(spark, data_dir)
    )


def checkout_carts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Process the queued checkout requests and return each request's outcome and new order."""
    published = _run_write_job(
        writes.checkout_carts, spark, data_dir, output, as_of
    ).dataset
    outcomes = published[OUTCOMES_TABLE]
    is_new = F.col("order_id") >= outcomes.agg(F.min("new_key")).scalar()
    orders = published["shop_orders"].where(is_new)
    header_cols = [
        "user_id",
        "address_id",
        "total_amount",
        "shipping_amount",
        "status",
        "order_date",
    ]
    joined_df = outcomes.join(orders, F.expr("new_key = order_id"), "left")
    return joined_df.select("request_id", "outcome", "order_id", *header_cols)


def checkout_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return the order headers that the queued checkout requests would create."""
    dataset = open_dataset(spark, data_dir)
    carts = checkout.claim_carts(dataset, read_requests(spark, data_dir))
    return checkout.build_order_headers(
        checkout.assign_order_ids(dataset, carts), as_of
    )


def checkout_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that the queued checkout requests would create."""
    dataset = open_dataset(spark, data_dir)
    carts = checkout.claim_carts(dataset, read_requests(spark, data_dir))
    return checkout.build_order_items(
        dataset, checkout.assign_order_ids(dataset, carts)
    )


def checkout_clear_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart lines that remain after processing the queued checkout requests."""
    dataset = open_dataset(spark, data_dir)
    carts = checkout.claim_carts(dataset, read_requests(spark, data_dir))
    return checkout.clear_carts(carts).applied_to(dataset["cart_items"])


def checkout_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = LANDING_TIME
) -> DataFrame:
    """Return the inventory after processing the queued checkout requests."""
    dataset = open_dataset(spark, data_dir)
    carts = checkout.claim_carts(dataset, read_requests(spark, data_dir))
    lines = checkout.claimed_cart_lines(dataset["cart_items"], carts)
    return stock.deplete_inventory(
        dataset["inventory"], lines, as_of, checkout.LINE_ORDER
    )


def deplete_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Deduct each order line from stock and reservations exactly once; return the new inventory."""
    dataset = open_dataset(spark, data_dir)
    changes = stock.deduct_unapplied_lines(dataset, as_of)
    return publish(dataset, resolve_output_folder(spark, output), changes)["inventory"]


def merge_inventory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Merge queued inserts and updates into the inventory and return the new inventory."""
    return _run_write_job(
        writes.merge_inventory, spark, data_dir, output, as_of
    ).dataset["inventory"]


def update_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Apply queued product updates; return the targeted products with applied and rejected counts."""
    result = _run_write_job(writes.update_products, spark, data_dir, output, as_of)
    is_applied = F.col("outcome") == UPDATED
    counts = result.requests.groupBy("product_id").agg(
        F.count_if(is_applied).alias("applied"),
        F.count_if(~is_applied).alias("rejected"),
    )
    products = result.dataset["products"].select(
        "product_id", "category_id", "brand", "price"
    )
    return products.join(counts, "product_id")


def product_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return each product's price history, derived from the queued updates."""
    history = updates.price_history(
        open_dataset(spark, data_dir), read_requests(spark, data_dir)
    )
    return save_tables(resolve_output_folder(spark, output), price_history=history)[
        "price_history"
    ]


def refresh_category_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return revenue per category before and after applying the queued status updates."""
    output = resolve_output_folder(spark, output)
    before = summaries.store_category_summary(open_dataset(spark, data_dir), output)
    after = summaries.refresh_category_summary(
        before, read_requests(spark, data_dir), output
    )
    summary_before, summary_after = (
        dataset[summaries.CATEGORY_SUMMARY_TABLE].toDF(
            "category_id", f"revenue_{suffix}", f"orders_{suffix}"
        )
        for dataset, suffix in ((before, "before"), (after, "after"))
    )
    return summary_before.join(summary_after, "category_id")


def build_sales_mart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the sales star schema and return its fact table, with shipping allocated to the cent."""
    sales_mart = mart.build_sales_mart(
        open_dataset(spark, data_dir), resolve_output_folder(spark, output)
    )
    return sales_mart[mart.FACT_TABLE]


def merge_duplicate_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge accounts that share an email or phone, and count reassigned rows per removed account."""
    dataset = open_dataset(spark, data_dir)
    result = accounts.merge_accounts(dataset)
    publish(dataset, resolve_output_folder(spark, output), result.changes)
    return result.report


def assign_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new gapless keys to all orders, sorted by date, and to their lines."""
    return rekeying.assign_order_keys(open_dataset(spark, data_dir))


def replay_write_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Replay the whole queue in order and return each request's outcome and generated key."""
    return _run_write_job(writes.replay_queue, spark, data_dir, output, as_of).dataset[
        OUTCOMES_TABLE
    ]


def delete_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the queued account deletes and list every row deleted or with a reference set to null."""
    return (
        _run_deletes(spark, data_dir, output, "shop_users").drop("cause_key").distinct()
    )


def delete_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the queued order deletes and list every row removed by each order's cascade."""
    effects = _run_deletes(spark, data_dir, output, "shop_orders")
    return effects.selectExpr("table_name", "row_key", "cause_key AS order_id")


def delete_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the queued products that no line references; list deleted rows and blocked deletes."""
    return (
        _run_deletes(spark, data_dir, output, "products").drop("cause_key").distinct()
    )


def delete_set_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the queued categories and addresses; list them and the rows with nullified references."""
    return _run_deletes(spark, data_dir, output, "categories", "addresses").drop(
        "cause_key"
    )


def blocked_product_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose queued delete is blocked by cart or order lines, with line counts."""
    delete_requests = read_requests(spark, data_dir).where(
        "verb = 'delete' AND entity = 'products'"
    )
    restricted_keys = deletes.find_restricted_keys(
        open_dataset(spark, data_dir), "products", delete_requests
    )
    return restricted_keys.selectExpr(
        "product_id", "cart_items AS cart_lines", "order_items AS order_lines"
    )
