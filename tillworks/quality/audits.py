"""Audits for data issues that violate no declared constraint, so inserts and checkouts accept them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import splittable_join
from tillworks.operators.stock import (
    OPENING_STOCK_TABLE,
    aggregate_demand,
    unapplied_lines,
)
from tillworks.schema import Tables
from tillworks.sources.dataset import select_columns


def oversold_products(tables: Tables) -> DataFrame:
    """Return products whose peak cumulative demand exceeds stock, with the `shortfall` in units.

    Stock deductions are clamped at 0, which hides the shortfall. Order lines are therefore compared
    with opening stock if available; otherwise only unapplied lines are compared with current stock.
    """
    if OPENING_STOCK_TABLE in tables:
        stock = tables[OPENING_STOCK_TABLE]
        lines = tables["order_items"]
    else:
        stock = tables["inventory"]
        lines = unapplied_lines(tables)
    return (
        stock.join(
            aggregate_demand(lines, ["product_id"], ["order_item_id"]), "product_id"
        )
        .where("peak > stock")
        .selectExpr(
            "product_id", "stock", "units AS units_ordered", "peak - stock AS shortfall"
        )
    )


def misaddressed_orders(tables: Tables) -> DataFrame:
    """Return orders whose address belongs to a user other than the buyer."""
    address_owners = tables["addresses"].selectExpr(
        "address_id", "user_id AS address_owner_id"
    )
    return (
        tables["shop_orders"]
        .join(address_owners, "address_id")
        .where("user_id != address_owner_id")
        .select("order_id", "user_id", "address_id", "address_owner_id")
    )


def ambiguous_main_images(tables: Tables) -> DataFrame:
    """Return products that have images but not exactly one primary image."""
    return (
        select_columns(tables, "product_images", "product_id", "is_primary")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("images"),
            F.count_if("is_primary").alias("primary_images"),
        )
        .where("primary_images != 1")
    )


def resubmitted_reviews(tables: Tables) -> DataFrame:
    """Return reviews that exactly duplicate a review with a lower ID for the same user and product.

    Content is compared by hash to avoid shuffling the full text.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("rating", "title", "body")), 256))
    dedup_keys = ["user_id", "product_id", "content"]
    reviews = (
        tables["reviews"]
        .withColumn("content", content_hash)
        .select("review_id", *dedup_keys)
    )
    duplicate_groups = (
        reviews.groupBy(dedup_keys)
        .agg(F.min("review_id").alias("first_review_id"), F.count("*").alias("sent"))
        .where("sent > 1")
    )
    return (
        splittable_join(reviews, duplicate_groups, dedup_keys)
        .where("review_id > first_review_id")
        .select("review_id", "first_review_id", "user_id", "product_id")
    )
