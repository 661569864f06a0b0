"""Deduplicate accounts by merging those that share an email or phone number."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import zero_if_null
from tillworks.functions.text import folded
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.sales import count_events
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.changes import Change, Changes
from tillworks.sources.scratch import materialize

MERGES_TABLE = "merged_accounts"
DROPPED_COUNT_COLUMN = "cart_lines_dropped"

# Tables whose rows are reassigned to the surviving account, mapped to their report count column.
MOVED_COUNT_COLUMNS = {
    "addresses": "addresses_moved",
    "shop_orders": "orders_moved",
    "reviews": "reviews_moved",
    "product_views": "views_moved",
    "product_search_logs": "searches_moved",
}


@dataclass(frozen=True)
class MergeResult:
    """Table changes and a report of each removed account's survivor and moved/dropped rows."""

    changes: Changes
    report: DataFrame


def find_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Map each duplicate `user_id` to `merged_into`, the lowest ID connected by shared contacts.

    Matching is case- and accent-insensitive and ignores null and empty contacts. Accounts sharing
    a contact are linked only to the lowest ID, which connects them without generating all pairs.
    """
    contacts = materialize(
        users.unpivot("user_id", ["email", "phone"], "kind", "contact")
        .where("contact != ''")
        .withColumn("contact", folded("contact"))
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("user_id").alias("lowest"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = splittable_join(contacts, shared_contacts, ["kind", "contact"]).select(
        "user_id", "lowest"
    )
    return connected_components(edges).toDF("user_id", "merged_into")


def _reassign_owner(
    df: DataFrame, key: str, owner_column: str, merges: DataFrame
) -> Change:
    """Replace removed account IDs in `owner_column` with their surviving account IDs."""
    flagged = splittable_join(
        df, merges.toDF(owner_column, "_heir"), owner_column, "left"
    ).withColumns(
        {
            owner_column: F.coalesce("_heir", owner_column),
            "_moved": F.isnotnull("_heir"),
        }
    )
    return Change.from_marked(flagged.drop("_heir"), key, "_moved")


def _build_merge_report(
    tables: Tables, merges: DataFrame, removed_carts: DataFrame
) -> DataFrame:
    counts = []
    for name, column in MOVED_COUNT_COLUMNS.items():
        moved = splittable_join(tables[name], merges, "user_id", "left_semi")
        counts.append(count_events(moved, ENTITIES[name].key, "user_id", column))
    lines = splittable_join(tables["cart_items"], removed_carts, "cart_id", "left_semi")
    cart_sizes = lines.groupBy("cart_id").agg(F.count("*").alias(DROPPED_COUNT_COLUMN))
    counts.append(
        splittable_join(removed_carts, cart_sizes, "cart_id").select(
            "user_id", DROPPED_COUNT_COLUMN
        )
    )
    totals = [
        zero_if_null(F.sum(column)).alias(column)
        for column in (*MOVED_COUNT_COLUMNS.values(), DROPPED_COUNT_COLUMN)
    ]
    by_account = union_all([merges, *counts]).groupBy("user_id")
    return by_account.agg(F.max("merged_into").alias("merged_into"), *totals)


def merge_accounts(tables: Tables) -> MergeResult:
    """Keep the lowest ID in each group of duplicate accounts and reassign the others' rows to it.

    Duplicates are deleted along with their carts. Cart lines are also deleted unless a remaining
    account shares the cart. `MERGES_TABLE` maps every account ever removed to its current survivor.
    Unaffected tables are omitted from the changes, so rerunning the merge rewrites nothing.
    """
    merges = find_duplicate_accounts(tables["shop_users"])
    removed_ids = merges.select("user_id")
    retained_carts = splittable_join(
        tables["carts"], removed_ids, "user_id", "left_anti"
    )
    removed_user_carts = (
        tables["carts"].select("cart_id", "user_id").join(removed_ids, "user_id")
    )
    removed_carts = materialize(
        splittable_join(
            removed_user_carts, retained_carts.select("cart_id"), "cart_id", "left_anti"
        )
    )
    report = materialize(_build_merge_report(tables, merges, removed_carts))
    count_columns = {**MOVED_COUNT_COLUMNS, "cart_items": DROPPED_COUNT_COLUMN}
    affected_counts = report.agg(
        F.count("*").alias("shop_users"),
        *(F.sum(column).alias(name) for name, column in count_columns.items()),
    ).first()

    changes: Changes = {} if MERGES_TABLE in tables else {MERGES_TABLE: merges}
    if affected_counts["shop_users"]:
        changes |= {
            "shop_users": Change(removed=removed_ids, key=["user_id"]),
            "carts": retained_carts,
        }
        if MERGES_TABLE in tables:
            previous_merges = _reassign_owner(
                tables[MERGES_TABLE], "user_id", "merged_into", merges
            )
            changes[MERGES_TABLE] = previous_merges.result.unionByName(merges)
    if affected_counts["cart_items"]:
        changes["cart_items"] = Change(removed=removed_carts, key=["cart_id"])
    for name in MOVED_COUNT_COLUMNS:
        if affected_counts[name]:
            changes[name] = _reassign_owner(
                tables[name], ENTITIES[name].key, "user_id", merges
            )
    return MergeResult(changes, report)
