"""Replay a queue of inserts, updates, deletes and checkouts using joins and aggregations.

The result is identical to running the requests sequentially in request_id order: each request sees
the rows, generated keys, released unique values and stock left by earlier ones. Processing is per
table rather than per request:

1. Compute the lifetime (validity interval) of every potential parent row, in dependency order.
2. Resolve each request's outcome by looking up the lifetimes of the rows it references.
3. Apply all inserts and updates, then deletes. New rows cannot reference a deleted row, so
   cascading at the end removes the same rows as cascading at the time of each delete.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import timestamp_or_now
from tillworks.functions.rules import any_of
from tillworks.operators.checkout import build_order_headers, line_amount
from tillworks.operators.deletes import propagate_deletes
from tillworks.operators.inserts import accept_inserts, inserted_rows, reject_duplicates
from tillworks.operators.joins import disable_broadcast, splittable_join, union_all
from tillworks.operators.keys import next_key
from tillworks.operators.ordering import assign_keys
from tillworks.operators.requests import (
    MAX_POSITION,
    MIN_POSITION,
    DELETED,
    INSERTED,
    MISSING,
    ORPHAN,
    REFUSED,
    UPDATABLE_COLUMNS,
    UPDATED,
    ApplyResult,
    accepted,
    is_pending,
    read_inserts,
    read_updates,
    require_row,
    select_requests,
    settle,
)
from tillworks.operators.rows import apply_updates
from tillworks.operators.stock import (
    LEVEL_COLUMNS,
    aggregate_demand,
    level_after_demand,
    mark_applied,
)
from tillworks.operators.updates import validate_product_updates
from tillworks.replay.lifetimes import (
    births,
    deletes_of,
    or_never,
    settle_unique_inserts,
    the_dead,
    until_deleted,
    until_owner_dies,
)
from tillworks.replay.trade import Trade, TradeSolver
from tillworks.schema import AMOUNT_TYPE, ENTITIES, REQUEST_SCHEMA, Tables
from tillworks.session import run_concurrently
from tillworks.sources.changes import Changes
from tillworks.sources.scratch import materialize

UNSUPPORTED = "unsupported"

DELETABLE_TABLES = ("shop_users", "addresses", "categories", "products", "shop_orders")


class _ReplayState:
    """Intermediate state of a replay: row lifetimes, request outcomes and pre-delete tables."""

    def __init__(self, tables: Tables, requests: DataFrame, as_of: datetime | None):
        self.tables = tables
        self.requests = requests
        self.as_of = as_of
        self.deletes = materialize(select_requests(requests, "delete"))
        insert_requests = requests.where(
            (F.col("verb") == "insert") & F.col("entity").isin(*ENTITIES)
        )
        self.inserted_into = {
            name for name, in insert_requests.select("entity").distinct().collect()
        }
        self.inserts: dict[str, DataFrame] = {}
        self.lifetimes: dict[str, DataFrame] = {}
        self.settled: list[DataFrame] = []
        self.grown: dict[str, DataFrame] = {}

    def run(self) -> ApplyResult:
        _, solver = self._side_by_side(self._accounts, self._catalog)
        checkouts = select_requests(self.requests, "checkout")
        trade = solver.settle(
            checkouts, self._with_parents("shop_orders"), self.lifetimes
        )
        self.lifetimes.update(shop_orders=trade.orders, products=trade.products)
        inventory, new_lines, *_ = self._side_by_side(
            self._inventory,
            lambda: self._order_items(trade),
            lambda: self._orders(checkouts, trade),
            lambda: self._cart_items(trade),
            lambda: self._insert_if_any("payments"),
            lambda: self._insert_if_any("reviews"),
            lambda: self._insert_if_any("shipments"),
            lambda: self._insert_if_any("product_images"),
            self._update_products,
            self._settle_deletes,
        )
        self.grown["inventory"] = _deduct_stock_since_last_set(
            inventory, new_lines, self.as_of
        )
        outcomes, changes = self._side_by_side(self._outcomes, self._after_deletes)
        return ApplyResult(
            outcomes, changes | mark_applied(inserted_rows(new_lines, "order_items"))
        )

    def _side_by_side(self, *steps: Callable[[], object]) -> list:
        return run_concurrently(self.requests.sparkSession, lambda step: step(), steps)

    def _with_parents(self, name: str) -> DataFrame:
        """Return a table's insert requests, rejecting those with a missing parent at request time."""
        inserts = self.inserts.get(name) or read_inserts(
            self.requests, name, self.as_of
        )
        for fk in ENTITIES[name].foreign_keys:
            inserts = require_row(inserts, self.lifetimes[fk.parent], ORPHAN)
        return inserts

    def _record_inserts(self, name: str, resolved: DataFrame) -> DataFrame:
        self.settled.append(resolved.where("verb = 'insert'"))
        self.grown[name] = self.tables[name].unionByName(inserted_rows(resolved, name))
        return resolved

    def _insert(self, name: str) -> DataFrame:
        inserts = self._with_parents(name)
        for unique_columns in ENTITIES[name].unique:
            inserts = reject_duplicates(
                materialize(inserts), self.tables[name], unique_columns
            )
        return self._record_inserts(name, accept_inserts(self.tables, inserts, name))

    def _insert_if_any(self, name: str) -> DataFrame | None:
        return self._insert(name) if name in self.inserted_into else None

    def _insert_unique(self, name: str) -> DataFrame:
        """Resolve inserts into a table whose deletes release unique strings; return row lifetimes."""
        if name not in self.inserted_into:
            lifetime_starts = births(self.tables, name, None)
            return materialize(
                until_deleted(lifetime_starts, deletes_of(self.deletes, name))
            )
        resolved, lifetimes = settle_unique_inserts(
            self.tables, name, self.requests, self.deletes, self.as_of
        )
        self._record_inserts(name, resolved)
        return lifetimes

    def _update(
        self, name: str, target_df: DataFrame, resolved: DataFrame
    ) -> DataFrame:
        resolved = materialize(resolved)
        self.settled.append(resolved)
        updated = apply_updates(
            target_df, name, accepted(resolved), UPDATABLE_COLUMNS[name], self.as_of
        )
        self.grown[name] = updated.select(ENTITIES[name].columns)
        return updated

    def _accounts(self) -> None:
        users = self.lifetimes["shop_users"] = self._insert_unique("shop_users")
        addresses = births(
            self.tables, "addresses", self._insert("addresses"), "user_id"
        )
        addresses = until_deleted(addresses, deletes_of(self.deletes, "addresses"))
        self.lifetimes["addresses"] = materialize(until_owner_dies(addresses, users))
        carts = births(self.tables, "carts", self._insert_if_any("carts"), "user_id")
        carts = carts.withColumn("died", F.lit(MAX_POSITION))
        carts = until_owner_dies(carts, users).groupBy("cart_id", "born")
        self.lifetimes["carts"] = materialize(carts.agg(F.min("died").alias("died")))

    def _catalog(self) -> TradeSolver:
        self.lifetimes["categories"] = self._insert_unique("categories")
        self.inserts["products"] = self._insert("products")
        for name in ("cart_items", "order_items"):
            self.inserts[name] = materialize(
                read_inserts(self.requests, name, self.as_of)
            )
        return TradeSolver(self.tables, self.inserts, self.deletes)

    def _orders(self, checkouts: DataFrame, trade: Trade) -> None:
        outcomes = disable_broadcast(
            trade.calls.select("request_id", "outcome", "new_key")
        )
        self.settled.append(checkouts.drop("outcome").join(outcomes, "request_id"))
        accepted_checkouts = accepted(trade.calls).withColumnRenamed(
            "new_key", "order_id"
        )
        inserts = self._with_parents("shop_orders").join(
            trade.inserted, "request_id", "left"
        )
        self._record_inserts("shop_orders", materialize(settle(inserts, INSERTED)))
        orders = self.grown["shop_orders"].unionByName(
            build_order_headers(accepted_checkouts, self.as_of)
        )
        updates = require_row(
            read_updates(self.requests, "shop_orders"), trade.orders, MISSING
        )
        self._update("shop_orders", orders, settle(updates, UPDATED))

    def _update_products(self) -> None:
        products = self.lifetimes["products"]
        categories = self.lifetimes["categories"]
        updates = validate_product_updates(self.requests, products, categories)
        self._update("products", self.grown["products"], updates)

    def _cart_items(self, trade: Trade) -> None:
        requested_lines = trade.cart_lines.where("cart_item_id IS NULL")
        outcomes = requested_lines.selectExpr(
            "request_id", "outcome AS fate", "ordered_at"
        )
        inserts = self._with_parents("cart_items").join(outcomes, "request_id", "left")
        inserts = inserts.withColumn("outcome", F.coalesce("outcome", "fate"))
        resolved = accept_inserts(self.tables, inserts, "cart_items")
        self.settled.append(resolved)
        checked_out = trade.cart_lines.where(
            "ordered_at IS NOT NULL AND cart_item_id IS NOT NULL"
        )
        remaining = self.tables["cart_items"].join(
            disable_broadcast(checked_out), "cart_item_id", "left_anti"
        )
        inserted = inserted_rows(resolved.where("ordered_at IS NULL"), "cart_items")
        self.grown["cart_items"] = remaining.unionByName(inserted)

    def _order_items(self, trade: Trade) -> DataFrame:
        """Assign keys to inserted and checked-out lines from one sequence; return all new lines."""
        checkout_lines = trade.cart_lines.where(
            is_pending() & F.isnotnull("ordered_at")
        ).select(
            F.col("ordered_at").alias("request_id"),
            F.col("request_id").alias("put_in_cart_at"),
            "cart_item_id",
            "order_id",
            "product_id",
            F.col("quantity").alias("qty"),
            F.col("unit_price").cast(AMOUNT_TYPE),
            line_amount().cast(AMOUNT_TYPE).alias("total_price"),
        )
        lines = union_all([self._with_parents("order_items"), checkout_lines])
        sort_columns = ["request_id", "put_in_cart_at", "cart_item_id"]
        start_key = next_key(self.tables, "order_items")
        lines = settle(
            assign_keys(lines, "new_key", sort_columns, start_key, is_pending()),
            INSERTED,
        )
        return accepted(self._record_inserts("order_items", lines))

    def _inventory(self) -> DataFrame:
        """Apply inventory inserts and updates, tracking when rows were created and levels last set."""
        existing = self.tables["inventory"]
        inserts = materialize(self._with_parents("inventory"))
        inserts = materialize(
            settle(reject_duplicates(inserts, existing, ["product_id"]), INSERTED)
        )
        self.settled.append(inserts)
        inventory = (
            existing.withColumn("born", F.lit(MIN_POSITION))
            .union(accepted(inserts).select(*existing.columns, "request_id"))
            .join(the_dead(self.lifetimes["products"]), "product_id", "left")
            .withColumn("died", or_never("died"))
        )
        updates = require_row(
            read_updates(self.requests, "inventory"), inventory, MISSING
        )
        return materialize(
            self._update("inventory", inventory, settle(updates, UPDATED))
        )

    def _settle_deletes(self) -> None:
        for name in DELETABLE_TABLES:
            lifetimes = self.lifetimes[name]
            applied_deletes = (
                the_dead(lifetimes)
                .selectExpr("died AS request_id", "true AS fatal")
                .distinct()
            )
            deletes = require_row(deletes_of(self.deletes, name), lifetimes, MISSING)
            deletes = deletes.join(applied_deletes, "request_id", "left")
            self.settled.append(
                settle(settle(deletes, DELETED, F.col("fatal")), REFUSED)
            )

    def _unsupported(self) -> DataFrame:
        verb, entity = F.col("verb"), F.col("entity")
        tables_by_verb = {
            "insert": ENTITIES,
            "update": UPDATABLE_COLUMNS,
            "delete": DELETABLE_TABLES,
        }
        supported = [
            (verb == action) & entity.isin(*names)
            for action, names in tables_by_verb.items()
        ]
        unsupported_requests = self.requests.where(
            ~any_of([verb == "checkout", *supported])
        ).distinct()
        return unsupported_requests.withColumn("outcome", F.lit(UNSUPPORTED))

    def _outcomes(self) -> DataFrame:
        output_columns = [*REQUEST_SCHEMA.names, "outcome", "new_key"]
        outcome_dfs = [
            df.selectExpr([column for column in output_columns if column in df.columns])
            for df in (*self.settled, self._unsupported())
        ]
        return materialize(union_all(outcome_dfs))

    def _after_deletes(self) -> Changes:
        deleted_keys = {
            name: the_dead(self.lifetimes[name]).drop("died")
            for name in DELETABLE_TABLES
        }
        materialized = run_concurrently(
            self.requests.sparkSession, materialize, deleted_keys.values()
        )
        deletion = propagate_deletes(
            ChainMap(self.grown, self.tables), dict(zip(deleted_keys, materialized))
        )
        return {**self.grown, **deletion.changes}


def _deduct_stock_since_last_set(
    inventory: DataFrame, lines: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Deduct from each stock level the quantities ordered after it was last set."""
    lines = lines.select("product_id", "request_id", "new_key", "qty")
    lines = splittable_join(lines, disable_broadcast(inventory), "product_id")
    lines = materialize(lines.where("request_id > born"))
    for level in LEVEL_COLUMNS:
        subsequent_lines = lines.where(
            F.col("request_id") > F.coalesce(f"{level}_set_at", "born")
        )
        demand = aggregate_demand(subsequent_lines, ["product_id"], ["new_key"])
        inventory = inventory.join(disable_broadcast(demand), "product_id", "left")
        inventory = inventory.withColumn(level, level_after_demand(level)).drop(
            "units", "peak"
        )
    sold_products = disable_broadcast(
        lines.select("product_id", timestamp_or_now(as_of).alias("sold_at")).distinct()
    )
    last_updated = F.coalesce("sold_at", "last_updated").alias("last_updated")
    return inventory.join(sold_products, "product_id", "left").select(
        "product_id", *LEVEL_COLUMNS, last_updated
    )


def replay(tables: Tables, requests: DataFrame, as_of: datetime | None) -> ApplyResult:
    """Apply every queued request, enforcing constraints, cascading deletes and updating stock."""
    return _ReplayState(tables, requests, as_of).run()
