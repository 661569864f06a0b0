"""Jobs that apply queued requests to a dataset and publish the next version.

Each job publishes all changed tables atomically and never modifies its input. It also records every
request's outcome in a ledger and quarantines rejected requests. Requests already in the input's
ledger are skipped, so jobs are idempotent whether they are rerun on the same input or on their own
output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillworks.operators import checkout, deletes, inserts, updates
from tillworks.operators.requests import ApplyResult, filter_unprocessed
from tillworks.operators.statements import insert_select
from tillworks.replay.queue import replay
from tillworks.sources.dataset import Dataset, publish

PRODUCTS_WITHOUT_INVENTORY = """
    SELECT product_id FROM {products} LEFT ANTI JOIN {inventory} USING (product_id)
"""


@dataclass(frozen=True)
class JobResult:
    """The dataset version a job published and the processed requests with their outcomes."""

    dataset: Dataset
    requests: DataFrame


def _apply_and_publish(
    operator: Callable[..., ApplyResult],
    dataset: Dataset,
    requests: DataFrame,
    as_of: datetime,
    output: str,
) -> JobResult:
    result = operator(dataset, filter_unprocessed(dataset, requests), as_of=as_of)
    return JobResult(publish(dataset, output, result.with_ledger()), result.requests)


def append_rows(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Insert the queued addresses, products, order lines, payments and reviews."""
    return _apply_and_publish(
        inserts.insert_independent, dataset, requests, as_of, output
    )


def append_users(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Insert the queued users, enforcing unique emails and phone numbers."""
    return _apply_and_publish(
        partial(inserts.insert_into, name="shop_users"),
        dataset,
        requests,
        as_of,
        output,
    )


def append_cart_items(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Insert the queued cart items, enforcing one row per cart and product."""
    return _apply_and_publish(
        partial(inserts.insert_into, name="cart_items"),
        dataset,
        requests,
        as_of,
        output,
    )


def append_order_items(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Insert the queued order lines and deduct their quantities from stock."""
    return _apply_and_publish(
        partial(inserts.insert_into, name="order_items"),
        dataset,
        requests,
        as_of,
        output,
    )


def checkout_carts(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Create orders from the queued checkout requests, deducting stock and emptying the carts."""
    return _apply_and_publish(checkout.checkout, dataset, requests, as_of, output)


def merge_inventory(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Merge the queued inserts and updates into the inventory."""
    return _apply_and_publish(updates.merge_inventory, dataset, requests, as_of, output)


def update_products(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Apply the queued updates to product price, brand and category."""
    return _apply_and_publish(updates.update_products, dataset, requests, as_of, output)


def replay_queue(
    dataset: Dataset, requests: DataFrame, as_of: datetime, output: str
) -> JobResult:
    """Replay the full queue so that each request sees the effects of earlier requests."""
    return _apply_and_publish(replay, dataset, requests, as_of, output)


def run_delete_requests(
    dataset: Dataset, requests: DataFrame, output: str, *table_names: str
) -> Dataset:
    """Apply the queued deletes to the given tables and append their effects to `delete_effects`.

    The affected tables are rewritten so that the new version's files contain no deleted rows.
    """
    result = deletes.apply_delete_requests(
        dataset, filter_unprocessed(dataset, requests), table_names
    )
    return publish(dataset, output, result.with_ledger())


def insert_missing_inventory(dataset: Dataset, as_of: datetime, output: str) -> Dataset:
    """Insert a default inventory row for every product that has none."""
    changes = insert_select(dataset, "inventory", PRODUCTS_WITHOUT_INVENTORY, as_of)
    return publish(dataset, output, changes)
