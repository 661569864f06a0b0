"""Tests for the output and idempotency of jobs that process queued requests."""

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, collect_dicts, collect_tuples
from tests.one_at_a_time import ReferenceShop
from tests.shops import NOW
from tillworks import open_dataset
from tillworks.analytics.revenue import category_summary
from tillworks.operators.inserts import INDEPENDENT_INSERTS
from tillworks.operators.requests import OUTCOMES_TABLE, QUARANTINE_TABLE
from tillworks.plans import summaries, writes
from tillworks.schema import ENTITIES
from tillworks.sources.landing import read_requests


@pytest.fixture(scope="module")
def dataset(spark, odd_landing):
    return open_dataset(spark, odd_landing)


@pytest.fixture(scope="module")
def requests(spark, odd_landing):
    return read_requests(spark, odd_landing)


def collect_tables(tables, names):
    return {name: bag(collect_tuples(tables[name])) for name in names}


def run_reference_requests(dataset, requests, verb, *entities):
    """Run matching requests through the Python reference model and return tables and outcomes."""
    shop = ReferenceShop({name: collect_dicts(dataset[name]) for name in ENTITIES}, NOW)
    matching_requests = requests.where(
        (F.col("verb") == verb) & F.col("entity").isin(*entities)
    )
    outcomes = shop.run(collect_dicts(matching_requests))
    return {
        name: bag(row.values() for row in rows) for name, rows in shop.tables.items()
    }, outcomes


@pytest.mark.parametrize(
    "names",
    [["shop_users"], ["shop_orders"], ["products"], ["categories", "addresses"]],
)
def test_batch_deletes_match_sequential_deletes(dataset, requests, output, names):
    expected, outcomes = run_reference_requests(dataset, requests, "delete", *names)
    assert ("deleted", None) in outcomes.values()
    published = writes.run_delete_requests(dataset, requests, output, *names)
    assert collect_tables(published, ENTITIES) == expected
    recorded = dict(
        collect_tuples(published[OUTCOMES_TABLE].select("request_id", "outcome"))
    )
    assert recorded == {
        request_id: outcome for request_id, (outcome, _) in outcomes.items()
    }


def test_append_stores_valid_rows_and_quarantines_failed_requests(
    dataset, requests, output
):
    published = writes.append_rows(dataset, requests, NOW, output).dataset
    outcomes = {}
    for name in INDEPENDENT_INSERTS:
        expected, entity_outcomes = run_reference_requests(
            dataset, requests, "insert", name
        )
        changed = [name, "inventory"] if name == "order_items" else [name]
        assert collect_tables(published, changed) == {
            table: expected[table] for table in changed
        }
        outcomes |= entity_outcomes
    failed = {
        request_id: outcome
        for request_id, (outcome, _) in outcomes.items()
        if outcome != "inserted"
    }
    expected = {
        (*row, failed[row[0]]) for row in collect_tuples(requests) if row[0] in failed
    }
    assert bag(collect_tuples(published[QUARANTINE_TABLE])) == bag(expected)


@pytest.mark.parametrize("job", [writes.checkout_carts, writes.append_order_items])
def test_rerun_is_idempotent(dataset, requests, output, job):
    first_run = job(dataset, requests, NOW, output).dataset
    expected = collect_tables(first_run, first_run.manifest.tables)
    rerun_from_input = job(dataset, requests, NOW, output).dataset
    assert collect_tables(rerun_from_input, expected) == expected
    rerun_from_output = job(rerun_from_input, requests, NOW, output).dataset
    assert collect_tables(rerun_from_output, expected) == expected


def test_out_of_order_and_repeated_refreshes_match_full_recompute(
    dataset, requests, output
):
    state = summaries.store_category_summary(dataset, output)
    snapshots = []
    for predicate in ("request_id > 900", "request_id <= 900", "true"):
        state = summaries.refresh_category_summary(
            state, requests.where(predicate), output
        )
        snapshots.append(
            collect_tables(state, [summaries.CATEGORY_SUMMARY_TABLE, "shop_orders"])
        )
        assert snapshots[-1][summaries.CATEGORY_SUMMARY_TABLE] == bag(
            collect_tuples(category_summary(state))
        )
    assert snapshots[0] != snapshots[1] == snapshots[2]
    expected, _ = run_reference_requests(dataset, requests, "update", "shop_orders")
    assert snapshots[2]["shop_orders"] == expected["shop_orders"]
