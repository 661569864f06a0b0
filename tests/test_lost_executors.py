"""Verify that order-dependent jobs return the same results despite repeated shuffle output loss."""

import threading
from contextlib import contextmanager

import pytest

from tests.compare import bag, get_expected_rows, collect_tuples
from tillworks.catalog import discover_queries

EXECUTOR_KILL_INTERVAL_SECONDS = 0.7
MAX_EXECUTOR_KILLS = 12


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(MAX_EXECUTOR_KILLS):
            if not stop_event.wait(EXECUTOR_KILL_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "assign_order_keys",
        "deplete_inventory",
        "checkout_carts",
        "product_price_history",
    ],
)
def test_stage_recomputation_preserves_results(cluster, landed, name):
    with losing_shuffle_output(cluster):
        rows = collect_tuples(discover_queries()[name](cluster, landed(0.1)))
    assert bag(rows) == get_expected_rows(landed(0.1), name)
