"""A job's write and shuffle volumes scale with its result size, not with its worst-case input."""

import random
import re
import time
from decimal import Decimal

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import collect_tuples
from tests.shops import NOW, ago, build_request_queue
from tillworks import open_dataset
from tillworks.analytics.queries import product_browse_rank, search_corrections
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.stock import deplete_inventory
from tillworks.plans import writes
from tillworks.reports.standard import order_history
from tillworks.schema import ENTITIES
from tillworks.sources.landing import read_requests


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written during the test."""
    written_dfs = []

    def record_write(df, get_writer=DataFrame.write.fget):
        written_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(DataFrame, "write", property(record_write))
    return written_dfs


def test_itemset_writes_do_not_grow_with_duplicate_baskets(spark, written):
    basket_items = spark.range(800_000).selectExpr(
        "id div 8 AS order_id", "id % 8 AS product_id"
    )
    itemsets = collect_tuples(frequent_itemsets(basket_items, 3))
    assert len(itemsets) == 2**8 - 9 and {support for _, support in itemsets} == {
        100_000
    }
    assert sum(df.count() for df in written if "prefix" in df.columns) <= 2 * len(
        itemsets
    )


def test_very_long_searches_are_corrected_in_linear_time(spark, make_landing):
    text = "".join(random.Random(1).choices("abé😀", k=200_000))
    misspelt = [
        text[1:],
        text[:-1],
        "x" + text,
        text + "x",
        text[:777] + "x" + text[778:],
    ]
    searches = [(text, 3), *((query, 0) for query in [*misspelt, f"x{text[1:-1]}x"])]
    landing = make_landing(
        product_search_logs=[(i, None, *search) for i, search in enumerate(searches)]
    )
    start_time = time.monotonic()
    corrected = {
        query
        for query, _, correction in collect_tuples(search_corrections(spark, landing))
        if correction
    }
    assert corrected == set(misspelt) and time.monotonic() - start_time < 120


def test_deplete_inventory_shuffles_order_items_once(cluster, odd_landing, capsys):
    shop = open_dataset(cluster, odd_landing)
    deplete_inventory(shop["inventory"], shop["order_items"], NOW).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"Exchange\nInput .*qty", plan)) == 1
        and "rangepartitioning" not in plan
    )


def test_order_history_pushes_down_filter_and_writes_nothing(
    spark, landed, written, capsys
):
    shop = open_dataset(spark, landed(0.01))
    order_history(shop, 1).explain("formatted")
    assert "In(order_id" in capsys.readouterr().out
    assert order_history(shop, -1).isEmpty() and not written


def test_deletes_rewrite_only_affected_tables(spark, make_landing, output):
    landing = make_landing(
        shop_users=[(1,), (2,)],
        addresses=[(1, 1)],
        product_views=[(1, 5, 2)],
        write_requests=build_request_queue(("delete", "shop_users", {"user_id": 1})),
    )
    shop = open_dataset(spark, landing)
    requests = read_requests(spark, landing)
    for batch, affected_tables in (
        (requests.limit(0), set()),
        (requests, {"shop_users", "addresses"}),
    ):
        published = writes.run_delete_requests(shop, batch, output, "shop_users")
        assert published.manifest.tables.keys() & ENTITIES.keys() == affected_tables


def test_replay_does_not_broadcast_full_key_tables(
    spark, make_landing, output, written, capsys
):
    keys, price = range(1, 21), Decimal(5)
    request_specs = [
        ("insert", "cart_items", {"cart_id": 1, "product_id": 2}, {"unit_price": 5}),
        ("checkout", "carts", {"cart_id": 1, "user_id": 1, "address_id": 1}),
        ("update", "inventory", {"product_id": 1}, {"stock": 9}),
        ("delete", "shop_users", {"user_id": 2}),
    ]
    landing = make_landing(
        shop_users=[{"user_id": key, "cart_id": key} for key in keys],
        addresses=[(key, key) for key in keys],
        products=[(key, None, "Item", None, price) for key in keys],
        inventory=[(key, 10, 0) for key in keys],
        cart_items=[(key, key, key, 1, price) for key in keys],
        write_requests=build_request_queue(*request_specs),
    )
    shop = open_dataset(spark, landing)
    requests = read_requests(spark, landing)
    result = writes.replay_queue(shop, requests, NOW, output)
    outcomes = dict(collect_tuples(result.requests.select("request_id", "outcome")))
    assert outcomes == {1: "inserted", 2: "ordered", 3: "updated", 4: "deleted"}
    for df in written:
        df.explain("formatted")
    broadcasts = re.findall(r"BroadcastExchange\nInput .*", capsys.readouterr().out)
    assert broadcasts and not [
        node for node in broadcasts if re.search("born#.*died#|taken_at#", node)
    ]


def test_page_rank_writes_only_narrow_numeric_tables(spark, make_landing, written):
    click_path = [1, 2, 3, 1, 3, 4]
    views = [
        (i, product_id, None, "s", ago(minutes=-i))
        for i, product_id in enumerate(click_path)
    ]
    landing = make_landing(
        products=[(key,) for key in range(1, 6)], product_views=views
    )
    scores = dict(collect_tuples(product_browse_rank(spark, landing)))
    assert sum(scores.values()) == pytest.approx(1) and max(scores, key=scores.get) == 3
    assert {dtype for df in written for _, dtype in df.dtypes} == {
        "bigint",
        "int",
        "double",
    }
    assert max(len(df.columns) for df in written) <= 5
