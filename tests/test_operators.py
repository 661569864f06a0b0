"""Test the distributed operators against single-process reference implementations."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import run_duckdb_query, create_df, collect_tuples
from tests.shops import NOW, ago
from tillworks import open_dataset
from tillworks.analytics.browsing import build_browse_edges
from tillworks.analytics.queries import product_browse_rank
from tillworks.operators.claims import encode_claims, reject_taken_contacts
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.itemsets import frequent_itemsets, frequent_pairs
from tillworks.operators.ordering import (
    RANGE_COLUMN,
    assign_keys,
    range_partition,
    split_hot_keys,
)
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.requests import MAX_POSITION
from tillworks.operators.stock import deplete_inventory, stock_movements
from tillworks.schema import ENTITIES


@pytest.fixture(scope="module")
def events():
    """Return skewed (key, position, value) rows with a hot key (2/3 of rows) and a null key."""
    rng = random.Random(3)
    keys = [7] * 8 + [None, 1, 8, 9]
    values = [None, *range(-5, 30)]
    return [
        (rng.choice(keys), pos, rng.choice(values))
        for pos in rng.sample(range(9999), 600)
    ]


@pytest.fixture(scope="module")
def event_rows(cluster, events):
    return create_df(cluster, events, "key int, position int, value int")


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_keys_are_contiguous_for_any_partitioning(
    event_rows, events, partitions
):
    df = event_rows.repartition(partitions)
    keyed_df = assign_keys(df, "new", [F.desc("position")], 100, F.col("value") > 0)
    selected = sorted(
        (pos for _, pos, value in events if value and value > 0), reverse=True
    )
    expected = dict.fromkeys(pos for _, pos, _ in events) | dict(
        zip(selected, itertools.count(100))
    )
    assert dict(collect_tuples(keyed_df.select("position", "new"))) == expected


def test_running_aggregates_span_range_partitions_of_hot_key(event_rows, events):
    partitioned = range_partition(event_rows, ["key"], ["position"])
    assert (
        partitioned.ranged.where("key = 7").select(RANGE_COLUMN).distinct().count() > 1
    )
    value = F.col("value")
    rows = collect_tuples(
        partitioned.preceding({"sum": value}, {"min": value}, {"max": value}).rows
    )
    assert len(rows) == len(events)
    for key, position, _, *actual in rows:
        preceding = [v for k, pos, v in events if (k, pos < position) == (key, True)]
        preceding = [v for v in preceding if v is not None]
        assert actual == [
            agg(preceding) if preceding else None for agg in (sum, min, max)
        ]


def test_quantiles_are_exact(event_rows, events):
    probabilities = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = set()
    for key, row_count in Counter(key for key, _, _ in events).items():
        values = sorted(v for k, _, v in events if k == key and v is not None)
        quantiles = [
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        ]
        expected.add((key, row_count, len(values), *quantiles))
    assert (
        set(
            collect_tuples(exact_quantiles(event_rows, ["key"], "value", probabilities))
        )
        == expected
    )


def test_stock_is_clamped_at_zero_after_each_order_item(cluster, monkeypatch):
    monkeypatch.setattr("tillworks.operators.stock.STRETCH", 64)
    rng = random.Random(4)
    histories = [
        seq
        for size in range(4)
        for seq in itertools.product((-2, 0, 1, 5), repeat=size)
    ]
    cases = list(itertools.product((None, -3, 0, 1, 6), histories))
    cases.append((50, [rng.randint(-9, 10) for _ in range(3000)]))
    inventory_rows = []
    order_items = []
    expected_inventory = set()
    expected_movements = set()
    for product_id, (level, quantities) in enumerate(cases):
        inventory_rows.append((product_id, level, level, ago(days=1)))
        for qty in quantities:
            order_items.append((len(order_items), product_id, qty))
            if level is not None:
                expected_movements.add(
                    (order_items[-1][0], product_id, level, max(level - qty, 0))
                )
                level = max(level - qty, 0)
        expected_inventory.add(
            (product_id, level, level, NOW if quantities else ago(days=1))
        )
    rng.shuffle(order_items)
    inventory_df = create_df(cluster, inventory_rows, ENTITIES["inventory"].schema)
    order_items = create_df(
        cluster, order_items, "order_item_id long, product_id long, qty int"
    )
    assert (
        set(collect_tuples(deplete_inventory(inventory_df, order_items, NOW)))
        == expected_inventory
    )
    assert (
        set(collect_tuples(stock_movements(inventory_df, order_items)))
        == expected_movements
    )


def test_stock_level_saturates_on_integer_overflow(spark):
    inventory_df = create_df(spark, [(1, 5, 0, NOW)], ENTITIES["inventory"].schema)
    items_df = create_df(
        spark, [(1, 1, 1 - 2**31)], "order_item_id long, product_id long, qty int"
    )
    assert collect_tuples(deplete_inventory(inventory_df, items_df, NOW)) == [
        (1, 2**31 - 1, 2**31 - 1, NOW)
    ]
    assert collect_tuples(stock_movements(inventory_df, items_df)) == [
        (1, 1, 5, 2**31 - 1)
    ]


@pytest.mark.parametrize("chains", [1, 30])
def test_resolves_long_chains_of_conflicting_signups(cluster, chains):
    # Synthetic contacts: each request shares an email with one neighbour, a phone with the other.
    rows = [
        (
            step * chains + chain,
            f"e{chain}-{step // 2}",
            f"p{chain}-{(step + 1) // 2}",
            None,
        )
        for step, chain in itertools.product(range(400), range(chains))
    ]
    requests_df = create_df(
        cluster, rows, "request_id long, email string, phone string, outcome string"
    )
    accounts_df = create_df(cluster, [], "email string, phone string, died long")
    claims_df = encode_claims(requests_df, accounts_df).withColumn(
        "died", F.lit(MAX_POSITION)
    )
    outcomes_df = reject_taken_contacts(requests_df, claims_df)
    expected = {
        key: "duplicate_email" if key // chains % 2 else None for key, *_ in rows
    }
    assert dict(collect_tuples(outcomes_df.select("request_id", "outcome"))) == expected


def test_connected_components_of_long_chain_and_star(cluster):
    chain = random.Random(6).sample(range(-100, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (300, 300),
    ]
    components_df = connected_components(
        create_df(cluster, edges * 2, "a long, b long")
    )
    expected = dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        [*range(501, 700), 999], 500
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected.items())


def solve_reference_page_rank(vertices, edges):
    vertex_index = {vertex: index for index, vertex in enumerate(vertices)}
    adjacency = np.zeros((len(vertex_index), len(vertex_index)))
    for source, target, weight in edges:
        adjacency[vertex_index[target], vertex_index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(vertex_index), 0.15 / len(vertex_index))
    scores = np.linalg.solve(
        np.eye(len(vertex_index)) - 0.85 * adjacency / adjacency.sum(axis=0), teleport
    )
    return dict(zip(vertex_index, scores))


@pytest.mark.parametrize(
    "links", [[], [(0, 1, 1), (1, 2, 1), (2, 0, 1), (3, 0, 2), (3, 4, 5)]]
)
def test_page_rank_with_cycle_dangling_and_isolated_vertices(
    cluster, links, monkeypatch
):
    monkeypatch.setattr("tillworks.operators.graphs.PIECE", 1)
    vertices_df = cluster.range(6).toDF("vertex")
    scores_df = page_rank(
        vertices_df, create_df(cluster, links, "source long, target long, weight long")
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        solve_reference_page_rank(range(6), links), rel=1e-7
    )


def test_page_rank_preserves_duplicate_and_null_vertices(spark):
    vertices_df = create_df(spark, [(0,), (1,), (2,), (2,), (None,)], "vertex long")
    scores_df = page_rank(
        vertices_df,
        create_df(spark, [(0, 1, 1)], "source long, target long, weight long"),
    )
    expected = solve_reference_page_rank(range(5), [(0, 1, 1)])
    actual = collect_tuples(scores_df.orderBy(F.asc_nulls_last("vertex")))
    assert [score for _, score in actual] == pytest.approx(
        list(expected.values()), rel=1e-7
    )


BROWSE_EDGES_SQL = """
    SELECT source, product_id, count(*)
    FROM (
        SELECT
            product_id,
            lag(product_id) OVER path AS source,
            viewed_at - lag(viewed_at) OVER path AS gap
        FROM (SELECT DISTINCT * FROM product_views) SEMI JOIN products USING (product_id)
        WHERE session_id IS NOT NULL AND viewed_at IS NOT NULL
        WINDOW path AS (PARTITION BY session_id ORDER BY viewed_at, view_id)
    )
    WHERE source != product_id AND gap <= INTERVAL 30 MINUTE
    GROUP BY ALL
"""


def test_browse_rank_matches_reference_page_rank(spark, cluster, landed, odd_landing):
    for session, landing in ((spark, landed(0.01)), (cluster, odd_landing)):
        product_ids = [
            key
            for key, in run_duckdb_query(landing, "SELECT product_id FROM products")[2]
        ]
        expected = solve_reference_page_rank(
            product_ids, run_duckdb_query(landing, BROWSE_EDGES_SQL)[2]
        )
        scores = dict(collect_tuples(product_browse_rank(session, landing)))
        assert scores == pytest.approx(expected, rel=1e-7)


def test_browse_edges_match_reference_with_skewed_sessions(
    cluster, odd_landing, monkeypatch
):
    dataset = open_dataset(cluster, odd_landing)
    views_df = dataset["product_views"].where(
        "session_id IS NOT NULL AND viewed_at IS NOT NULL"
    )
    assert split_hot_keys(views_df, "session_id")[1] is None
    [(largest_session, view_count)] = Counter(
        collect_tuples(views_df.select("session_id"))
    ).most_common(1)
    monkeypatch.setattr("tillworks.operators.ordering.HOT_ROWS", view_count - 1)
    regular_df, hot_df = split_hot_keys(views_df, "session_id")
    assert (
        largest_session in collect_tuples(hot_df.select("session_id"))
        and not regular_df.isEmpty()
    )
    assert sorted(collect_tuples(build_browse_edges(dataset))) == sorted(
        run_duckdb_query(odd_landing, BROWSE_EDGES_SQL)[2]
    )


def create_basket_items_df(spark, baskets):
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return create_df(spark, rows, "order_id long, product_id long")


def test_itemset_counts_are_exact_with_many_wide_baskets(cluster):
    rng = random.Random(8)
    baskets = [sorted(rng.sample(range(25), rng.randint(1, 10))) for _ in range(40)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in itertools.combinations(basket, size)
    )
    items_df = create_basket_items_df(cluster, baskets)
    expected_pairs = {
        (*pair, count)
        for pair, count in counts.items()
        if len(pair) == 2 and count >= 2
    }
    assert sorted(collect_tuples(frequent_pairs(items_df, 2, wide_basket=3))) == sorted(
        expected_pairs
    )
    expected_itemsets = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 3
    ]
    assert sorted(
        collect_tuples(frequent_itemsets(items_df, 3, wide_basket=3))
    ) == sorted(expected_itemsets)


def test_frequent_pairs_avoids_row_explosion_on_huge_baskets(spark):
    # Enumerating every pair in these baskets would produce twenty billion rows.
    items_df = create_basket_items_df(
        spark, [range(150_000), range(149_998, 300_000), [5, 6]]
    )
    assert sorted(collect_tuples(frequent_pairs(items_df, 2))) == [
        (5, 6, 2),
        (149_998, 149_999, 2),
    ]
