"""Test that approximate queries stay within their documented error bounds."""

import pytest

from tests.compare import run_duckdb_query, collect_tuples
from tillworks.analytics import queries


@pytest.fixture(scope="module", params=["landed", "odd", "empty"])
def shop(request, spark, cluster, landed, odd_landing, make_landing):
    """Return a (Spark session, landing directory) pair."""
    return {
        "landed": (spark, landed(0.1)),
        "odd": (cluster, odd_landing),
        "empty": (spark, make_landing()),
    }[request.param]


def index_by_key(rows):
    values_by_key = {key: values for key, *values in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def query_exact_values(shop, sql):
    return index_by_key(run_duckdb_query(shop[1], sql)[2])


def assert_close(estimates, exact_values):
    assert estimates.keys() == exact_values.keys()
    for key, expected in exact_values.items():
        assert estimates[key] == pytest.approx(expected, rel=0.03)


def test_product_audience(shop):
    exact_values = query_exact_values(
        shop,
        """SELECT product_id, count(DISTINCT session_id), count(DISTINCT user_id)
           FROM product_views GROUP BY ALL""",
    )
    assert_close(
        index_by_key(collect_tuples(queries.approx_product_audience(*shop))),
        exact_values,
    )


def test_rolling_active_users(shop):
    exact_values = query_exact_values(
        shop,
        """WITH active AS (
               SELECT DISTINCT user_id, (time AT TIME ZONE 'UTC')::DATE AS day
               FROM (SELECT user_id, viewed_at AS time FROM product_views
                     UNION ALL SELECT user_id, searched_at FROM product_search_logs
                     UNION ALL SELECT user_id, order_date FROM shop_orders)
               WHERE user_id IS NOT NULL)
           SELECT today, count(DISTINCT user_id) FILTER (day = today),
               count(DISTINCT user_id) FILTER (day > today - 7), count(DISTINCT user_id)
           FROM (SELECT DISTINCT day AS today FROM active)
           JOIN active ON day BETWEEN today - 29 AND today
           GROUP BY today""",
    )
    assert_close(
        index_by_key(collect_tuples(queries.approx_rolling_active_users(*shop))),
        exact_values,
    )


def test_order_value_quantiles(shop):
    exact_values = query_exact_values(
        shop,
        """SELECT strftime(order_date AT TIME ZONE 'UTC', '%Y-%m'), list_sort(list(total_amount))
           FROM shop_orders
           WHERE lower(status) IN ('processing', 'shipped', 'delivered') AND order_date IS NOT NULL
           GROUP BY ALL""",
    )
    estimates = index_by_key(
        collect_tuples(queries.approx_order_value_quantiles(*shop))
    )
    assert estimates.keys() == exact_values.keys()
    for month, (totals,) in exact_values.items():
        count, *quantiles = estimates[month]
        assert count == len(totals)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == value]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_frequent_searches(shop):
    exact_values = query_exact_values(
        shop,
        """SELECT lower(trim(query_text, ' ')) AS text, count(*)
           FROM product_search_logs WHERE text != '' GROUP BY ALL""",
    )
    total = sum(count for count, in exact_values.values())
    estimates = index_by_key(collect_tuples(queries.approx_frequent_searches(*shop)))
    assert {
        text for text, (count,) in exact_values.items() if count >= 0.004 * total
    } <= estimates.keys()
    for text, (estimate,) in estimates.items():
        assert exact_values[text][0] >= 0.002 * total
        assert abs(estimate - exact_values[text][0]) <= 0.001 * total
