"""Verify that models beat simple baselines on held-out data, avoid leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta, timezone

import numpy as np
import pandas as pd
import pytest

from tests.compare import bag, collect_dicts, run_duckdb_query, collect_tuples
from tests.shops import generate_edge_case_shop
from tillworks.models import queries
from tillworks.models.queries import FORECAST_FROM, TRAIN_UNTIL

SALES_SQL = """
    SELECT user_id, product_id, category_id, order_date, qty
    FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE lower(status) IN ('processing', 'shipped', 'delivered') AND order_date IS NOT NULL
"""


def to_pandas(df):
    return pd.DataFrame(collect_dicts(df), columns=df.columns)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def split_purchases_by_user(landing):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, _, ordered_at, qty in run_duckdb_query(landing, SALES_SQL)[2]:
        if user is not None and qty > 0:
            (train if ordered_at < TRAIN_UNTIL else holdout)[user].add(product)
    return train, holdout


def get_validated_recommendations(spark, landing):
    """Assert that recommendations are well-formed and return the recommended products per user."""
    train, _ = split_purchases_by_user(landing)
    candidates = set().union(*train.values())
    rows_by_user = defaultdict(list)
    for user, *rest in sorted(
        collect_tuples(queries.recommend_products(spark, landing))
    ):
        rows_by_user[user].append(rest)
    assert rows_by_user.keys() <= train.keys()
    recommendations = {
        user: {product for _, product, _ in rows_by_user[user]} for user in train
    }
    for user, purchased in train.items():
        ranks = [row[0] for row in rows_by_user[user]]
        scores = [row[2] for row in rows_by_user[user]]
        assert ranks == list(range(1, min(10, len(candidates - purchased)) + 1))
        assert len(recommendations[user] & candidates - purchased) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    return recommendations


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_recommendations_beat_popularity_baseline(spark, landed, scale):
    recommendations = get_validated_recommendations(spark, landed(scale))
    train, holdout = split_purchases_by_user(landed(scale))
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, purchased in train.items():
        baseline = [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        hits += not holdout[user].isdisjoint(recommendations[user])
        baseline_hits += not holdout[user].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommendations_with_too_few_candidates(cluster, odd_landing):
    assert (
        min(map(len, get_validated_recommendations(cluster, odd_landing).values())) < 10
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_predicted_ratings_beat_mean_baseline(spark, landed, scale):
    pdf = to_pandas(queries.predict_ratings(spark, landed(scale)))
    train_filter = f"rating BETWEEN 1 AND 5 AND created_at < '{TRAIN_UNTIL}'"
    [(mean,)] = run_duckdb_query(
        landed(scale), f"SELECT avg(rating) FROM reviews WHERE {train_filter}"
    )[2]
    assert pdf.predicted.between(1, 5).all()
    rmse, baseline_rmse = (
        root_mean_square(pdf.rating - prediction)
        for prediction in (pdf.predicted, mean)
    )
    assert rmse <= 0.92 * baseline_rmse


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_order_loss_model_meets_auc_threshold(spark, landed, scale):
    pdf = to_pandas(queries.predict_order_loss(spark, landed(scale)))
    assert pdf.risk.between(0, 1).all()
    n_pos, n_neg = pdf.lost.sum(), (~pdf.lost).sum()
    auc = (pdf.risk.rank()[pdf.lost].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert auc >= 0.65


@pytest.mark.parametrize("scale", [0.001, 0.1])
def test_segments_have_low_within_cluster_variance(spark, landed, scale):
    pdf = to_pandas(queries.customer_segments(spark, landed(scale)))
    features = np.log1p(
        pdf[["days_since_order", "orders_count", "spent"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == {1, 2, 3, 4, 5}
    assert (
        np.square(residuals).to_numpy().sum()
        <= 0.4 * np.square(features).to_numpy().sum()
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_forecast_beats_seasonal_naive_baseline(spark, landed, scale):
    pdf = to_pandas(queries.forecast_category_demand(spark, landed(scale)))
    units = Counter()
    for _, _, category, ordered_at, qty in run_duckdb_query(landed(scale), SALES_SQL)[
        2
    ]:
        units[category, ordered_at.astimezone(timezone.utc).date()] += qty
    forecast_keys = list(zip(pdf.category_id, pdf.forecast_day))
    assert len(set(forecast_keys)) == len(forecast_keys) == 40 * 28
    assert list(pdf.actual_units) == [units[key] for key in forecast_keys]
    last_week_units = [
        units[category, FORECAST_FROM + timedelta((day - FORECAST_FROM).days % 7 - 7)]
        for category, day in forecast_keys
    ]
    rmse = root_mean_square(pdf.forecast_units - pdf.actual_units)
    assert rmse < root_mean_square(last_week_units - pdf.actual_units)
    assert pdf.forecast_units.sum() == pytest.approx(pdf.actual_units.sum(), rel=0.35)


@pytest.fixture(scope="module")
def other_future(make_landing):
    """Build the edge-case dataset with altered held-out ratings, outcomes, shipments and sales."""
    tables = generate_edge_case_shop(seed=1)
    status_mapping = {
        "delivered": "Refunded",
        "cancelled": "Delivered",
        "refunded": "Delivered",
    }
    forecast_start = datetime.combine(FORECAST_FROM, time(), timezone.utc)
    for index, (*ids, rating, title, body, created_at) in enumerate(tables["reviews"]):
        if created_at and created_at >= TRAIN_UNTIL and rating in range(1, 6):
            tables["reviews"][index] = (*ids, 6 - rating, title, body, created_at)
    for index, (*header, status, payments, _) in enumerate(tables["shop_orders"]):
        if header[3] and header[3] >= forecast_start and status:
            tables["shop_orders"][index] = (
                *header,
                status_mapping.get(status.lower()),
                payments,
                None,
            )
    return make_landing(**tables)


@pytest.mark.parametrize(
    ("query", "truth"),
    [
        (queries.predict_ratings, "rating"),
        (queries.predict_order_loss, "lost"),
        (queries.forecast_category_demand, "actual_units"),
        (queries.recommend_products, None),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    spark, odd_landing, other_future, query, truth
):
    result_dfs = [query(spark, landing) for landing in (odd_landing, other_future)]
    predictions = [
        bag(collect_tuples(df.drop(truth) if truth else df)) for df in result_dfs
    ]
    assert predictions[0] == predictions[1] != Counter()
    assert all(None not in row for row in predictions[0])


@pytest.mark.parametrize(
    "query",
    [
        queries.recommend_products,
        queries.predict_ratings,
        queries.predict_order_loss,
        queries.customer_segments,
        queries.forecast_category_demand,
    ],
)
def test_models_handle_cold_start(spark, make_landing, query):
    assert collect_tuples(query(spark, make_landing())) == []
    opened_at = datetime(2025, 8, 20, tzinfo=timezone.utc)
    first_day_landing = make_landing(
        categories=[(1, "Lamps")],
        products=[(1, 1, "Arc", None, 5)],
        shop_orders=[(1, 1, None, opened_at, 5, None, "Delivered")],
        order_items=[(1, 1, 1, 1, 5, 5)],
        reviews=[(1, 1, 1, 4, None, None, opened_at)],
    )
    rows = collect_tuples(query(spark, first_day_landing))
    assert bool(rows) == (query is not queries.recommend_products)
    assert all(None not in row for row in rows)


@pytest.mark.parametrize("history", [10, 100])
def test_forecast_is_accurate_for_bulk_order_category(spark, make_landing, history):
    noon, orders, lines = (
        datetime.combine(FORECAST_FROM, time(12), timezone.utc),
        [],
        [],
    )
    for day in range(-history, 28):
        orders.append(
            {"order_id": day, "order_date": noon + timedelta(day), "status": "Shipped"}
        )
        daily_sales = [(1, 1)] * 200 + [(2, 300 + day * 17 % 50)]
        lines += [
            (len(lines) + index, day, *line) for index, line in enumerate(daily_sales)
        ]
    landing = make_landing(
        categories=[(1,), (2,)],
        products=[(1, 1), (2, 2)],
        shop_orders=orders,
        order_items=lines,
    )
    pdf = to_pandas(queries.forecast_category_demand(spark, landing))
    totals = pdf.groupby("category_id")[["forecast_units", "actual_units"]].sum()
    assert list(totals.forecast_units) == pytest.approx(
        list(totals.actual_units), rel=0.05
    )
