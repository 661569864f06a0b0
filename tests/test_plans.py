"""Test that physical plans use the optimizations needed to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.conftest import CLUSTER_LIKE_CONF, create_session_with_conf
from tillworks.catalog import discover_queries
from tillworks.operators.deletes import nullify_references
from tillworks.operators.joins import splittable_join
from tillworks.operators.ordering import assign_keys
from tillworks.operators.sales import with_product
from tillworks.quality.quarantine import classify_rows

QUERIES = discover_queries()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query_plan(cluster, odd_landing, plan_of, monkeypatch):
    """Return a function that captures the plans of a query's result and every table it writes."""
    written_dfs = []

    def record_write(df, get_writer=DataFrame.write.fget):
        written_dfs.append(df)
        return get_writer(df)

    def capture_plans(name):
        result_df = QUERIES[name](cluster, odd_landing)
        return "".join(map(plan_of, [*written_dfs, result_df]))

    monkeypatch.setattr(DataFrame, "write", property(record_write))
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        *REPORTS,
        "customer_summary",
        "checkout_inventory",
        "check_unique",
        "search_keywords",
    ],
)
def test_plan_avoids_unscalable_operators(query_plan, name):
    forbidden = "CartesianProduct|NestedLoopJoin|BroadcastExchange|EvalPython|InPandas|collect_list"
    assert not re.findall(forbidden, query_plan(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("most_viewed", "GreaterThanOrEqual(viewed_at,"),
        ("monthly_revenue", "GreaterThanOrEqual(order_date,"),
        ("best_selling_30d", "GreaterThanOrEqual(order_date,"),
        ("low_stock", "LessThan(stock,10)"),
        ("cart_totals", "EqualTo(verb,checkout)"),
    ],
)
def test_filters_are_pushed_down_to_scan(query_plan, name, pushed):
    assert pushed in query_plan(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("best_sellers", "payments|description|total_price"),
        ("reconcile_payments", "gateway_response|shipments"),
        ("payment_method_outcomes", "gateway_response|shipments"),
        ("carrier_delivery_times", "tracking_number|payments"),
        ("fulfilment_backlog", "carrier|tracking_number|payments"),
        ("reconcile_shipments", "tracking_number|payments"),
        ("check_primary_keys", "gateway_response|tracking_number|image_url"),
        ("check_enums", "gateway_response|shipments"),
        ("checkout_inventory", "payload|email"),
    ],
)
def test_unused_columns_and_nested_fields_are_pruned(query_plan, name, unread):
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", query_plan(name)))
    assert read_schemas and not re.findall(unread, read_schemas)


def test_top_n_limit_is_applied_before_shuffle(query_plan):
    assert "row_number(), 5, Partial" in query_plan("top_products_per_category")


def test_key_offsets_are_constant_folded(cluster, plan_of):
    plan = plan_of(assign_keys(cluster.range(100), "key", ["id"]))
    assert not re.findall("Exchange|Window|from_json", plan)


@pytest.fixture
def session(spark):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    return create_session_with_conf(spark, CLUSTER_LIKE_CONF | skew_join_conf)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(session, plan_of):
    df = session.range(0, 90_000, 1, 8)
    df = df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "hash(id) AS v")
    with_min_df = splittable_join(df, df.groupBy("key").agg(F.min("v")), "key")
    joined_df = splittable_join(with_min_df, df.groupBy("key").agg(F.max("v")), "key")
    assert len(joined_df.collect()) == 90_000
    final_plan = plan_of(joined_df).split("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") == 2


@pytest.mark.parametrize(
    ("join", "splits"),
    [
        (with_product, 1),
        (
            lambda views_df, parents: nullify_references(
                views_df, "product_views", parents
            ),
            1,
        ),
        (
            lambda views_df, parents: classify_rows(views_df, "product_views", parents),
            2,
        ),
    ],
    ids=["browsing", "deletes", "quarantine"],
)
def test_skew_join_splits_hot_product_and_null_user_keys(
    session, plan_of, join, splits
):
    views_df = session.range(0, 60_000, 1, 8).selectExpr(
        "id AS view_id",
        "IF(id % 3 = 0, 1, id) AS product_id",
        "IF(id % 3 = 1, NULL, id) AS user_id",
        "'s' AS session_id",
        "timestamp_seconds(0) AS viewed_at",
    )
    keys_df = session.range(0, 30_000)
    joined_df = join(
        views_df,
        {"products": keys_df.toDF("product_id"), "shop_users": keys_df.toDF("user_id")},
    )
    joined_df.collect()
    assert (
        plan_of(joined_df).split("== Initial Plan ==")[0].count("skew=true") == splits
    )
