"""Test atomic DML statements on a small shop dataset. Names and contact details are synthetic."""

from decimal import Decimal

import pytest

from tests.compare import create_df, collect_tuples
from tests.shops import NOW, ago
from tillworks import publish
from tillworks.operators.statements import (
    ConstraintError,
    append_rows,
    delete_rows,
    insert_select,
    update_rows,
)
from tillworks.plans.loading import create_dataset
from tillworks.reports import standard
from tillworks.sources.changes import apply_changes

CREATED_AT = ago(days=1)
USER_SCHEMA = "full_name string, email string, password_hash string"
PRODUCT_SCHEMA = "category_id long, product_name string, price int"
REVIEW_SCHEMA = "product_id long, user_id long, rating int"
SEED_ROWS = [
    (
        "shop_users",
        USER_SCHEMA,
        [("Bo", "bo@shop.example", "x"), ("Al", "al@shop.example", "x")],
    ),
    ("addresses", "user_id long, address_type string", [(1, "OFFICE"), (2, None)]),
    ("categories", "category_name string", [("Lamps",), ("Rugs",)]),
    ("products", PRODUCT_SCHEMA, [(1, "Arc", 40), (1, "Orb", 9)]),
    ("inventory", "product_id long, stock int", [(1, 50), (2, 3)]),
    ("carts", "user_id long", [(1,)]),
    (
        "shop_orders",
        "user_id long, address_id long, total_amount int, status string",
        [(1, 1, 98, "delivered"), (2, 2, 18, "Cancelled")],
    ),
    (
        "order_items",
        "order_id long, product_id long, qty int, unit_price int, total_price int",
        [(1, 1, 2, 40, 80), (1, 2, 2, 9, 18), (2, 2, 2, 9, 18)],
    ),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    dataset = create_dataset(spark, str(tmp_path_factory.mktemp("shop")))
    for name, schema, rows in SEED_ROWS:
        changes = append_rows(dataset, name, create_df(spark, rows, schema), CREATED_AT)
        dataset = publish(dataset, dataset.path, changes)
    return dataset


def test_insert_assigns_keys_applies_defaults_and_normalizes_enums(shop):
    users_df = shop["shop_users"].select("user_id", "full_name", "phone", "created_at")
    assert sorted(collect_tuples(users_df)) == [
        (1, "Al", None, CREATED_AT),
        (2, "Bo", None, CREATED_AT),
    ]
    addresses_df = shop["addresses"].select("address_id", "country", "address_type")
    assert sorted(collect_tuples(addresses_df)) == [
        (1, "India", "Office"),
        (2, "India", None),
    ]


def test_reports_reflect_inserted_rows(shop):
    assert collect_tuples(standard.low_stock(shop, threshold=49)) == [
        (2, "Orb", 0, 0),
        (1, "Arc", 48, 0),
    ]
    assert collect_tuples(standard.best_sellers(shop, limit=1)) == [(1, "Arc", 2)]
    assert collect_tuples(standard.category_revenue(shop)) == [
        (1, "Lamps", 116),
        (2, "Rugs", 0),
    ]
    assert collect_tuples(standard.category_revenue_orders(shop)) == [
        (1, "Lamps", 98, 1)
    ]
    assert collect_tuples(standard.monthly_revenue(shop, NOW)) == [("2025-08", 98)]


def broken_rules(exc_info):
    return {
        (rule, column)
        for _, rule, column, _ in collect_tuples(exc_info.value.violations)
    }


@pytest.mark.parametrize(
    ("name", "schema", "rows", "wanted"),
    [
        (
            "shop_users",
            USER_SCHEMA,
            [("Cy", "ÁL@shop.example", "x")],
            {("unique", "email")},
        ),
        ("reviews", REVIEW_SCHEMA, [(1, 1, 5), (1, 1, 6)], {("range", "rating")}),
        (
            "reviews",
            REVIEW_SCHEMA,
            [(1, 9, 0)],
            {("range", "rating"), ("foreign_key", "user_id")},
        ),
        ("reviews", REVIEW_SCHEMA, [(1, 1, 500)], {("type", "rating")}),
        ("inventory", "product_id long", [(1,)], {("primary_key", "product_id")}),
        (
            "products",
            "product_name string, price int",
            [("Dot", 1)],
            {("not_null", "category_id")},
        ),
    ],
)
def test_insert_fails_on_any_constraint_violation(
    spark, shop, name, schema, rows, wanted
):
    with pytest.raises(ConstraintError) as exc_info:
        append_rows(shop, name, create_df(spark, rows, schema), NOW)
    assert broken_rules(exc_info) == wanted


def test_insert_select_appends_query_result(shop):
    query = """
        SELECT cart_id, product_id, price AS unit_price
        FROM {carts} JOIN {products} ON cart_id = category_id
    """
    cart_items_df = apply_changes(shop, insert_select(shop, "cart_items", query, NOW))[
        "cart_items"
    ]
    assert sorted(collect_tuples(cart_items_df)) == [
        (1, 1, 1, 1, Decimal(40), NOW),
        (2, 1, 2, 1, Decimal(9), NOW),
    ]


def test_update_refreshes_timestamp_only_for_changed_rows(spark, shop):
    stock_updates_df = create_df(
        spark, [(1, 48), (2, None), (7, 1)], "product_id long, stock int"
    )
    inventory_df = apply_changes(
        shop, update_rows(shop, "inventory", stock_updates_df, NOW)
    )["inventory"]
    assert sorted(collect_tuples(inventory_df)) == [
        (1, 48, 0, CREATED_AT),
        (2, None, 0, NOW),
    ]
    owner_updates_df = create_df(spark, [(1, 2)], "cart_id long, user_id long")
    carts_df = apply_changes(shop, update_rows(shop, "carts", owner_updates_df, NOW))[
        "carts"
    ]
    assert collect_tuples(carts_df) == [(1, 2, CREATED_AT, NOW)]


def test_update_fails_on_any_constraint_violation(spark, shop):
    updates_df = create_df(
        spark, [(1, None, "BO@shop.example", "x")], f"user_id long, {USER_SCHEMA}"
    )
    with pytest.raises(ConstraintError) as exc_info:
        update_rows(shop, "shop_users", updates_df, NOW)
    assert broken_rules(exc_info) == {("not_null", "full_name"), ("unique", "email")}


def test_product_delete_is_restricted_until_referencing_order_is_deleted(spark, shop):
    key_df = spark.range(1, 2)
    with pytest.raises(ConstraintError, match="products.product_id breaks restrict"):
        delete_rows(shop, "products", key_df.toDF("product_id"))
    tables = apply_changes(
        shop, delete_rows(shop, "shop_orders", key_df.toDF("order_id"))
    )
    tables = apply_changes(
        tables, delete_rows(tables, "products", key_df.toDF("product_id"))
    )
    assert collect_tuples(tables["inventory"]) == [(2, 0, 0, CREATED_AT)]
