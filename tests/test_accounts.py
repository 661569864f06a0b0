"""Tests for merging duplicate accounts. All names and contact details are synthetic."""

import pytest

from tests.compare import bag, collect_tuples
from tillworks import open_dataset, publish
from tillworks.operators.accounts import MERGES_TABLE, find_duplicate_accounts
from tillworks.plans.queries import merge_duplicate_accounts

# Users 1, 2 and 3 match transitively, and 3 shares a cart with 4. The others are near misses.
USERS = [
    (1, "rené@shop.example", None, 10),
    (2, "RENÉ@shop.example", "+9991", 20),
    (3, "kim@shop.example", "+9991", 40),
    (4, "rené@shop.example ", "", 40),
    (5, "+9991", "", None),
    (0, "", None, None),
]


@pytest.fixture(scope="module")
def landing(make_landing):
    return make_landing(
        shop_users=[
            dict(zip(("user_id", "email", "phone", "cart_id"), user)) for user in USERS
        ],
        addresses=[(1, 1), (2, 2), (3, 3), (4, 99)],
        shop_orders=[(1, 3), (2, None)],
        cart_items=[(1, 10), (2, 20), (3, 20), (4, 40)],
        product_views=[(1, 7, 2), (1, 7, 2), (2, 7, None)],
        product_search_logs=[(1, 3), (2, 4)],
    )


def test_merge_reassigns_rows_to_lowest_linked_user_id(cluster, landing, output):
    report = merge_duplicate_accounts(cluster, landing, output)
    assert sorted(collect_tuples(report)) == [
        (2, 1, 1, 0, 0, 1, 0, 2),
        (3, 1, 1, 1, 0, 0, 1, 0),
    ]
    shop = open_dataset(cluster, output)
    expected_user_ids = {
        "shop_users": [0, 1, 4, 5],
        "carts": [1, 4],
        "addresses": [1, 1, 1, 99],
        "shop_orders": [1, None],
        "product_views": [1, 1, None],
        "product_search_logs": [1, 4],
    }
    for name, expected in expected_user_ids.items():
        assert bag(collect_tuples(shop[name].select("user_id"))) == bag(zip(expected))
    assert sorted(collect_tuples(shop["cart_items"].select("cart_item_id"))) == [
        (1,),
        (4,),
    ]
    assert "reviews" not in shop.manifest.tables
    assert open_dataset(cluster, landing)["shop_users"].count() == len(USERS)


def test_merge_is_idempotent_and_picks_up_new_matches(spark, landing, output):
    merge_duplicate_accounts(spark, landing, output)
    tables_before = open_dataset(spark, output).manifest.tables
    assert merge_duplicate_accounts(spark, output, output).isEmpty()
    shop = open_dataset(spark, output)
    assert shop.manifest.tables == tables_before
    linked_users = shop["shop_users"].replace("", "rene@shop.example", "email")
    publish(shop, output, {"shop_users": linked_users})
    assert collect_tuples(merge_duplicate_accounts(spark, output, output)) == [
        (1, 0, 3, 1, 0, 1, 1, 1)
    ]
    shop = open_dataset(spark, output)
    assert sorted(collect_tuples(shop[MERGES_TABLE])) == [(1, 0), (2, 0), (3, 0)]
    assert bag(collect_tuples(shop["product_views"].select("user_id"))) == bag(
        [(0,), (0,), (None,)]
    )
    assert collect_tuples(shop["cart_items"].select("cart_item_id")) == [(4,)]


def test_finds_duplicates_with_skewed_phone_key(cluster):
    users = cluster.range(0, 90_000, 1, 4).selectExpr(
        "id AS user_id",
        "concat(id, '@shop.example') AS email",
        "IF(id % 3 = 0, '0', '') AS phone",
    )
    groups = find_duplicate_accounts(users).groupBy("merged_into").count()
    assert collect_tuples(groups) == [(0, 29_999)]
