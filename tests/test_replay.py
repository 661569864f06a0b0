"""Test that queue replay produces the same outcomes and tables as sequential execution."""

from decimal import Decimal

import pytest

from tests.compare import bag, collect_dicts, collect_tuples
from tests.one_at_a_time import ReferenceShop
from tests.shops import MAX_PRICE, NOW, generate_edge_case_shop, build_request_queue
from tillworks import open_dataset
from tillworks.operators.requests import OUTCOMES_TABLE
from tillworks.plans import writes
from tillworks.schema import ENTITIES
from tillworks.sources.landing import read_requests


def run_and_compare_to_reference(
    spark, landing, output, job=writes.replay_queue, predicate="true"
):
    """Assert that a job matches the pure-Python reference and return outcomes in queue order."""
    dataset = open_dataset(spark, landing)
    requests_df = read_requests(spark, landing)
    reference = ReferenceShop(
        {name: collect_dicts(dataset[name]) for name in ENTITIES}, NOW
    )
    expected = reference.run(collect_dicts(requests_df.where(predicate)))
    published = job(dataset, requests_df, NOW, output).dataset
    outcomes_df = published[OUTCOMES_TABLE].select("request_id", "outcome", "new_key")
    assert sorted(collect_tuples(outcomes_df)) == [
        (request_id, *result) for request_id, result in expected.items()
    ]
    for name, rows in reference.tables.items():
        assert bag(collect_tuples(published[name])) == bag(
            row.values() for row in rows
        ), name
    return [outcome for outcome, _ in expected.values()]


def test_landed_queue_replay_matches_reference(spark, landed, output):
    run_and_compare_to_reference(spark, landed(0.01), output)


def test_requests_can_reference_rows_created_in_same_queue(
    cluster, make_landing, output
):
    outcomes = run_and_compare_to_reference(
        cluster, make_landing(**generate_edge_case_shop(seed=2)), output
    )
    assert {"ordered", "refused", "empty", "duplicate", "missing", "deleted"} <= set(
        outcomes
    )


def test_earlier_writes_are_visible_to_later_requests(spark, make_landing, output):
    # The account and password hash are synthetic.
    account = {
        "full_name": "Kim",
        "email": "KIM@shop.example",
        "password_hash": "made-up",
    }
    checkout_request = ("checkout", "carts", {"cart_id": 1, "user_id": 1})

    def add_to_cart(product_id, quantity, price):
        payload = {"quantity": quantity, "unit_price": price}
        return "insert", "cart_items", {"cart_id": 1, "product_id": product_id}, payload

    scenario = [
        (("insert", "shop_users", {}, account), "duplicate_email"),
        (("delete", "shop_users", {"user_id": 2}), "deleted"),
        (("delete", "shop_users", {"user_id": 3}), "missing"),
        (("insert", "shop_users", {}, account), "inserted"),
        (("delete", "shop_users", {"user_id": 3}), "deleted"),
        (("insert", "shop_users", {}, account), "inserted"),
        (checkout_request, "empty"),
        (add_to_cart(1, 60, MAX_PRICE), "inserted"),
        (add_to_cart(1, 1, "1"), "duplicate"),
        (add_to_cart(2, 60, MAX_PRICE), "inserted"),
        (checkout_request, "refused"),
        (checkout_request, "refused"),
        (add_to_cart(3, -60, MAX_PRICE), "inserted"),
        (checkout_request, "ordered"),
        (("update", "inventory", {"product_id": 1}, {"stock": 9}), "updated"),
        (add_to_cart(1, 2, "1"), "inserted"),
        (checkout_request, "ordered"),
        (("delete", "products", {"product_id": 2}), "refused"),
        (("delete", "shop_orders", {"order_id": 1}), "deleted"),
        (("delete", "products", {"product_id": 2}), "deleted"),
        (add_to_cart(2, 1, "1"), "orphan"),
        (checkout_request, "empty"),
    ]
    landing = make_landing(
        shop_users=[
            {"user_id": 1, "cart_id": 1},
            {"user_id": 2, "email": "kim@shop.example"},
        ],
        products=[(key, None, "Item", None, Decimal(1)) for key in (1, 2, 3)],
        inventory=[(1, 100, 70), (3, 5, None)],
        write_requests=build_request_queue(*(request for request, _ in scenario)),
    )
    assert run_and_compare_to_reference(spark, landing, output) == [
        outcome for _, outcome in scenario
    ]


def test_replay_populates_empty_dataset(spark, make_landing, output):
    # The account and password hash are synthetic.
    account = {
        "full_name": "Kim",
        "email": "kim@shop.example",
        "password_hash": "made-up",
    }
    user_key = {"user_id": 1}
    product_key = {"product_id": 1}
    order_request = (
        "insert",
        "shop_orders",
        user_key | {"address_id": 1},
        {"total_amount": 5},
    )

    def add_image(is_primary):
        return (
            "insert",
            "product_images",
            product_key,
            {"image_url": "a", "is_primary": is_primary},
        )

    scenario = [
        (("insert", "categories", {}, {"category_name": "Thé"}), "inserted"),
        (("insert", "categories", {}, {"category_name": "THE"}), "duplicate"),
        (
            (
                "insert",
                "products",
                {"category_id": 1},
                {"product_name": "A", "price": 1},
            ),
            "inserted",
        ),
        (("delete", "categories", {"category_id": 1}), "deleted"),
        (("insert", "categories", {}, {"category_name": "the"}), "inserted"),
        (add_image(True), "inserted"),
        (add_image("perhaps"), "invalid"),
        (("insert", "carts", user_key, {}), "orphan"),
        (("insert", "shop_users", {}, account), "inserted"),
        (("insert", "carts", user_key, {}), "inserted"),
        (("insert", "carts", user_key, {}), "duplicate"),
        (order_request, "orphan"),
        (("insert", "addresses", user_key, {}), "inserted"),
        (order_request, "inserted"),
        (
            ("insert", "cart_items", product_key | {"cart_id": 1}, {"unit_price": 2}),
            "inserted",
        ),
        (("checkout", "carts", user_key | {"cart_id": 1}), "ordered"),
        (("insert", "shipments", {"order_id": 3}, {}), "orphan"),
        (order_request, "inserted"),
        (("insert", "shipments", {"order_id": 1}, {}), "inserted"),
        (("insert", "shipments", {"order_id": 3}, {"carrier": "Swift"}), "inserted"),
        (("update", "shop_orders", {"order_id": 3}, {"status": "shipped"}), "updated"),
        (("delete", "shop_orders", {"order_id": 1}), "deleted"),
    ]
    landing = make_landing(
        write_requests=build_request_queue(*(request for request, _ in scenario))
    )
    assert run_and_compare_to_reference(spark, landing, output) == [
        outcome for _, outcome in scenario
    ]


def test_unknown_request_types_are_recorded_as_unsupported(spark, make_landing, output):
    landing = make_landing(
        write_requests=build_request_queue(
            ("merge", "carts", {}), ("delete", "reviews", {})
        )
    )
    dataset = open_dataset(spark, landing)
    requests_df = read_requests(spark, landing)
    result = writes.replay_queue(dataset, requests_df, NOW, output)
    assert [row["outcome"] for row in collect_dicts(result.requests)] == [
        "unsupported"
    ] * 2


@pytest.mark.parametrize(
    ("job", "only"),
    [
        (writes.append_users, "verb = 'insert' AND entity = 'shop_users'"),
        (writes.append_cart_items, "verb = 'insert' AND entity = 'cart_items'"),
        (writes.append_order_items, "verb = 'insert' AND entity = 'order_items'"),
        (writes.checkout_carts, "verb = 'checkout'"),
        (writes.merge_inventory, "entity = 'inventory'"),
        (writes.update_products, "verb = 'update' AND entity = 'products'"),
    ],
)
def test_job_matches_reference_on_its_subset_of_requests(
    spark, odd_landing, output, job, only
):
    run_and_compare_to_reference(spark, odd_landing, output, job, only)
