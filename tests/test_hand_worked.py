"""Test reports, quality checks and analytics against hand-computed results for a small dataset.

All names, contact details, hashes and invalid values are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from tests.compare import bag, collect_tuples
from tests.shops import build_request_queue
from tillworks.catalog import discover_queries

SECONDS_PER_DAY = 86_400
JULY, AUGUST = "2025-07", "2025-08"


def july(day):
    return datetime(2025, 7, day, 12, tzinfo=timezone.utc)


def august(day):
    return july(day).replace(month=8)


def make_tea_shop():
    """Build the test tables. Orders 1, 2 and 4 count as sales; 2 and 4 are in the last 30 days."""
    sale_lines = [
        (1, 1, 2, 10),
        (1, 2, 1, 20),
        (2, 1, 1, 10),
        (2, 2, 2, 20),
        (2, 3, 1, 5),
    ]
    order_lines = [*sale_lines, (3, 1, 10, 10)]
    successful_payments = [(1, "upi", "SUCCESS", Decimal(40), None, None)]
    retried_payments = [
        (2, "Card", "FAILED", Decimal(55), None, "{oops"),
        (2, "Card", "SUCCESS", Decimal(55), None, "{}"),
    ]
    shipments = [(1, "Swift", None, july(31), august(1), None)]
    return {
        "shop_users": [
            (1, "Ann", "ann@shop.example", "1", "made-up", None, 1, None, august(1)),
            (
                2,
                "Bo",
                "ÁNN@shop.example",
                "2" * 16,
                "made-up",
                None,
                2,
                None,
                august(1),
            ),
            (3, None, "cy@shop.example", None, "made-up"),
        ],
        "addresses": [
            (1, 1, None, None, " Pune ", "MH", None, "India", "home"),
            (2, 2, None, None, "pune", "mh", None, "INDIA", "Shed"),
        ],
        "categories": [(1, "Tea"), (2, "Cups"), (3, "Pots")],
        "products": [
            (
                1,
                1,
                "Green",
                "Leaf",
                Decimal(10),
                None,
                None,
                [(1, "a", False), (2, "b", True)],
            ),
            (2, 1, "Black", "LEAF", Decimal(20), None, None, [(3, "c", False)]),
            (3, 2, "Mug", None, Decimal(5)),
        ],
        "inventory": [(1, 12, 2), (2, 1, 3), (3, None, 0)],
        "cart_items": [
            (1, 1, 2, 3, Decimal(18), august(10)),
            (2, 1, 9, 1, Decimal(7), august(5)),
            (3, 2, 1, 1, Decimal(10), august(1)),
        ],
        "shop_orders": [
            (
                1,
                1,
                1,
                july(31),
                Decimal(40),
                Decimal(5),
                "Delivered",
                successful_payments,
                shipments,
            ),
            (2, 1, 2, august(2), Decimal(55), None, "shipped", retried_payments),
            (3, 2, 2, august(2), Decimal(100), Decimal(0), "Cancelled"),
            (4, 3, None, august(3), Decimal(6), Decimal(0), "Processing"),
        ],
        "order_items": [
            *(
                (
                    item_id,
                    order_id,
                    product_id,
                    qty,
                    Decimal(price),
                    Decimal(qty * price),
                )
                for item_id, (order_id, product_id, qty, price) in enumerate(
                    order_lines, 1
                )
            ),
            (7, 4, 3, 1, Decimal(5), Decimal(4)),
        ],
        "reviews": [
            (1, 1, 1, 2, "Weak", None, july(1)),
            (2, 1, 1, 5, "Better", None, august(1)),
            (3, 1, 2, 4, "Fine", None, august(5)),
            (4, 1, 2, 4, "Fine", None, august(5)),
            (5, 2, 3, 6, "Wow", None, august(5)),
        ],
        "product_views": [
            (1, 1, 1, "shared", july(30)),
            (2, 1, 2, "shared", august(2)),
            (3, 3, 3, "own", august(4)),
            (4, 1, None, "own", august(5)),
        ],
        "product_search_logs": [(1, 1, "green tea", 3), (2, 2, "Green Téa", 0)]
        + [(3, None, "mug", 0)] * 2,
        "write_requests": build_request_queue(
            ("checkout", "carts", {"cart_id": 1, "user_id": 1}),
            ("update", "products", {"product_id": 1}, {"price": 12}),
            ("update", "shop_orders", {"order_id": 3}, {"status": "delivered"}),
            ("delete", "products", {"product_id": 2}),
        ),
    }


EXPECTED_RESULTS = {
    "best_sellers": [(1, "Green", 3), (2, "Black", 3), (3, "Mug", 2)],
    "best_sellers_all": [("Green", 13), ("Black", 3), ("Mug", 2)],
    "best_selling_30d": [(2, "Black", 2, 40), (3, "Mug", 2, 9), (1, "Green", 1, 10)],
    "category_revenue": [(1, "Tea", 190), (2, "Cups", 9), (3, "Pots", 0)],
    "category_revenue_counted": [(1, "Tea", 90), (2, "Cups", 9), (3, "Pots", 0)],
    "category_revenue_computed": [("Tea", 190), ("Cups", 10)],
    "category_revenue_orders": [(1, "Tea", 90, 2), (2, "Cups", 9, 2)],
    "monthly_revenue": [(JULY, 40), (AUGUST, 61)],
    "most_viewed": [(1, "Green", 2), (3, "Mug", 1)],
    "views_vs_sales": [(3, "Mug", 1, 2), (2, "Black", 0, 2), (1, "Green", 2, 1)],
    "top_searches": [("Green Téa", 2), ("mug", 1)],
    "product_ratings": [
        (2, "Black", 6, 1),
        (1, "Green", Decimal("3.75"), 4),
        (3, "Mug", None, 0),
    ],
    "low_stock": [(2, "Black", 1, 3)],
    "check_primary_keys": [
        ("payments", "primary_key", "payment_id", 2, 2),
        ("product_search_logs", "primary_key", "search_id", 3, 2),
    ],
    "check_unique": [
        ("shop_users", "unique", "email", user_id, 1) for user_id in (1, 2)
    ],
    "check_not_null": [("shop_users", "not_null", "full_name", 3)],
    "check_ranges": [("reviews", "range", "rating", 5, 6)],
    "check_enums": [("addresses", "enum", "address_type", 2, "Shed")],
    "check_types": [("shop_users", "length", "phone", 2, 16)],
    "check_json": [("payments", "json", "gateway_response", 2, 2)],
    "check_foreign_keys": [("cart_items", "foreign_key", "product_id", 2, 9)],
    "reconcile_order_totals": [(4, 6, 1, 4, 2, 1)],
    "reconcile_payments": [(1, 45, 40, 1, "underpaid")],
    "reconcile_shipments": [(2, 0, 0, 0, "never_shipped")],
    "oversold_products": [(1, 12, 13, 1), (2, 1, 3, 2)],
    "misaddressed_orders": [(2, 1, 2, 2)],
    "ambiguous_main_images": [(2, 1, 0)],
    "resubmitted_reviews": [(4, 3, 2, 1)],
    "abandoned_carts": [(1, 1, august(10), 2, 61, 67)],
    "bought_together": [(1, 2, 2, 1.5)],
    "carrier_delivery_times": [("swift", JULY, 1, 1, SECONDS_PER_DAY, SECONDS_PER_DAY)],
    "category_conversion": [(1, 2, 1, 1, 0.5), (2, 1, 0, 0, 0.0), (3, 0, 0, 0, None)],
    "cohort_retention": [
        (JULY, 0, 1, 40, 1, 1.0),
        (JULY, 1, 1, 55, 1, 1.0),
        (AUGUST, 0, 1, 6, 1, 1.0),
    ],
    "customer_rfm_scores": [
        (1, august(2), 2, 95, 1, 3, 3),
        (3, august(3), 1, 6, 3, 1, 1),
    ],
    "customer_summary": [
        (1, 2, 95, july(31), august(2), 2, 2, 1, 1),
        (2, 0, 0, None, None, 1, 2, 1, 1),
        (3, 1, 6, august(3), august(3), 0, 1, 1, 0),
    ],
    "daily_revenue_trend": [
        (july(31).date(), 1, 40, 40, 40),
        (august(1).date(), 0, 0, 40, 40),
        (august(2).date(), 1, 55, 95, 95),
        (august(3).date(), 1, 6, 101, 101),
    ],
    "linked_accounts": [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    "payment_method_outcomes": [
        (JULY, "UPI", 1, 1, 0, 0, 40),
        (AUGUST, "Card", 2, 1, 1, 0, 55),
    ],
    "product_abc_classes": [
        (2, 60, 1, 60, "A"),
        (1, 30, 2, 90, "A"),
        (3, 9, 3, 99, "B"),
    ],
    "product_catalog": [
        (1, "Green", 10, "Tea", "b", 10, 3, 3, 4),
        (2, "Black", 20, "Tea", None, -2, 3, 0, 1),
        (3, "Mug", 5, "Cups", None, None, 2, 1, 0),
    ],
    "revenue_by_region": [
        ("india", "mh", "pune", 2, 1, 95, 5),
        (None, None, None, 1, 1, 6, 0),
    ],
    "revenue_rollup": [
        ("brand", JULY, 1, "leaf", 3, 40, 1),
        ("brand", AUGUST, 1, "leaf", 3, 50, 1),
        ("brand", AUGUST, 2, None, 2, 9, 2),
        ("category", JULY, 1, None, 3, 40, 1),
        ("category", AUGUST, 1, None, 3, 50, 1),
        ("category", AUGUST, 2, None, 2, 9, 2),
        ("month", JULY, None, None, 3, 40, 1),
        ("month", AUGUST, None, None, 5, 59, 2),
        ("total", None, None, None, 8, 99, 3),
    ],
    "search_corrections": [("green téa", 1, "green tea"), ("mug", 1, None)],
    "search_keywords": [("Green", 2, 2, 1), ("Téa", 2, 2, 1), ("mug", 1, 0, 1)],
    "stock_cover": [(1, 10, 1, 1, 300.0, 0), (2, 0, 2, 3, 0.0, 3)],
    "top_products_per_category": [
        (JULY, 1, 1, 1, "Green", 2, 20),
        (JULY, 1, 2, 2, "Black", 1, 20),
        (AUGUST, 1, 1, 2, "Black", 2, 40),
        (AUGUST, 1, 2, 1, "Green", 1, 10),
        (AUGUST, 2, 1, 3, "Mug", 2, 9),
    ],
    "verified_review_ratings": [(1, 2, Decimal("4.5"), 1, 5)],
    "view_to_order_attribution": [
        (1, 1, 1, "shared", SECONDS_PER_DAY),
        (3, 1, 1, "shared", 3 * SECONDS_PER_DAY),
        *((*line, None, None, None) for line in [(2, 2), (4, 2), (5, 3), (7, 3)]),
    ],
    "product_price_history": [
        (1, 1, 10, None, 2, None),
        (1, 2, 12, 2, None, None),
        (2, 1, 20, None, None, None),
        (3, 1, 5, None, None, None),
    ],
    "refresh_category_revenue": [(1, 90, 2, 190, 3), (2, 9, 2, 9, 2), (3, 0, 0, 0, 0)],
    "assign_order_keys": [
        (item_id, order_id, order_id, item_id)
        for item_id, order_id in enumerate([1, 1, 2, 2, 2, 3, 4], 1)
    ],
    "blocked_product_deletes": [(2, 1, 2)],
    "cart_totals": [(1, 1, 2, 61)],
}


@pytest.fixture(scope="module")
def answers(spark, make_landing):
    landing = make_landing(**make_tea_shop())
    queries = discover_queries()

    def run_query(name):
        return collect_tuples(queries[name](spark.newSession(), landing))

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(answers, name):
    assert bag(answers[name].result()) == bag(EXPECTED_RESULTS[name])
