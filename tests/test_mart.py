"""Verify that the sales mart allocates shipping to the cent and has referential integrity."""

from decimal import Decimal

from tests.compare import bag, collect_tuples
from tests.shops import MAX_PRICE, NOW
from tillworks import open_dataset
from tillworks.plans.mart import FACT_TABLE, allocate_shipping
from tillworks.plans.queries import build_sales_mart

DIMENSION_KEYS = {
    "dim_customer": "user_id",
    "dim_address": "address_id",
    "dim_product": "product_id",
    "dim_category": "category_id",
    "dim_calendar": "order_day",
}

# Each case is (order shipping amount, line prices, hand-computed allocation per line).
ALLOCATION_CASES = [
    ("1.00", ["5", "5", "5"], ["0.33", "0.34", "0.33"]),
    ("0.01", ["0", "-4"], ["0.01", "0"]),
    ("-0.01", ["2", "2"], ["-0.01", "0"]),
    ("9.00", ["-1", "1", "2"], ["0", "3", "6"]),
    (None, ["7"], ["0"]),
    (MAX_PRICE, ["9999999999.99"] * 2, ["50000000.00", "49999999.99"]),
]


def test_shipping_allocation(cluster, make_landing):
    orders, lines, expected = [], [], []
    for order_id, (shipping, prices, shares) in enumerate(ALLOCATION_CASES):
        orders.append(
            (order_id, None, None, NOW, Decimal(1), shipping and Decimal(shipping))
        )
        for price, share in zip(prices, shares):
            expected.append((len(lines), Decimal(share)))
            lines.append((len(lines), order_id, 1, 1, Decimal(price), Decimal(price)))
    fact_df = build_sales_mart(
        cluster, make_landing(shop_orders=orders, order_items=lines[::-1])
    )
    assert bag(
        collect_tuples(fact_df.select("order_item_id", "shipping_share"))
    ) == bag(expected)


def test_mart_has_referential_integrity_and_is_overwritten_on_rerun(
    spark, odd_landing, make_landing, output
):
    facts = build_sales_mart(spark, odd_landing, output).toArrow()
    mart = open_dataset(spark, output)
    assert set(mart) == {FACT_TABLE, *DIMENSION_KEYS}
    assert "password_hash" not in mart["dim_customer"].columns
    for name, key_column in DIMENSION_KEYS.items():
        keys = mart[name].toArrow()[key_column].to_pylist()
        assert len(keys) == len(set(keys) - {None})
        assert set(facts[key_column].to_pylist()) - {None} <= set(keys)
    build_sales_mart(spark, make_landing(), output)
    assert all(df.isEmpty() for df in open_dataset(spark, output).values())


def test_shipping_allocation_handles_skewed_order_across_tasks(cluster):
    lines_df = cluster.range(0, 9000, 1, 4).selectExpr(
        "id AS order_item_id",
        "IF(id % 3 = 0, id, 1) AS order_id",
        "2.50 AS total_price",
    )
    orders_df = cluster.range(9000).selectExpr(
        "id AS order_id", "30.00 AS shipping_amount"
    )
    allocated_df = (
        allocate_shipping(lines_df, orders_df)
        .where("order_id = 1")
        .orderBy("order_item_id")
    )
    assert (
        collect_tuples(allocated_df.select("shipping_share"))
        == [(Decimal("0.01"),), (0,)] * 3000
    )
