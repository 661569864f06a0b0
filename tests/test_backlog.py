"""Check the fulfilment backlog of a few orders against hand-computed results."""

from decimal import Decimal

import pytest

from tests.compare import collect_tuples
from tests.shops import ago
from tillworks import open_dataset
from tillworks.analytics.fulfilment import fulfilment_backlog


def day(number):
    return number and ago(days=10 - number)


def make_order(order_id, status, order_day, *shipment_days):
    shipments = [
        days and {"shipped_at": day(days[0]), "delivered_at": day(days[1])}
        for days in shipment_days
    ]
    header = {
        "order_id": order_id,
        "order_date": day(order_day),
        "total_amount": Decimal(order_id),
    }
    return header | {"status": status, "shipments": shipments}


@pytest.mark.parametrize(
    "as_tables", [lambda dataset: dataset, dict], ids=["nested", "flat"]
)
def test_daily_flow_and_backlog(cluster, make_landing, as_tables):
    orders = [
        make_order(1, "Delivered", 1, (2, 3), None, (None, 5)),
        make_order(2, "processing", 1),
        make_order(4, "SHIPPED", 2, (3, 4), (3, None)),
        make_order(8, "Delivered", 3, (2, 1)),
        make_order(16, "Delivered", 2, (4, None)),
        make_order(32, "Shipped", 7, (None, 8)),
        make_order(64, "Cancelled", 1, (2, 3)),
        make_order(128, "Shipped", None, (2, 3)),
    ]
    shop = as_tables(open_dataset(cluster, make_landing(shop_orders=orders)))
    assert sorted(collect_tuples(fulfilment_backlog(shop))) == [
        (day(1).date(), 2, 0, 0, 2, 3, 0, 0),
        (day(2).date(), 1, 1, 0, 2, 6, 1, 1),
        (day(3).date(), 1, 2, 1, 1, 2, 2, 0),
        (day(5).date(), 0, 0, 1, 1, 2, 1, 0),
        (day(7).date(), 0, 0, 0, 1, 2, 1, 1),
    ]
