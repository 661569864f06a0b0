"""Small shop datasets for tests. All names, contacts, hashes and malformed text are synthetic."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.functions.clock import LANDING_TIME
from tillworks.schema import ENTITIES
from tillworks.sources.landing import LANDED_TABLES, landed_schema

NOW = LANDING_TIME
MAX_PRICE = "99999999.99"


def ago(**duration):
    return NOW - timedelta(**duration)


def to_arrow_table(name, rows):
    """Convert a landing table's rows, given as dicts or tuples of its leading columns, to Arrow."""
    schema = to_arrow_schema(landed_schema(name))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_landing(directory, tables):
    """Write a landing dataset. Omitted tables are empty and omitted columns are null."""
    assert set(tables) <= set(LANDED_TABLES)
    for name in LANDED_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def build_request_queue(*requests):
    """Build request rows with sequential IDs from (verb, entity, ID dict[, payload]) tuples."""
    return [
        {"request_id": request_id, "verb": verb, "entity": entity, **ids}
        | ({"payload": json.dumps(payload[0])} if payload else {})
        for request_id, (verb, entity, ids, *payload) in enumerate(requests, 1)
    ]


class _RandomValueGenerator(random.Random):
    """Generate low-cardinality values so that ties, duplicates and boundary values are common."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, typical, *edge_cases):
        return typical if self.random() < 0.88 else self.choice(edge_cases)

    def key(self, max_key):
        """Return a skewed key: 1 a third of the time, otherwise uniformly distributed."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_key)

    def time(self):
        base_times = [ago(days=days) for days in (-1, 0, 7, 30, 37, 62, 184.5, 300)]
        offsets = (
            0,
            0,
            -1e-6,
            0.7,
            300,
            300.000001,
            1800,
            3600,
            5400.000001,
            43200,
            43199,
        )
        return self.mostly(
            self.choice(base_times) + timedelta(seconds=self.choice(offsets)), None
        )

    def money(self):
        return Decimal(self.mostly(self.pick("5", "10.01", "250.50"), "0", "-3.33"))

    def count(self):
        return self.mostly(self.randint(1, 6), 0, -1, -12, 40)

    def status(self):
        typical = (
            "Delivered",
            "SHIPPED",
            "processing",
            "Delivered",
            "Cancelled",
            "refunded",
        )
        return self.mostly(
            self.choice(typical), None, "Pending", " Shipped", "Lost", ""
        )

    def email(self):
        name = self.pick("rené", "RENE", "rene\u0301", "kim", "kim ")
        return self.mostly(f"{name}{self.randint(1, 12)}@shop.example", None, "x" * 101)

    def phone(self):
        return self.mostly(f"+999{self.randint(1, 40)}", None, None, "9" * 16)

    def search(self):
        word = self.pick(
            "café", "CAFE", "cafe\u0301", "lamp", "lamps", "lam", "lämp", "雨伞", "🎁"
        )
        typical = self.pick(word, f" {word}", f"red\t{word} Cafe")
        return self.mostly(typical, None, "", " ", "z" * 501)

    def gateway(self):
        return self.mostly(
            '{"ok": [1]}', None, "", "{a", "1]", '{"a":1,"a":2}', "null", "[1] x"
        )

    def some(self, factory):
        return self.mostly(
            [self.mostly(factory(), None) for _ in range(self.randint(0, 3))], None
        )


def _generate_edge_case_tables(rng):
    def make_image():
        url = rng.mostly(f"https://shop.example/{rng.randint(1, 99)}", None, "u" * 1025)
        return rng.mostly(rng.randint(1, 60), None), url, rng.pick(True, False, None)

    def make_payment():
        method = rng.mostly(rng.pick("UPI", "card", "COD"), None, "Wallet")
        status = rng.mostly(
            rng.pick("SUCCESS", "success", "FAILED", "REFUNDED"), None, "Lost"
        )
        key = rng.mostly(rng.randint(1, 400), None)
        amount = rng.mostly(rng.money(), None)
        return key, method, status, amount, rng.time(), rng.gateway()

    def make_shipment():
        carrier = rng.mostly(rng.pick("Swift", "SWIFT", "slow"), None, "c" * 101)
        return (
            rng.mostly(rng.randint(1, 400), None),
            carrier,
            "T1",
            rng.time(),
            rng.time(),
            "x",
        )

    def make_user(key):
        name = rng.mostly("A Name", None, "é" * 100, "é" * 101)
        cart_id = rng.mostly(key, None)
        password_hash = rng.mostly("made-up-hash", None)
        return (
            key,
            name,
            rng.email(),
            rng.phone(),
            password_hash,
            rng.time(),
            cart_id,
            None,
            rng.time(),
        )

    def make_address(key):
        city = rng.pick("Évry", " évry ", "Evry", None)
        state = rng.pick("North", "NORTH", None)
        address_type = rng.mostly(rng.pick("Home", "OFFICE"), None, "Depot")
        return (
            key,
            rng.key(22),
            "1",
            "High St",
            city,
            state,
            rng.mostly("1", "1" * 11),
            "X",
            address_type,
        )

    def make_product(key):
        category_id = rng.mostly(rng.key(5), None, 9)
        brand = rng.pick("Acme", "ACME", "Zed", None)
        description = rng.mostly("fine", "é" * 32768, "é" * 32767)
        return (
            key,
            category_id,
            f"Item {key % 7}",
            brand,
            rng.money(),
            description,
            None,
            rng.some(make_image),
        )

    def make_order(key):
        user_id = rng.mostly(rng.key(22), None)
        address_id = rng.mostly(rng.key(26), None)
        header = (
            key,
            user_id,
            address_id,
            rng.time(),
            rng.money(),
            rng.mostly(rng.money(), None),
        )
        return *header, rng.status(), rng.some(make_payment), rng.some(make_shipment)

    def make_order_item(key):
        qty, price = rng.count(), rng.money()
        return (
            key * 7 - 50,
            rng.key(64),
            rng.key(12),
            qty,
            price,
            rng.mostly(qty * price, price),
        )

    def make_cart_item(key):
        quantity, price = rng.mostly(
            (rng.count(), rng.money()), (60, MAX_PRICE), (999, MAX_PRICE)
        )
        product_id = rng.mostly(rng.randint(1, 18), 26, 99)
        return key, rng.randint(1, 22), product_id, quantity, Decimal(price), rng.time()

    def make_review(key):
        rating = rng.mostly(rng.randint(1, 5), None, 0, 6, -7)
        ids = key, rng.key(26), rng.key(22)
        return *ids, rating, rng.mostly("t", "t" * 256), "b", rng.time()

    def make_view(key):
        user_id = rng.mostly(rng.key(22), None)
        session_id = rng.mostly(f"s{(user_id or 1) // 2}", None, "", "S0", "s" * 256)
        return key, rng.key(26), user_id, session_id, rng.time()

    def make_search(key):
        text = rng.search()
        hits = (
            0
            if text and text.strip() in ("lam", "lämp", "🎁")
            else rng.mostly(3, 0, -1, None)
        )
        return key, rng.mostly(rng.key(22), None), text, hits, rng.time()

    def make_stock_level():
        return rng.mostly(rng.randint(0, 30), None, -2)

    def make_rows(factory, count):
        return [factory(key) for key in range(1, count + 1)]

    return {
        "shop_users": make_rows(make_user, 20),
        "addresses": make_rows(make_address, 24),
        "categories": list(
            enumerate(["Décor", "Toys", "DECOR", "Toys ", "Tea", "Unused"], 1)
        ),
        "products": make_rows(make_product, 24),
        "inventory": [
            (key, make_stock_level(), make_stock_level(), rng.time())
            for key in range(1, 28)
            if key % 4
        ],
        "cart_items": make_rows(make_cart_item, 40),
        "shop_orders": make_rows(make_order, 60),
        "order_items": make_rows(make_order_item, 400),
        "reviews": make_rows(make_review, 90),
        "product_views": make_rows(make_view, 400),
        "product_search_logs": make_rows(make_search, 160),
    }


def _generate_edge_case_request(rng):
    """Generate a request that often references a key only an earlier queued request can create."""

    def make_ids(**id_limits):
        return {
            column: rng.mostly(rng.randint(1, max_id), None, 1, 1)
            for column, max_id in id_limits.items()
        }

    def make_integer():
        return rng.mostly(rng.count(), None, "+4", "two", 2**31, 1.5, " 3")

    def make_amount():
        return rng.mostly(
            rng.pick("5", "5.004", 10.005, 7), None, "free", "99999999.995", 1e13
        )

    quantity, price = rng.mostly(
        (make_integer(), make_amount()), (60, MAX_PRICE), (-60, MAX_PRICE)
    )
    cart_item = {"quantity": quantity, "unit_price": price}
    max_ids = {
        "user_id": 28,
        "address_id": 32,
        "category_id": 30,
        "product_id": 32,
        "order_id": 80,
    }
    delete_entity = rng.pick(
        "shop_users", "addresses", "categories", *["products", "shop_orders"] * 2
    )
    account = {
        "full_name": "N",
        "email": rng.email(),
        "phone": rng.phone(),
        "password_hash": "h",
    }
    address = {
        "city": "Évry",
        "country": rng.pick("X", None),
        "pincode": rng.mostly(7, "1" * 11),
    }
    product = {
        "product_name": "New",
        "price": make_amount(),
        "brand": rng.mostly("B", None, "b" * 101),
    }
    stock_levels = {"stock": make_integer(), "reserved": make_integer()}
    templates = [
        ("checkout", "carts", make_ids(cart_id=22, user_id=24, address_id=26), None),
        (
            "delete",
            delete_entity,
            make_ids(
                **{ENTITIES[delete_entity].key: max_ids[ENTITIES[delete_entity].key]}
            ),
            None,
        ),
        ("insert", "cart_items", make_ids(cart_id=22, product_id=30), cart_item),
        ("insert", "shop_users", {}, account),
        (
            "insert",
            "addresses",
            make_ids(user_id=28),
            address | {"address_type": rng.mostly("office", "x")},
        ),
        ("insert", "products", make_ids(category_id=7), product),
        ("insert", "inventory", make_ids(product_id=32), stock_levels),
        (
            "insert",
            "order_items",
            make_ids(order_id=80, product_id=30),
            {
                "qty": make_integer(),
                "unit_price": make_amount(),
                "total_price": make_amount(),
                "order_id": 1,
            },
        ),
        (
            "insert",
            "payments",
            make_ids(order_id=80),
            {
                "payment_method": rng.mostly("cod", "x"),
                "amount": make_amount(),
                "paid_at": "today",
            }
            | {
                "payment_status": rng.pick("failed", None),
                "gateway_response": rng.gateway(),
            },
        ),
        (
            "insert",
            "reviews",
            make_ids(product_id=30, user_id=28),
            {"rating": make_integer(), "title": "T"},
        ),
        ("update", "inventory", make_ids(product_id=32), stock_levels),
        (
            "update",
            "products",
            make_ids(product_id=30) | rng.pick({}, make_ids(category_id=7)),
            product,
        ),
        ("update", "shop_orders", make_ids(order_id=80), {"status": rng.status()}),
    ]
    verb, entity, keys, fields = rng.choice(templates[:3] + templates)
    request = {"verb": verb, "entity": entity, "requested_at": rng.time(), **keys}
    if fields is None:
        return request
    text = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.92}
    )
    return {
        **request,
        "payload": rng.mostly(text, text, None, "[]", text[:-1], f"{text} x", "{}"),
    }


def generate_edge_case_shop(seed, num_requests=600):
    """Generate tables with nulls, ties, duplicates, invalid values, orphans and boundary times."""
    rng = _RandomValueGenerator(seed)
    tables = _generate_edge_case_tables(rng)
    tables["write_requests"] = [
        {"request_id": 3 * i - 20, **_generate_edge_case_request(rng)}
        for i in range(num_requests)
    ]
    for name in ("product_views", "product_search_logs", "write_requests"):
        tables[name] += rng.choices(tables[name], k=30)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
