"""Pure-Python reference shop that applies requests sequentially, used to verify the Spark jobs."""

import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    LongType,
    TimestampType,
)

from tillworks.schema import ENTITIES, OnDelete

AMOUNT_LIMIT = 10**10
UPDATABLE = {
    "inventory": ("stock", "reserved"),
    "products": ("price", "brand"),
    "shop_orders": ("status",),
}


class RequestRejectedError(Exception):
    """Raised when a request is rejected. The argument is the request's outcome."""


def require(condition, outcome):
    if not condition:
        raise RequestRejectedError(outcome)


def parse_json(text):
    """Parse strict JSON, keeping numbers as strings."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        text, parse_int=str, parse_float=str, parse_constant=reject_constant
    )


def is_json(text):
    try:
        parse_json(text)
    except ValueError:
        return False
    return True


def collation_key(value):
    if not isinstance(value, str):
        return value
    decomposed = unicodedata.normalize("NFD", value.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def parse_field_value(field, text):
    if text is None:
        require(not field.required, "invalid")
        return None
    if isinstance(field.type, DecimalType):
        require(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text), "invalid")
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        require(abs(value) < 10 ** (field.type.precision - 2), "invalid")
        return value
    if isinstance(field.type, IntegralType):
        min_value, max_value = field.bounds or (-(2**31), 2**31 - 1)
        require(
            re.fullmatch(r"[+-]?\d+", text) and min_value <= int(text) <= max_value,
            "invalid",
        )
        return int(text)
    if isinstance(field.type, BooleanType):
        require(text in (True, False, "true", "false", "1", "0"), "invalid")
        return text in (True, "true", "1")
    if field.choices:
        canonical_choices = {choice.lower(): choice for choice in field.choices}
        require(text.lower() in canonical_choices, "invalid")
        return canonical_choices[text.lower()]
    require(not field.max_chars or len(text) <= field.max_chars, "invalid")
    require(not field.max_bytes or len(text.encode()) <= field.max_bytes, "invalid")
    require(not field.is_json or is_json(text), "invalid")
    return text


def parse_payload(request):
    text = request["payload"]
    require(
        text is not None and is_json(text) and isinstance(parse_json(text), dict),
        "malformed",
    )
    return parse_json(text)


class ReferenceShop:
    """In-memory shop that stores the fifteen tables as lists of dicts."""

    def __init__(self, tables, now):
        self.tables = tables
        self.now = now
        self.last_keys = {
            name: max({row[entity.key] for row in tables[name]} - {None}, default=0)
            for name, entity in ENTITIES.items()
        }

    def run(self, requests):
        """Apply deduplicated requests in ID order and return request_id -> (outcome, new key)."""
        outcomes = {}
        for request_id, request in sorted(
            {row["request_id"]: row for row in requests}.items()
        ):
            try:
                outcomes[request_id] = getattr(self, request["verb"])(request)
            except RequestRejectedError as rejection:
                outcomes[request_id] = (rejection.args[0], None)
        return outcomes

    def find(self, name, column, value):
        return [
            row
            for row in self.tables[name]
            if value is not None and row[column] == value
        ]

    def add(self, name, values):
        entity = ENTITIES[name]
        row = {
            field.name: self.now if field.defaults_to_now else field.default
            for field in entity.fields
        }
        row.update(values)
        self.tables[name].append(row)
        if name == "order_items":
            for inventory_row in self.find(
                "inventory", "product_id", row["product_id"]
            ):
                inventory_row["last_updated"] = self.now
                for column in ("stock", "reserved"):
                    if inventory_row[column] is not None:
                        inventory_row[column] = max(
                            inventory_row[column] - row["qty"], 0
                        )
        if not entity.generates_key:
            return None
        row[entity.key] = self.last_keys[name] = self.last_keys[name] + 1
        return row[entity.key]

    def insert(self, request):
        entity = ENTITIES[request["entity"]]
        payload = parse_payload(request)
        values = {fk.column: request[fk.column] for fk in entity.foreign_keys}
        require(None not in values.values(), "invalid")
        for field in entity.fields:
            is_payload_field = not isinstance(field.type, (LongType, TimestampType))
            if is_payload_field and (field.name in payload or field.default is None):
                values[field.name] = parse_field_value(field, payload.get(field.name))
        for fk in entity.foreign_keys:
            require(self.find(fk.parent, fk.column, values[fk.column]), "orphan")
        for unique_columns in entity.unique if entity.generates_key else [[entity.key]]:
            new_key = [collation_key(values[column]) for column in unique_columns]
            existing_keys = (
                [collation_key(row[column]) for column in unique_columns]
                for row in self.tables[entity.name]
            )
            outcome = (
                f"duplicate_{unique_columns[0]}"
                if entity.name == "shop_users"
                else "duplicate"
            )
            require(None in new_key or new_key not in existing_keys, outcome)
        return "inserted", self.add(entity.name, values)

    def update(self, request):
        entity = ENTITIES[request["entity"]]
        payload = parse_payload(request)
        update_columns = [
            column for column in UPDATABLE[entity.name] if column in payload
        ]
        values = {
            column: parse_field_value(entity.field(column), payload[column])
            for column in update_columns
        }
        require(values or entity.name != "shop_orders", "invalid")
        rows = self.find(entity.name, entity.key, request[entity.key])
        require(rows, "missing")
        if entity.name == "products" and request["category_id"] is not None:
            require(
                self.find("categories", "category_id", request["category_id"]), "orphan"
            )
            values["category_id"] = request["category_id"]
        if entity.name == "inventory" and rows[0] | values != rows[0]:
            values["last_updated"] = self.now
        rows[0].update(values)
        return "updated", None

    def delete(self, request):
        entity = ENTITIES[request["entity"]]
        rows = self.find(entity.name, entity.key, request[entity.key])
        require(rows, "missing")
        for fk in entity.dependants:
            if fk.on_delete is OnDelete.RESTRICT:
                require(
                    not self.find(fk.child, entity.key, request[entity.key]), "refused"
                )
        self.remove(entity, rows[0])
        return "deleted", None

    def remove(self, entity, row):
        self.tables[entity.name].remove(row)
        for fk in entity.dependants:
            for child in self.find(fk.child, entity.key, row[entity.key]):
                if fk.on_delete is OnDelete.CASCADE:
                    self.remove(ENTITIES[fk.child], child)
                else:
                    child[entity.key] = None

    def checkout(self, request):
        items = self.find("cart_items", "cart_id", request["cart_id"])
        items.sort(key=lambda item: item["cart_item_id"])
        require(items, "empty")
        user_id = request["user_id"]
        address_id = request["address_id"]
        amounts = [item["quantity"] * item["unit_price"] for item in items]
        require(self.find("shop_users", "user_id", user_id), "refused")
        require(
            address_id is None or self.find("addresses", "address_id", address_id),
            "refused",
        )
        for item in items:
            require(self.find("products", "product_id", item["product_id"]), "refused")
        require(
            all(abs(amount) < AMOUNT_LIMIT for amount in (*amounts, sum(amounts))),
            "refused",
        )
        header = {
            "user_id": user_id,
            "address_id": address_id,
            "total_amount": sum(amounts),
        }
        order_id = self.add("shop_orders", header)
        for item, amount in zip(items, amounts):
            cart_values = {
                column: item[column] for column in ("product_id", "unit_price")
            }
            order_values = {
                "order_id": order_id,
                "qty": item["quantity"],
                "total_price": amount,
            }
            self.add("order_items", cart_values | order_values)
            self.tables["cart_items"].remove(item)
        return "ordered", order_id
