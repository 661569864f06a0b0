"""Schemas for the shop's fifteen entities: types, defaults, keys and constraints.

Parquet enforces none of these constraints. They are declared once here and drive all validation,
loads, inserts, updates and deletes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Tables = Mapping[str, DataFrame]

# Allowed values for the four enum columns, in their canonical spelling.
ADDRESS_TYPES = ("Home", "Office")
ORDER_STATUSES = (
    "Pending",
    "Processing",
    "Shipped",
    "Delivered",
    "Cancelled",
    "Refunded",
)
PAYMENT_METHODS = ("UPI", "Card", "NetBanking", "COD")
PAYMENT_STATUSES = ("INITIATED", "SUCCESS", "FAILED", "REFUNDED")

# The statuses in which an order counts as a sale.
COUNTED_STATUSES = ("Processing", "Shipped", "Delivered")

# Decimal types for prices, order and line item amounts, and report totals.
PRICE_TYPE = DecimalType(10, 2)
AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(22, 2)

# Maximum size of a product description or review body, in UTF-8 bytes.
LONG_TEXT_BYTES = 65_535


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: DataType
    required: bool = False
    required_on_insert: bool = False
    default: object = None
    defaults_to_now: bool = False
    refreshed_on_change: bool = False
    max_chars: int | None = None
    max_bytes: int | None = None
    choices: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    is_json: bool = False


@dataclass(frozen=True)
class Entity:
    """A flat table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    generates_key: bool = True

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        """Foreign keys from this entity to its parents."""
        return [fk for fk in FOREIGN_KEYS if fk.child == self.name]

    @property
    def dependants(self) -> list[ForeignKey]:
        """Foreign keys that reference this entity."""
        return [fk for fk in FOREIGN_KEYS if fk.parent == self.name]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class ForeignKey:
    """A child-to-parent reference. The column has the same name as the parent's primary key."""

    child: str
    parent: str
    on_delete: OnDelete

    @property
    def column(self) -> str:
        return ENTITIES[self.parent].key


def _id_field(name: str) -> Field:
    return Field(name, LongType(), required=True)


def _text_field(name: str, max_chars: int | None = None, **options) -> Field:
    return Field(name, StringType(), max_chars=max_chars, **options)


def _timestamp_field(name: str, **options) -> Field:
    return Field(name, TimestampType(), defaults_to_now=True, **options)


# Columns, length limits, defaults and unique keys for each table.
_ENTITIES_IN_DEPENDENCY_ORDER = (
    Entity(
        "shop_users",
        (
            _id_field("user_id"),
            _text_field("full_name", 100, required=True),
            _text_field("email", 100, required=True),
            _text_field("phone", 15),
            _text_field("password_hash", 255, required=True),
            _timestamp_field("created_at"),
        ),
        unique=(("email",), ("phone",)),
    ),
    Entity(
        "addresses",
        (
            _id_field("address_id"),
            _id_field("user_id"),
            _text_field("house_no", 100),
            _text_field("street", 255),
            _text_field("city", 100),
            _text_field("state", 100),
            _text_field("pincode", 10),
            _text_field("country", 50, default="India"),
            _text_field("address_type", choices=ADDRESS_TYPES, default="Home"),
        ),
    ),
    Entity(
        "categories",
        (
            _id_field("category_id"),
            _text_field("category_name", 100, required=True),
            _text_field("description", 255),
        ),
        unique=(("category_name",),),
    ),
    Entity(
        "products",
        (
            _id_field("product_id"),
            Field("category_id", LongType(), required_on_insert=True),
            _text_field("product_name", 200, required=True),
            _text_field("brand", 100),
            Field("price", PRICE_TYPE, required=True),
            _text_field("description", max_bytes=LONG_TEXT_BYTES),
            _timestamp_field("created_at"),
        ),
    ),
    Entity(
        "product_images",
        (
            _id_field("image_id"),
            _id_field("product_id"),
            _text_field("image_url", 1024, required=True),
            Field("is_primary", BooleanType(), default=False),
        ),
    ),
    Entity(
        "inventory",
        (
            _id_field("product_id"),
            Field("stock", IntegerType(), default=0),
            Field("reserved", IntegerType(), default=0),
            _timestamp_field("last_updated", refreshed_on_change=True),
        ),
        generates_key=False,
    ),
    Entity(
        "carts",
        (
            _id_field("cart_id"),
            _id_field("user_id"),
            _timestamp_field("created_at"),
            _timestamp_field("updated_at", refreshed_on_change=True),
        ),
        unique=(("user_id",),),
    ),
    Entity(
        "cart_items",
        (
            _id_field("cart_item_id"),
            _id_field("cart_id"),
            _id_field("product_id"),
            Field("quantity", IntegerType(), required=True, default=1),
            Field("unit_price", PRICE_TYPE, required=True),
            _timestamp_field("added_at"),
        ),
        unique=(("cart_id", "product_id"),),
    ),
    Entity(
        "shop_orders",
        (
            _id_field("order_id"),
            Field("user_id", LongType(), required_on_insert=True),
            Field("address_id", LongType(), required_on_insert=True),
            _timestamp_field("order_date"),
            Field("total_amount", AMOUNT_TYPE, required=True),
            Field("shipping_amount", PRICE_TYPE, default=0),
            _text_field("status", choices=ORDER_STATUSES, default="Pending"),
        ),
    ),
    Entity(
        "order_items",
        (
            _id_field("order_item_id"),
            _id_field("order_id"),
            _id_field("product_id"),
            Field("qty", IntegerType(), required=True),
            Field("unit_price", AMOUNT_TYPE, required=True),
            Field("total_price", AMOUNT_TYPE, required=True),
        ),
    ),
    Entity(
        "payments",
        (
            _id_field("payment_id"),
            _id_field("order_id"),
            _text_field("payment_method", choices=PAYMENT_METHODS, required=True),
            _text_field(
                "payment_status", choices=PAYMENT_STATUSES, default="INITIATED"
            ),
            Field("amount", AMOUNT_TYPE, required=True),
            Field("paid_at", TimestampType()),
            _text_field("gateway_response", is_json=True),
        ),
    ),
    Entity(
        "shipments",
        (
            _id_field("shipment_id"),
            _id_field("order_id"),
            _text_field("carrier", 100),
            _text_field("tracking_number", 200),
            Field("shipped_at", TimestampType()),
            Field("delivered_at", TimestampType()),
            _text_field("status", 50, default="NOT_SHIPPED"),
        ),
    ),
    Entity(
        "reviews",
        (
            _id_field("review_id"),
            _id_field("product_id"),
            _id_field("user_id"),
            Field("rating", ByteType(), required=True, bounds=(1, 5)),
            _text_field("title", 255),
            _text_field("body", max_bytes=LONG_TEXT_BYTES),
            _timestamp_field("created_at"),
        ),
    ),
    Entity(
        "product_views",
        (
            _id_field("view_id"),
            _id_field("product_id"),
            Field("user_id", LongType()),
            _text_field("session_id", 255),
            _timestamp_field("viewed_at"),
        ),
    ),
    Entity(
        "product_search_logs",
        (
            _id_field("search_id"),
            Field("user_id", LongType()),
            _text_field("query_text", 500),
            Field("result_count", IntegerType()),
            _timestamp_field("searched_at"),
        ),
    ),
)

# Topologically sorted: parents come before their children.
ENTITIES = {entity.name: entity for entity in _ENTITIES_IN_DEPENDENCY_ORDER}

# Logs have at-least-once delivery: rows with the same key are duplicates of one event.
LOG_TABLES = ("product_views", "product_search_logs")

# The eighteen foreign keys and their ON DELETE actions.
FOREIGN_KEYS = (
    ForeignKey("addresses", "shop_users", OnDelete.CASCADE),
    ForeignKey("products", "categories", OnDelete.SET_NULL),
    ForeignKey("product_images", "products", OnDelete.CASCADE),
    ForeignKey("inventory", "products", OnDelete.CASCADE),
    ForeignKey("carts", "shop_users", OnDelete.CASCADE),
    ForeignKey("cart_items", "carts", OnDelete.CASCADE),
    ForeignKey("cart_items", "products", OnDelete.RESTRICT),
    ForeignKey("shop_orders", "shop_users", OnDelete.SET_NULL),
    ForeignKey("shop_orders", "addresses", OnDelete.SET_NULL),
    ForeignKey("order_items", "shop_orders", OnDelete.CASCADE),
    ForeignKey("order_items", "products", OnDelete.RESTRICT),
    ForeignKey("payments", "shop_orders", OnDelete.CASCADE),
    ForeignKey("shipments", "shop_orders", OnDelete.CASCADE),
    ForeignKey("reviews", "products", OnDelete.CASCADE),
    ForeignKey("reviews", "shop_users", OnDelete.CASCADE),
    ForeignKey("product_views", "products", OnDelete.CASCADE),
    ForeignKey("product_views", "shop_users", OnDelete.SET_NULL),
    ForeignKey("product_search_logs", "shop_users", OnDelete.SET_NULL),
)

# Each row is a queued statement or checkout call. Rows with the same request_id are duplicates.
REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("requested_at", TimestampType())
    .add("verb", StringType())
    .add("entity", StringType())
    .add("user_id", LongType())
    .add("address_id", LongType())
    .add("cart_id", LongType())
    .add("category_id", LongType())
    .add("product_id", LongType())
    .add("order_id", LongType())
    .add("payload", StringType())
)


def dependency_levels() -> list[list[Entity]]:
    """Group entities by dependency depth, so that parents are always in earlier groups."""
    depth: dict[str, int] = {}
    for name, entity in ENTITIES.items():
        depth[name] = max(
            (depth[fk.parent] + 1 for fk in entity.foreign_keys), default=0
        )
    return [
        [ENTITIES[name] for name in depth if depth[name] == level]
        for level in range(max(depth.values()) + 1)
    ]
