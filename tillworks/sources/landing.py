"""Read the landing zone: one raw, unvalidated `<table>.parquet` export per table.

Four entities are embedded in their parent tables: carts as columns of the user record, and images,
payments and shipments as arrays of structs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tillworks.schema import ENTITIES, REQUEST_SCHEMA

REQUESTS_TABLE = "write_requests"

# Nested entity -> (parent table, array column).
NESTED_ENTITIES = {
    "product_images": ("products", "images"),
    "payments": ("shop_orders", "payments"),
    "shipments": ("shop_orders", "shipments"),
}

# Cart column -> source column in the `shop_users` landing table.
_CART_COLUMNS = {
    "cart_id": "cart_id",
    "user_id": "user_id",
    "created_at": "cart_created_at",
    "updated_at": "cart_updated_at",
}

LANDED_TABLES = (
    *(name for name in ENTITIES if name not in (*NESTED_ENTITIES, "carts")),
    REQUESTS_TABLE,
)


def element_schema(name: str, columns: Collection[str] = ()) -> StructType:
    """Return a nested entity's array element schema, optionally pruned to its key and `columns`.

    Elements exclude the parent's key.
    """
    entity = ENTITIES[name]
    parent = ENTITIES[NESTED_ENTITIES[name][0]]
    selected_cols = {entity.key, *(columns or entity.columns)} - {parent.key}
    return StructType([field for field in entity.schema if field.name in selected_cols])


def landed_schema(name: str) -> StructType:
    """Return the declared schema of a landing table, including embedded entities."""
    if name == REQUESTS_TABLE:
        return REQUEST_SCHEMA
    schema = ENTITIES[name].schema
    if name == "shop_users":
        for column, source_col in _CART_COLUMNS.items():
            if source_col not in schema.names:
                schema.add(source_col, ENTITIES["carts"].field(column).type)
    for child, (parent, column) in NESTED_ENTITIES.items():
        if parent == name:
            schema.add(column, ArrayType(element_schema(child)))
    return schema


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(landed_schema(name)).parquet(f"{folder}/{name}.parquet")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the queued write requests from the landing zone."""
    return read_landed(spark, folder, REQUESTS_TABLE)


def read_with_nested(
    spark: SparkSession, folder: str, child: str, columns: Collection[str] = ()
) -> DataFrame:
    """Read a parent table with one nested array, optionally pruned to the child key and `columns`.

    Spark can't prune these fields itself: it reads all of them once an element is checked for null.
    """
    parent, array_col = NESTED_ENTITIES[child]
    schema = ENTITIES[parent].schema.add(
        array_col, ArrayType(element_schema(child, columns))
    )
    return spark.read.schema(schema).parquet(f"{folder}/{parent}.parquet")


def load_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read an entity as a flat, unvalidated DataFrame, optionally selecting only `columns`."""
    columns = columns or ENTITIES[name].columns
    if name == "carts":
        users_df = read_landed(spark, folder, "shop_users").where("cart_id IS NOT NULL")
        return users_df.selectExpr(
            [f"{_CART_COLUMNS[column]} AS {column}" for column in columns]
        )
    if name in NESTED_ENTITIES:
        parent, column = NESTED_ENTITIES[name]
        return (
            read_with_nested(spark, folder, name, columns)
            .selectExpr(ENTITIES[parent].key, f"inline(array_compact({column}))")
            .selectExpr(*columns)
        )
    return read_landed(spark, folder, name).selectExpr(*columns)
