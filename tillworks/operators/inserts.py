"""Apply queued inserts, accepting or rejecting each as if they ran in request_id order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.claims import encode_claims, reject_taken_contacts
from tillworks.operators.joins import disable_broadcast, splittable_join, union_all
from tillworks.operators.keys import next_key
from tillworks.operators.ordering import assign_keys
from tillworks.operators.requests import (
    MAX_POSITION,
    MIN_POSITION,
    DUPLICATE,
    INSERTED,
    ORPHAN,
    ApplyResult,
    accepted,
    is_pending,
    read_inserts,
    require_row,
    settle,
    stored_lifetimes,
)
from tillworks.operators.stock import deduct_stock
from tillworks.schema import ENTITIES, REQUEST_SCHEMA, Tables
from tillworks.session import run_concurrently
from tillworks.sources.changes import Change
from tillworks.sources.scratch import materialize

# Entities whose inserts cannot conflict with each other on a unique key.
INDEPENDENT_INSERTS = ("addresses", "products", "order_items", "payments", "reviews")


def reject_duplicates(
    requests: DataFrame, existing: DataFrame, unique_key: Sequence[str]
) -> DataFrame:
    """Reject pending requests whose key matches an existing row or an earlier pending request."""
    key_claims = union_all(
        [
            existing.select(*unique_key, F.lit(MIN_POSITION).alias("request_id")),
            requests.where(is_pending()).select(*unique_key, "request_id"),
        ]
    )
    earliest_claims = key_claims.groupBy(*unique_key).agg(
        F.min("request_id").alias("taken_at")
    )
    joined = splittable_join(
        requests, disable_broadcast(earliest_claims), unique_key, "left"
    )
    return settle(joined, DUPLICATE, F.col("taken_at") < F.col("request_id")).drop(
        "taken_at"
    )


def validate_inserts(
    tables: Tables, requests: DataFrame, name: str, as_of: datetime | None
) -> DataFrame:
    """Return one entity's insert requests, with constraint violations marked as rejected."""
    entity = ENTITIES[name]
    validated = read_inserts(requests, name, as_of)
    for fk in entity.foreign_keys:
        validated = require_row(
            validated, stored_lifetimes(tables, fk.parent), ORPHAN, optional=True
        )
    if name == "shop_users":
        validated = materialize(validated)
        no_expiry = {"died": F.lit(MAX_POSITION)}
        claims = encode_claims(validated, tables[name].withColumns(no_expiry))
        return reject_taken_contacts(validated, claims.withColumns(no_expiry))
    for unique_key in entity.unique if entity.generates_key else [[entity.key]]:
        validated = reject_duplicates(materialize(validated), tables[name], unique_key)
    return validated


def accept_inserts(tables: Tables, validated: DataFrame, name: str) -> DataFrame:
    """Mark pending requests as inserted and assign `new_key` from the table's key sequence."""
    start_key = next_key(tables, name)
    return settle(
        assign_keys(validated, "new_key", ["request_id"], start_key, is_pending()),
        INSERTED,
    )


def inserted_rows(requests: DataFrame, name: str) -> DataFrame:
    """Convert accepted insert requests to rows of the target table."""
    key, *non_key_columns = ENTITIES[name].columns
    return accepted(requests).select(F.col("new_key").alias(key), *non_key_columns)


def insert_into(
    tables: Tables, requests: DataFrame, name: str, as_of: datetime | None
) -> ApplyResult:
    """Apply inserts to one entity with generated keys. Inserting order lines also deducts stock."""
    resolved = accept_inserts(
        tables, validate_inserts(tables, requests, name, as_of), name
    )
    new_rows = inserted_rows(resolved, name)
    changes = {name: Change(new_rows)}
    if name == "order_items":
        changes |= deduct_stock(tables, new_rows, as_of)
    return ApplyResult(resolved, changes)


def insert_independent(
    tables: Tables, requests: DataFrame, as_of: datetime | None
) -> ApplyResult:
    """Apply inserts to all `INDEPENDENT_INSERTS` entities. Parent rows must predate the batch."""
    results = run_concurrently(
        requests.sparkSession,
        lambda name: insert_into(tables, requests, name, as_of),
        INDEPENDENT_INSERTS,
    )
    resolved = [
        result.requests.select(*REQUEST_SCHEMA.names, "outcome", "new_key")
        for result in results
    ]
    changes = {
        name: change for result in results for name, change in result.changes.items()
    }
    return ApplyResult(union_all(resolved), changes)
