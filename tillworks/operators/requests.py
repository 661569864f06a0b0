"""Parse the payloads of queued write requests and record their outcomes.

Each request has an `outcome` column that stays null as long as it passes validation. The first
failed check determines its outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, NumericType, TimestampType

from tillworks.functions.json_text import get_field_text, with_object_fields
from tillworks.functions.numbers import parse_number
from tillworks.functions.rules import (
    any_of,
    normalize_enum_value,
    violates_any_constraint,
    default_value,
)
from tillworks.operators.joins import disable_broadcast, splittable_join
from tillworks.schema import ENTITIES, REQUEST_SCHEMA, Field, Tables
from tillworks.sources.changes import Change, Changes

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
ORDERED = "ordered"
SUCCESS_OUTCOMES = (INSERTED, UPDATED, DELETED, ORDERED)

MALFORMED = "malformed"  # the payload is not a JSON object
INVALID = "invalid"  # a value violates a column constraint
ORPHAN = "orphan"  # a referenced parent row doesn't exist
DUPLICATE = "duplicate"  # a unique key already exists
MISSING = "missing"  # the row to update or delete doesn't exist
REFUSED = "refused"  # a checkout or delete would violate a constraint
EMPTY = "empty"  # the cart to check out has no line items

OUTCOMES_TABLE = "request_outcomes"
QUARANTINE_TABLE = "rejected_requests"

# Sentinel queue positions that sort before and after every request.
MIN_POSITION = -(2**63)
MAX_POSITION = 2**63 - 1

# The columns that a queued update can set.
UPDATABLE_COLUMNS = {
    "inventory": ("stock", "reserved"),
    "products": ("price", "brand", "category_id"),
    "shop_orders": ("status",),
}


@dataclass(frozen=True)
class ApplyResult:
    """Processed requests with their outcomes, and the resulting table changes."""

    requests: DataFrame
    changes: Changes

    def with_ledger(self) -> Changes:
        """Return the changes, plus a ledger entry per request and the quarantined rejections."""
        new_key = (
            F.col("new_key") if "new_key" in self.requests.columns else F.lit(None)
        )
        outcomes = self.requests.select(
            "request_id",
            "verb",
            "entity",
            "outcome",
            new_key.cast("long").alias("new_key"),
        )
        return {
            **self.changes,
            OUTCOMES_TABLE: Change(outcomes),
            QUARANTINE_TABLE: Change(rejected(self.requests)),
        }


def filter_unprocessed(tables: Tables, requests: DataFrame) -> DataFrame:
    """Exclude requests that are already recorded in the outcomes table."""
    if OUTCOMES_TABLE not in tables:
        return requests
    return requests.join(tables[OUTCOMES_TABLE], "request_id", "left_anti")


def select_requests(
    requests: DataFrame, verb: str, entity: str | None = None
) -> DataFrame:
    """Filter requests by verb and optional entity, deduplicate them, and add a null `outcome`."""
    filtered_df = requests.where(F.col("verb") == verb)
    if entity:
        filtered_df = filtered_df.where(F.col("entity") == entity)
    return filtered_df.distinct().withColumn("outcome", F.lit(None).cast("string"))


def is_pending() -> Column:
    """Return whether a request has no outcome yet, meaning it has passed all checks so far."""
    return F.isnull("outcome")


def settle(
    requests: DataFrame, outcome: str, condition: Column | None = None
) -> DataFrame:
    """Set the outcome of pending requests, optionally only those that match `condition`."""
    new_outcome = F.lit(outcome) if condition is None else F.when(condition, outcome)
    return requests.withColumn("outcome", F.coalesce("outcome", new_outcome))


def accepted(requests: DataFrame) -> DataFrame:
    """Return the requests with a successful outcome."""
    return requests.where(F.col("outcome").isin(*SUCCESS_OUTCOMES))


def rejected(requests: DataFrame) -> DataFrame:
    """Return the failed requests with their original columns and their outcome."""
    failed_df = requests.where(~F.col("outcome").isin(*SUCCESS_OUTCOMES))
    return failed_df.select(*REQUEST_SCHEMA.names, "outcome")


def stored_lifetimes(tables: Tables, name: str) -> DataFrame:
    """Return a table's keys with validity intervals (`born` to `died`) spanning the whole queue."""
    keys_df = tables[name].select(ENTITIES[name].key)
    if name == "carts":
        keys_df = keys_df.distinct()
    return keys_df.withColumns(
        {"born": F.lit(MIN_POSITION), "died": F.lit(MAX_POSITION)}
    )


def require_row(
    requests: DataFrame, lifetimes: DataFrame, outcome: str, optional: bool = False
) -> DataFrame:
    """Set `outcome` on requests whose referenced row doesn't exist at their queue position.

    The first column of `lifetimes` is the join key. If `optional`, null keys pass the check.
    """
    join_key = lifetimes.columns[0]
    validity_intervals = disable_broadcast(lifetimes.select(join_key, "born", "died"))
    joined_df = splittable_join(requests, validity_intervals, join_key, "left")
    is_missing = F.expr("(request_id BETWEEN born AND died) IS NOT TRUE")
    if optional:
        is_missing &= F.isnotnull(join_key)
    return settle(joined_df, outcome, is_missing).drop("born", "died")


def is_provided(column: str) -> Column:
    """Return whether a request provides a value for a column, including an explicit null."""
    return F.array_contains("given", column)


def _is_in_payload(field: Field) -> bool:
    return not isinstance(field.type, (LongType, TimestampType))


def _parse_payload(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the payload into a typed column per field, and list its field names in `given`."""
    parsed_df = with_object_fields(requests, "payload", "_fields")
    raw_values = {
        field.name: get_field_text(F.col("_fields"), field.name) for field in fields
    }
    df = settle(parsed_df, MALFORMED, F.col("_fields").isNull())
    df = df.withColumns({**raw_values, "given": F.map_keys("_fields")}).drop("_fields")
    typed_values, type_errors = {}, []
    for field in fields:
        raw_value = F.col(field.name)
        if isinstance(field.type, NumericType):
            typed_values[field.name] = parse_number(raw_value, field.type)
            type_errors.append(
                raw_value.isNotNull() & typed_values[field.name].isNull()
            )
        elif isinstance(field.type, BooleanType):
            typed_values[field.name] = raw_value.isin("true", "1")
            type_errors.append(~raw_value.isin("true", "false", "1", "0"))
        elif field.choices:
            typed_values[field.name] = normalize_enum_value(field, raw_value)
    return settle(df, INVALID, any_of(type_errors)).withColumns(typed_values)


def read_inserts(requests: DataFrame, name: str, as_of: datetime | None) -> DataFrame:
    """Parse an entity's insert requests, adding the new row's columns to each request.

    Omitted columns take their defaults, whereas an explicit null stays null. Requests that fail
    parsing or row-level validation are marked as malformed or invalid.
    """
    entity = ENTITIES[name]
    fields = entity.fields[1:] if entity.generates_key else entity.fields
    payload_fields = [field for field in fields if _is_in_payload(field)]
    df = _parse_payload(select_requests(requests, "insert", name), payload_fields)
    defaults = {}
    for field in fields:
        if isinstance(field.type, TimestampType):
            defaults[field.name] = default_value(field, as_of)
        elif field.default is not None:
            provided_value = F.when(is_provided(field.name), F.col(field.name))
            defaults[field.name] = provided_value.otherwise(default_value(field, as_of))
    return settle(
        df.withColumns(defaults),
        INVALID,
        violates_any_constraint(fields, inserting=True),
    )


def read_updates(requests: DataFrame, name: str) -> DataFrame:
    """Parse an entity's update requests into new values, listing the assigned columns in `given`.

    Requests that fail parsing or row-level validation are marked as malformed or invalid.
    """
    fields = [ENTITIES[name].field(column) for column in UPDATABLE_COLUMNS[name]]
    payload_fields = [field for field in fields if _is_in_payload(field)]
    df = _parse_payload(select_requests(requests, "update", name), payload_fields)
    provided_names = [
        F.when(
            (
                is_provided(field.name)
                if field in payload_fields
                else F.isnotnull(field.name)
            ),
            field.name,
        )
        for field in fields
    ]
    df = df.withColumn("given", F.array_compact(F.array(*provided_names)))
    violations = [
        is_provided(field.name) & violates_any_constraint([field]) for field in fields
    ]
    if name == "shop_orders":
        violations.append(~is_provided("status"))
    return settle(df, INVALID, any_of(violations))
