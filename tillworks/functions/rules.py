"""Column expressions for the field-level constraints declared in the schema."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.clock import timestamp_or_now
from tillworks.functions.json_text import is_json
from tillworks.functions.text import match_canonical_value, is_one_of
from tillworks.schema import Field


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true. The result is never null."""
    return reduce(operator.or_, conditions, F.lit(False)).eqNullSafe(True)


def text_size_sql(field: Field) -> str:
    """Build SQL for a text field's length in the unit of its limit: UTF-8 bytes or code points."""
    return (
        f"octet_length({field.name})"
        if field.max_bytes
        else f"char_length({field.name})"
    )


def get_field_constraints(field: Field, inserting: bool = False) -> list[str]:
    """Return the names of the field-level constraints that apply to `field`."""
    constraints = {
        "not_null": field.required or (inserting and field.required_on_insert),
        "length": field.max_chars or field.max_bytes,
        "enum": field.choices,
        "range": field.bounds,
        "json": field.is_json,
    }
    return [rule for rule, applies in constraints.items() if applies]


def breaks(field: Field, rule: str) -> Column:
    """Check whether the field's column violates a constraint. Nulls violate only `not_null`."""
    value = F.col(field.name)
    match rule:
        case "not_null":
            return value.isNull()
        case "length":
            return F.expr(
                f"{text_size_sql(field)} > {field.max_bytes or field.max_chars}"
            )
        case "enum":
            return ~is_one_of(value, field.choices)
        case "range":
            return ~value.between(*field.bounds)
        case "json":
            return value.isNotNull() & ~is_json(value)
    raise ValueError(f"unknown rule {rule!r}")


def violates_any_constraint(fields: Iterable[Field], inserting: bool = False) -> Column:
    """Check whether any of the fields violates a field-level constraint."""
    return any_of(
        breaks(field, rule)
        for field in fields
        for rule in get_field_constraints(field, inserting)
    )


def default_value(field: Field, as_of: datetime | None) -> Column:
    """Return the default value for a field omitted from an insert."""
    return (
        timestamp_or_now(as_of)
        if field.defaults_to_now
        else F.lit(field.default).cast(field.type)
    )


def normalize_enum_value(field: Field, value: Column) -> Column:
    """Normalize an enum value to its declared casing, leaving other values unchanged."""
    return (
        F.coalesce(match_canonical_value(value, field.choices), value)
        if field.choices
        else value
    )
