"""Exact decimal arithmetic for money and ratings, and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillworks.schema import AMOUNT_TYPE, TOTAL_TYPE

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def money(value: Column | str) -> Column:
    """Cast an amount to the decimal type used by all reports, replacing null with 0.00."""
    return zero_if_null(value).cast(TOTAL_TYPE)


def money_sum(value: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0.00 if there are none."""
    return money(F.sum(value))


def is_amount_in_range(value: Column) -> Column:
    """Check whether a value fits the decimal type used for order and order line amounts."""
    return value.try_cast(AMOUNT_TYPE).isNotNull()


def exact_mean(value: Column | str) -> Column:
    """Aggregate small integers into a mean, rounded half away from zero to four decimal places."""
    return F.try_divide(F.sum(value).cast("decimal(20,0)"), F.count(value)).cast(
        "decimal(7,4)"
    )


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse text as an integer or decimal type, returning null if malformed or out of range.

    A plain cast is too lenient: for example, it accepts surrounding whitespace.
    """
    if not isinstance(data_type, DecimalType):
        return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast(data_type)
    # Spark can't parse huge exponents. Clamping to +/- `max_exponent` doesn't change the result.
    max_exponent = (F.length(text) + 2 * data_type.precision).cast("double")
    exponent = zero_if_null(F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"))
    exponent = F.greatest(F.least(exponent, max_exponent), -max_exponent).cast("long")
    mantissa = F.regexp_extract(text, "[^eE]*", 0)
    normalized = F.when(
        mantissa.rlike("[1-9]"), F.concat_ws("e", mantissa, exponent)
    ).otherwise("0")
    return F.when(text.rlike(_NUMBER_PATTERN), normalized).try_cast(data_type)
