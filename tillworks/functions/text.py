"""String normalization and comparison helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive Unicode collation. Whitespace remains significant.
COLLATION = "UNICODE_CI_AI"


def folded(text: Column | str) -> Column:
    """Return a binary collation key. Keys match exactly when strings are equal under `COLLATION`.

    Grouping by collated strings requires a sort whose comparisons contend for a lock, whereas this
    key is computed once and hashed. Spark uses it for collated joins but has no public API for it.
    """
    jvm_sql = SparkContext._jvm.org.apache.spark.sql
    expression_utils = jvm_sql.classic.ExpressionUtils
    collated_expr = expression_utils.expression(F.collate(text, COLLATION)._jc)
    return Column(
        expression_utils.column(
            jvm_sql.catalyst.expressions.CollationKey(collated_expr)
        )
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces. Accents are preserved."""
    return F.lower(F.trim(text))


def is_one_of(text: Column | str, choices: Sequence[str]) -> Column:
    """Check whether text is in `choices`, ignoring case. Does not trim; null returns null."""
    return F.lower(text).isin([choice.lower() for choice in choices])


def match_canonical_value(text: Column | str, choices: Sequence[str]) -> Column:
    """Return the choice that matches text case-insensitively, or null if none does."""
    map_entries = [
        F.lit(form) for choice in choices for form in (choice.lower(), choice)
    ]
    return F.try_element_at(F.create_map(*map_entries), F.lower(text))
