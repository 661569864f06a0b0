"""Exact quantiles that, unlike `percentile`, avoid buffering a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join
from tillworks.operators.ordering import range_partition


def exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles per group: rank `ceil(p * n)` of n sorted non-null values.

    The result has one column per probability p, plus `row_count` and `value_count` (n). Quantiles
    are computed from a histogram, as the largest value with fewer than `p * n` values below it.
    """
    histogram = df.groupBy(*group_keys, value_col).agg(
        F.count("*").alias("row_count"), F.count(value_col).alias("value_count")
    )
    sorted_histogram = range_partition(histogram, group_keys, [value_col])
    ranked_df = sorted_histogram.preceding(sums={"below": F.col("value_count")}).rows
    group_size = F.sum("value_count").alias("size")
    if group_keys:
        group_struct = F.struct(*group_keys).alias("_group")
        sizes_df = sorted_histogram.rows.groupBy(group_struct).agg(group_size)
        ranked_df = splittable_join(
            ranked_df.select("*", group_struct), sizes_df, "_group"
        )
    else:
        ranked_df = ranked_df.withColumn(
            "size", sorted_histogram.rows.agg(group_size).scalar()
        )

    def build_quantile_expr(probability: Fraction) -> Column:
        within_rank = (
            zero_if_null("below") * probability.denominator
            < F.col("size") * probability.numerator
        )
        return F.max(F.when(within_rank, F.col(value_col)))

    return ranked_df.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
        *(
            build_quantile_expr(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )
