"""Approximate aggregations using mergeable sketches. Only bounded-size sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.clock import format_month, utc_day, utc_month
from tillworks.functions.text import normalize_text
from tillworks.operators.joins import union_all
from tillworks.operators.sales import dated_orders
from tillworks.schema import Tables

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low cardinalities are exact.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# With this many counters, the frequency error per text is at most about 0.02% of all rows.
MAX_TRACKED_TEXTS = 10_000
MERGE_GROUPS = 64

ACTIVE_WINDOW_DAYS = (1, 7, 30)

# Table name -> the timestamp column that records user activity.
ACTIVITY_TIMESTAMP_COLUMNS = {
    "product_views": "viewed_at",
    "product_search_logs": "searched_at",
    "shop_orders": "order_date",
}


def _build_hll_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch. Hashing first ensures empty strings count."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )


def approx_product_audience(tables: Tables) -> DataFrame:
    """Estimate the distinct sessions and users that viewed each product."""
    return (
        tables["product_views"]
        .groupBy("product_id")
        .agg(
            F.hll_sketch_estimate(_build_hll_sketch("session_id")).alias("sessions"),
            F.hll_sketch_estimate(_build_hll_sketch("user_id")).alias("viewers"),
        )
    )


def daily_user_sketches(tables: Tables) -> DataFrame:
    """Build one HLL sketch per UTC day of the users who viewed, searched or ordered."""
    activity_df = union_all(
        tables[table_name].select("user_id", F.col(timestamp_col).alias("time"))
        for table_name, timestamp_col in ACTIVITY_TIMESTAMP_COLUMNS.items()
    )
    return (
        activity_df.where("user_id IS NOT NULL AND time IS NOT NULL")
        .groupBy(utc_day("time").alias("activity_day"))
        .agg(_build_hll_sketch("user_id").alias("sketch"))
    )


def estimate_rolling_active_users(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users from the output of `daily_user_sketches`."""

    def estimate_active_users(days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < days, F.col("sketch")), True
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return (
        sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("activity_day", "age").alias("activity_day"))
        .agg(*map(estimate_active_users, ACTIVE_WINDOW_DAYS), F.min("age").alias("age"))
        .where("age = 0")
        .drop("age")
    )


def approx_order_value_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's qualifying order totals."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "total_amount", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        dated_orders(tables)
        .groupBy(utc_month("order_date").alias("month"))
        .agg(F.count("*").alias("orders_count"), estimates.alias("estimates"))
        .select(
            format_month("month").alias("year_month"),
            "orders_count",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_searches(tables: Tables, min_share: float = 0.003) -> DataFrame:
    """Return the search queries estimated to make up at least `min_share` of the raw search log.

    Per-partition sketches are merged in two stages so that no single task receives all of them.
    """
    top_k = int(1 / min_share) * 2
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_TEXTS}), {top_k})"
    return (
        tables["product_search_logs"]
        .select(
            normalize_text("query_text").alias("text"),
            F.spark_partition_id().alias("part"),
        )
        .where("text != ''")
        .groupBy(F.col("part") % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(text, {MAX_TRACKED_TEXTS})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        .groupBy(F.lit("whole log"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("total").alias("total"))
        .select(F.inline("leaders").alias("query_text", "freq"), "total")
        .where(F.col("freq") >= F.col("total") * min_share)
        .drop("total")
    )
