"""Customer analytics: activity, RFM scores, cohort retention, abandoned carts and reviews."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import days_before, format_month, utc_month
from tillworks.functions.numbers import exact_mean, money, money_sum, zero_if_null
from tillworks.operators.checkout import line_amount
from tillworks.operators.joins import splittable_join
from tillworks.operators.quantiles import exact_quantiles
from tillworks.operators.sales import (
    count_events,
    counted_orders,
    dated_orders,
    purchases,
)
from tillworks.schema import Tables
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize


def customer_summary(tables: Tables) -> DataFrame:
    """Summarize counted orders, cart lines, reviews, views and searches in one row per account."""
    orders = (
        counted_orders(tables)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("orders_count"),
            F.sum("total_amount").alias("spent"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    cart_sizes = (
        tables["cart_items"].groupBy("cart_id").agg(F.count("*").alias("cart_lines"))
    )
    reviews = (
        tables["reviews"].groupBy("user_id").agg(F.count("*").alias("reviews_count"))
    )
    activities = {
        "cart_lines": splittable_join(tables["carts"], cart_sizes, "cart_id"),
        "reviews_count": reviews,
        "views": count_events(tables["product_views"], "view_id", "user_id", "views"),
        "searches": count_events(
            tables["product_search_logs"], "search_id", "user_id", "searches"
        ),
    }
    summary = tables["shop_users"].select("user_id").join(orders, "user_id", "left")
    for name, counts in activities.items():
        summary = summary.join(counts.select("user_id", name), "user_id", "left")
    filled_counts = {name: zero_if_null(name) for name in ("orders_count", *activities)}
    return summary.withColumns({**filled_counts, "spent": money("spent")})


def aggregate_buyer_orders(tables: Tables) -> DataFrame:
    """Return each buyer's last order date, order count and spend over dated, counted orders."""
    return (
        dated_orders(tables)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_at"),
            F.count("*").alias("orders_count"),
            money_sum("total_amount").alias("spent"),
        )
    )


def customer_rfm_scores(tables: Tables, num_buckets: int = 5) -> DataFrame:
    """Score buyers from 1 to `num_buckets` on recency, frequency and monetary value.

    A score is 1 plus the number of exact quantile boundaries the value exceeds, so ties share a
    score. Only the boundaries are needed, which avoids a global ranking of buyers.
    """
    buyers = materialize(aggregate_buyer_orders(tables)).withColumn(
        "recency", F.unix_micros("last_order_at")
    )
    quantiles = {f"cut_{i}": Fraction(i, num_buckets) for i in range(1, num_buckets)}

    def build_score(metric: str) -> Column:
        boundaries = (
            exact_quantiles(buyers, [], metric, quantiles).select(*quantiles).first()
        )
        return sum(
            ((F.col(metric) > boundary).cast("int") for boundary in boundaries),
            F.lit(1),
        )

    metrics = {
        "recency_score": "recency",
        "frequency_score": "orders_count",
        "money_score": "spent",
    }
    scores = run_concurrently(buyers.sparkSession, build_score, metrics.values())
    return buyers.withColumns(dict(zip(metrics, scores))).drop("recency")


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts defined by first order month."""
    return (
        dated_orders(tables)
        .where("user_id IS NOT NULL")
        .groupBy("user_id", utc_month("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("buyers"), money_sum("spent").alias("revenue"))
        .withColumn("cohort_size", F.max("buyers").over(Window.partitionBy("cohort")))
        .select(
            format_month("cohort").alias("cohort_month"),
            "months_since",
            "buyers",
            "revenue",
            "cohort_size",
            (F.col("buyers") / F.col("cohort_size")).alias("retention"),
        )
    )


def abandoned_carts(
    tables: Tables, as_of: datetime | None, idle_days: int = 7
) -> DataFrame:
    """Return idle, non-empty carts whose users haven't ordered since, at cart and list prices."""
    cart_totals = (
        tables["cart_items"]
        .join(tables["products"].select("product_id", "price"), "product_id", "left")
        .groupBy("cart_id")
        .agg(
            F.max("added_at").alias("added_at"),
            F.count("*").alias("line_count"),
            money_sum(line_amount()).alias("cart_value"),
            money_sum(F.col("quantity") * F.coalesce("price", "unit_price")).alias(
                "current_value"
            ),
        )
    )
    last_orders = (
        tables["shop_orders"]
        .groupBy("user_id")
        .agg(F.max("order_date").alias("ordered"))
    )
    return (
        splittable_join(tables["carts"], cart_totals, "cart_id")
        .withColumn("last_activity", F.greatest("updated_at", "added_at"))
        .where(F.col("last_activity") < days_before(as_of, idle_days))
        .join(last_orders, "user_id", "left")
        .where("ordered IS NULL OR ordered < last_activity")
        .select(
            "user_id",
            "cart_id",
            "last_activity",
            "line_count",
            "cart_value",
            "current_value",
        )
    )


def verified_review_ratings(tables: Tables) -> DataFrame:
    """Average users' latest ratings per product, for all reviewers and for verified buyers."""
    join_keys = ["product_id", "user_id"]
    first_purchases = (
        purchases(tables).groupBy(join_keys).agg(F.min("order_date").alias("bought_at"))
    )
    is_verified = F.col("bought_at") <= F.col("latest.created_at")
    return (
        tables["reviews"]
        .where("rating BETWEEN 1 AND 5")
        .groupBy(join_keys)
        .agg(F.max(F.struct("created_at", "review_id", "rating")).alias("latest"))
        .join(first_purchases, join_keys, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviewers"),
            exact_mean("latest.rating").alias("avg_rating"),
            F.count_if(is_verified).alias("verified_reviewers"),
            exact_mean(F.when(is_verified, F.col("latest.rating"))).alias(
                "verified_avg_rating"
            ),
        )
    )
