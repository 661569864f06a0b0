"""Clickstream analytics: attribution, conversion funnels, PageRank and account linking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import SECONDS_PER_HOUR, seconds_between, add_seconds
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.ordering import range_partition, split_hot_keys
from tillworks.operators.sales import purchases, sold_lines, with_product
from tillworks.operators.visits import VISIT_GAP
from tillworks.schema import Tables
from tillworks.sources.scratch import materialize

USER_PRODUCT_KEY = ["user_id", "product_id"]


def view_to_order_attribution(tables: Tables, lookback_hours: int = 168) -> DataFrame:
    """Attribute each sold line to the buyer's last view of the product within the lookback window.

    Views and lines are unioned into one timeline per user and product, and each line takes the
    latest preceding view. This avoids the row explosion of a range join.
    """
    lines = materialize(
        sold_lines(tables).select(
            *USER_PRODUCT_KEY, F.col("order_date").alias("time"), "order_item_id"
        )
    )
    views = (
        tables["product_views"]
        .where("viewed_at IS NOT NULL")
        .selectExpr(
            *USER_PRODUCT_KEY,
            "viewed_at AS time",
            "struct(viewed_at, view_id, session_id) AS view",
        )
    )
    buyer_views = splittable_join(
        views, lines.select(USER_PRODUCT_KEY).distinct(), USER_PRODUCT_KEY, "left_semi"
    ).distinct()
    sort_keys = ["time", F.asc_nulls_first("order_item_id"), "view.view_id"]
    timeline = range_partition(
        union_all([lines, buyer_views]), USER_PRODUCT_KEY, sort_keys
    )
    is_recent = F.col("latest.viewed_at") >= add_seconds(
        "time", -lookback_hours * SECONDS_PER_HOUR
    )
    return (
        timeline.preceding(maxima={"latest": F.col("view")})
        .rows.where("order_item_id IS NOT NULL")
        .withColumn("credited", F.when(is_recent, F.col("latest")))
        .select(
            "order_item_id",
            "product_id",
            "credited.view_id",
            "credited.session_id",
            seconds_between("credited.viewed_at", "time").alias("seconds_to_order"),
        )
    )


def category_conversion(tables: Tables) -> DataFrame:
    """Count (user, product) pairs per category at each funnel step: viewed, ordered, reviewed."""
    viewed = materialize(
        tables["product_views"]
        .where("user_id IS NOT NULL AND viewed_at IS NOT NULL")
        .groupBy(USER_PRODUCT_KEY)
        .agg(F.min("viewed_at").alias("viewed_at"))
    )
    last_reviews = (
        tables["reviews"]
        .groupBy(USER_PRODUCT_KEY)
        .agg(F.max("created_at").alias("reviewed_at"))
    )
    ordered = (
        splittable_join(purchases(tables), viewed, USER_PRODUCT_KEY)
        .where("order_date >= viewed_at")
        .groupBy(USER_PRODUCT_KEY)
        .agg(F.min("order_date").alias("ordered_at"))
        .join(last_reviews, USER_PRODUCT_KEY, "left")
    )
    funnel_steps = {
        "viewed": F.count("viewed_at"),
        "ordered": F.count("ordered_at"),
        "reviewed": F.count_if(F.col("reviewed_at") >= F.col("ordered_at")),
    }
    by_product = (
        union_all([viewed, ordered])
        .groupBy("product_id")
        .agg(*(count.alias(step) for step, count in funnel_steps.items()))
    )
    by_category = (
        with_product(by_product, tables, "category_id")
        .groupBy("category_id")
        .agg(*(F.sum(step).alias(step) for step in funnel_steps))
    )
    return (
        tables["categories"]
        .join(by_category, "category_id", "left")
        .select(
            "category_id", *(zero_if_null(step).alias(step) for step in funnel_steps)
        )
        .withColumn("conversion", F.try_divide("ordered", "viewed"))
    )


def build_browse_edges(tables: Tables) -> DataFrame:
    """Count direct transitions within a visit between known products, from `source` to `target`.

    Sessions are shuffled once and not materialized. Only sessions too large for a single task are
    range-partitioned.
    """
    views = (
        tables["product_views"]
        .where("session_id IS NOT NULL AND viewed_at IS NOT NULL")
        .select("session_id", "viewed_at", "view_id", "product_id")
    )
    view_columns = ["viewed_at", "view_id", "product_id"]
    session_window = Window.partitionBy("session_id").orderBy("viewed_at", "view_id")
    previous_view = F.struct(
        *(F.lag(column).over(session_window).alias(column) for column in view_columns)
    )
    regular_views, hot_key_views = split_hot_keys(views, "session_id")
    transitions = with_product(regular_views, tables).withColumn(
        "previous", previous_view
    )
    if hot_key_views is not None:
        partitioned = range_partition(
            with_product(hot_key_views, tables),
            ["session_id"],
            ["viewed_at", "view_id"],
        )
        transitions = transitions.unionByName(
            partitioned.preceding(maxima={"previous": F.struct(*view_columns)}).rows
        )
    is_same_visit = F.col("viewed_at") <= add_seconds("previous.viewed_at", VISIT_GAP)
    # Duplicate views sort next to each other and have the same product, so they add no edges.
    return (
        transitions.where(
            is_same_visit & (F.col("product_id") != F.col("previous.product_id"))
        )
        .groupBy(
            F.col("previous.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_product_page_rank(tables: Tables, damping: float = 0.85) -> DataFrame:
    """Score every product by PageRank over `build_browse_edges`. The scores sum to 1."""
    products = tables["products"].select(F.col("product_id").alias("vertex"))
    scores = page_rank(products, build_browse_edges(tables), damping)
    return scores.withColumnRenamed("vertex", "product_id")


def linked_accounts(tables: Tables) -> DataFrame:
    """Group users into connected components based on shared browser sessions.

    Each user is linked only to the session's minimum user ID, which avoids generating all pairs.
    """
    signed_in_views = tables["product_views"].where("user_id IS NOT NULL")
    logins = materialize(signed_in_views.select("session_id", "user_id").distinct())
    shared_sessions = (
        logins.groupBy("session_id")
        .agg(F.min("user_id").alias("lowest"), F.count("*").alias("users"))
        .where("users > 1")
    )
    edges = splittable_join(logins, shared_sessions, "session_id").select(
        "user_id", "lowest"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    sizes = components.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = union_all(
        [
            splittable_join(components, sizes, "group_id"),
            sizes.withColumn("user_id", F.col("group_id")),
        ]
    )
    return (
        logins.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
