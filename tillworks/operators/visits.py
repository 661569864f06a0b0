"""Sessionize page views and attribute them to searches by time, without pairwise range joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import SECONDS_PER_MINUTE, add_seconds, time_bucket
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.ordering import range_partition, split_hot_keys

# Views of one session that are at most this many seconds apart belong to the same visit.
VISIT_GAP = 30 * SECONDS_PER_MINUTE

# A user's views are attributed to their search for this many seconds after it.
FOLLOW_UP_WINDOW = 5 * SECONDS_PER_MINUTE

VISIT_KEY = ["session_id", "started_at"]


def views_to_fragments(views: DataFrame) -> DataFrame:
    """Convert each view to a visit fragment: time interval, product, view count and minimum user_id."""
    return views.selectExpr(
        "session_id",
        "viewed_at AS started_at",
        "viewed_at AS ended_at",
        "product_id",
        "1L AS views",
        "user_id",
    )


def _sessionize(intervals: DataFrame) -> DataFrame:
    """Replace each row's `started_at` and `ended_at` with those of the visit that it belongs to."""
    session_window = Window.partitionBy("session_id").orderBy("first")
    max_previous_end = F.max("last").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.isnull("reach") | (
        F.col("first") > add_seconds("reach", VISIT_GAP)
    )
    return (
        intervals.withColumnsRenamed({"started_at": "first", "ended_at": "last"})
        .withColumn("reach", max_previous_end)
        .withColumn(
            "started_at",
            F.max(F.when(is_new_visit, F.col("first"))).over(session_window),
        )
        .withColumn("ended_at", F.max("last").over(Window.partitionBy(VISIT_KEY)))
        .drop("first", "last", "reach")
    )


def _sessionize_by_time_bucket(fragments: DataFrame) -> DataFrame:
    """Like `_sessionize`, but for sessions that are too large for one task.

    Fragments that start in the same `VISIT_GAP`-sized bucket always belong to the same visit. The
    window therefore runs over a session's buckets instead of its views: at most 48 per day, even
    for a crawler.
    """
    bucket_key = ["session_id", "slot"]
    fragments = fragments.withColumn("slot", time_bucket("started_at", VISIT_GAP))
    intervals = fragments.groupBy(bucket_key).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    fragment_attributes = fragments.drop("started_at", "ended_at")
    return splittable_join(
        fragment_attributes, _sessionize(intervals), bucket_key
    ).drop("slot")


def merge_into_visits(fragments: DataFrame) -> DataFrame:
    """Merge fragments within `VISIT_GAP` of each other into one fragment per visit and product.

    A non-skewed session is shuffled once, and its output fragments stay adjacent.
    """
    regular_df, hot_df = split_hot_keys(fragments, "session_id")
    sessionized_dfs = [_sessionize(regular_df)]
    if hot_df is not None:
        sessionized_dfs.append(_sessionize_by_time_bucket(hot_df))
    agg_exprs = [F.sum("views").alias("views"), F.min("user_id").alias("user_id")]
    return union_all(
        df.groupBy(*VISIT_KEY, "ended_at", "product_id").agg(*agg_exprs)
        for df in sessionized_dfs
    )


def summarize_visits(fragments: DataFrame) -> DataFrame:
    """Aggregate the result of `merge_into_visits` to one row per visit."""
    return fragments.groupBy(*VISIT_KEY, "ended_at").agg(
        F.sum("views").alias("views"),
        F.count("*").alias("products_viewed"),
        F.min("user_id").alias("user_id"),
    )


def count_follow_up_views(searches: DataFrame, views: DataFrame) -> DataFrame:
    """For each search, count the user's views in the follow-up window and find the first one.

    Both inputs must have user_id and `time`. Each search adds a start and an end boundary event to
    the user's timeline, which is scanned in reverse. The running view count at the start minus the
    count at the end is the number of views in the window, and the last view scanned is the earliest.
    """
    view_events = views.select(
        "user_id",
        F.col("time").alias("at"),
        F.lit(0).alias("side"),
        F.col("view_id").alias("event_id"),
        F.struct("time", "view_id", "product_id").alias("view"),
    )
    is_start = F.col("side") == 1
    boundary_events = (
        searches.withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn(
            "at",
            F.when(is_start, F.col("time")).otherwise(
                add_seconds("time", FOLLOW_UP_WINDOW)
            ),
        )
        .withColumnRenamed("search_id", "event_id")
    )
    timeline = range_partition(
        union_all([boundary_events, view_events]),
        ["user_id"],
        [F.desc("at"), "side", "event_id"],
    )
    first_view = F.when(
        is_start & (F.col("next.time") <= add_seconds("time", FOLLOW_UP_WINDOW)),
        F.col("next"),
    )
    return (
        timeline.preceding(
            {"passed": F.isnotnull("view").cast("int")}, {"next": F.col("view")}
        )
        .rows.where("side != 0")
        .groupBy(F.col("event_id").alias("search_id"), "user_id", "time")
        .agg(
            F.sum(zero_if_null("passed") * F.col("side")).alias("views_after"),
            F.max(first_view.view_id).alias("first_view_id"),
            F.max(first_view.product_id).alias("first_product_id"),
        )
    )
