"""Streaming jobs over view and search logs, which may contain out-of-order or duplicate events.

Each micro-batch recomputes only the stored results that its new rows can affect.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import add_seconds, utc_day
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join, union_all
from tillworks.operators.visits import (
    FOLLOW_UP_WINDOW,
    VISIT_KEY,
    VISIT_GAP,
    count_follow_up_views,
    merge_into_visits,
    summarize_visits,
    views_to_fragments,
)
from tillworks.schema import Tables
from tillworks.session import run_concurrently
from tillworks.sources.changes import Change, Changes
from tillworks.sources.dataset import Dataset
from tillworks.sources.layout import LOOKUP_LAYOUTS, PARTITION_COLUMN
from tillworks.sources.scratch import materialize
from tillworks.streaming.runner import Sink, StagedChange, filter_to_key_range, unseen

VIEW_LOG_TABLE = "view_log"
VIEW_COUNTS_TABLE = "daily_view_counts"
VISITS_TABLE = "browse_visits"
VISIT_FRAGMENTS_TABLE = "browse_visit_products"
VISIT_VIEW_IDS_TABLE = "browse_visit_view_ids"
FOLLOW_UPS_TABLE = "search_followups"
USER_VIEWS_TABLE = "signed_in_views"


def _collect_as_literals(df: DataFrame, *time_aggs: Column) -> list[Column]:
    """Collect timestamp aggregates as literals, so filters on them can be pushed down."""
    return [
        F.timestamp_micros(F.lit(micros))
        for micros in df.agg(*map(F.unix_micros, time_aggs)).first()
    ]


def _materialize_with_time_bounds(
    events: DataFrame, time_col: str
) -> tuple[DataFrame, list[Column]]:
    """Materialize events and capture their min and max timestamps as literals in the same pass."""
    observation = Observation()
    micros = F.unix_micros(time_col)
    metrics = [F.min(micros).alias("first"), F.max(micros).alias("last")]
    materialized = materialize(events.observe(observation, *metrics))
    return materialized, [
        F.timestamp_micros(F.lit(observation.get[name])) for name in ("first", "last")
    ]


def _filter_near_events(
    existing: DataFrame,
    interval_cols: tuple[str, str],
    events: DataFrame,
    seconds_before: int,
    seconds_after: int,
    time_bounds: Sequence[Column] = (),
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return existing rows whose interval overlaps the padded event time range for their key.

    `events` has a key column and a timestamp column. Its overall time range is pushed down to the
    scan. Events too early or too late to match any existing row are dropped before the shuffle.

    `time_bounds` holds the min and max event timestamps, if known. `summary` is an optional
    smaller table with the same intervals as `existing`. Each saves a scan.
    """
    key, time_col = events.columns
    min_time, max_time = time_bounds or _collect_as_literals(
        events, F.min(time_col), F.max(time_col)
    )
    range_start = add_seconds(F.min(time_col), -seconds_before)
    range_end = add_seconds(F.max(time_col), seconds_after)

    def overlaps(start: Column, end: Column) -> Column:
        return (F.col(interval_cols[1]) >= start) & (F.col(interval_cols[0]) <= end)

    is_candidate = overlaps(
        add_seconds(min_time, -seconds_before), add_seconds(max_time, seconds_after)
    )
    intervals = (existing if summary is None else summary).where(is_candidate)
    lower = add_seconds(F.min(interval_cols[0]), -seconds_after)
    upper = add_seconds(F.max(interval_cols[1]), seconds_before)
    events = events.where(
        F.col(time_col).between(*_collect_as_literals(intervals, lower, upper))
    )
    ranges_by_key = events.groupBy(key).agg(
        range_start.alias("_since"), range_end.alias("_until")
    )
    is_overlapping = overlaps(F.col("_since"), F.col("_until"))
    return splittable_join(
        existing.where(is_candidate), ranges_by_key, key, "left_semi", is_overlapping
    )


def _collect_batch_days(batch: DataFrame) -> list[Row]:
    """Collect each day in the batch with its log partition and view ID range, in a single scan."""
    daily_stats = batch.groupBy(utc_day("viewed_at").alias("view_day")).agg(
        F.min("viewed_at").alias("viewed_at"),
        F.min("view_id").alias("lowest"),
        F.max("view_id").alias("highest"),
    )
    partition_expr = LOOKUP_LAYOUTS["product_views"].slice_name()
    return daily_stats.select(
        "view_day", partition_expr.alias(PARTITION_COLUMN), "lowest", "highest"
    ).collect()


def _bounds(values: Iterable) -> tuple:
    non_null = [value for value in values if value is not None]
    return min(non_null, default=None), max(non_null, default=None)


def _prune_log_to_days(days: Sequence[Row], tables: Dataset) -> Tables:
    """Prune the view log to the batch's partitions. Duplicate views always fall on the same day."""
    if VIEW_LOG_TABLE not in tables:
        return {}
    partitions = [day[PARTITION_COLUMN] for day in days]
    return {
        VIEW_LOG_TABLE: tables.with_slices(VIEW_LOG_TABLE).where(
            F.col(PARTITION_COLUMN).isin(partitions)
        )
    }


def _increment_daily_counts(
    tables: Tables, days: Sequence[Row], logged: Change
) -> Changes:
    """Add newly logged views to the daily counts."""
    dated_views = logged.added.where("viewed_at IS NOT NULL").withColumn(
        "view_day", utc_day("viewed_at")
    )
    key_cols = ["view_day", "product_id"]
    counts = dated_views.groupBy(key_cols).agg(
        F.count("*").alias("views"),
        F.count_if(F.isnull("user_id")).alias("anonymous_views"),
    )
    if VIEW_COUNTS_TABLE in tables:
        dates = [day.view_day for day in days if day.view_day is not None]
        existing = filter_to_key_range(
            tables[VIEW_COUNTS_TABLE], dated_views, "view_day", _bounds(dates)
        )
        # Filter to exact dates so one late view doesn't pull every day since then into the join.
        existing = existing.where(F.col("view_day").isin(dates))
        previous_counts = existing.toDF(*key_cols, "earlier", "earlier_anonymous")
        counts = splittable_join(counts, previous_counts, key_cols, "left").select(
            *key_cols,
            (F.col("views") + zero_if_null("earlier")).alias("views"),
            (F.col("anonymous_views") + zero_if_null("earlier_anonymous")).alias(
                "anonymous_views"
            ),
        )
    return {VIEW_COUNTS_TABLE: Change(counts, key=key_cols)}


def _update_view_counts(tables: Dataset, batch: DataFrame) -> StagedChange:
    days = (
        _collect_batch_days(batch)
        if VIEW_LOG_TABLE in tables or VIEW_COUNTS_TABLE in tables
        else []
    )
    id_bounds = _bounds(bound for day in days for bound in (day.lowest, day.highest))
    new_views = unseen(
        batch,
        _prune_log_to_days(days, tables),
        VIEW_LOG_TABLE,
        "view_id",
        id_bounds,
        store=False,
    )
    logged = Change(new_views, layout=LOOKUP_LAYOUTS["product_views"])
    return StagedChange(
        VIEW_LOG_TABLE, logged, partial(_increment_daily_counts, tables, days)
    )


def stream_view_counts(views: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate views into `view_log`, partitioned by day, and update `daily_view_counts`."""
    return sink.start("view_counts", _update_view_counts, views)


def _update_browse_visits(tables: Tables, batch: DataFrame) -> StagedChange:
    # Skipping old visits relies on Parquet timestamp statistics, which the default encoding lacks.
    # The stream runs in its own session, so the caller's setting is unaffected.
    batch.sparkSession.conf.set(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    new_views = unseen(batch, tables, VISIT_VIEW_IDS_TABLE, "view_id", store=False)
    new_views, time_bounds = _materialize_with_time_bounds(new_views, "viewed_at")
    fragments = views_to_fragments(new_views)
    replaced_keys = None
    if VISITS_TABLE in tables:
        existing = tables[VISIT_FRAGMENTS_TABLE]
        interval_cols = ("started_at", "ended_at")
        view_times = new_views.select("session_id", "viewed_at")
        overlapping = _filter_near_events(
            existing,
            interval_cols,
            view_times,
            VISIT_GAP,
            VISIT_GAP,
            time_bounds,
            summary=tables[VISITS_TABLE],
        )
        affected = materialize(overlapping)
        fragments = fragments.unionByName(affected)
        replaced_keys = affected.select(VISIT_KEY).distinct()

    def derive_visit_changes(merged: Change) -> Changes:
        return {
            VISIT_VIEW_IDS_TABLE: Change(new_views.select("view_id")),
            VISITS_TABLE: Change(
                summarize_visits(merged.added), merged.removed, VISIT_KEY
            ),
        }

    return StagedChange(
        VISIT_FRAGMENTS_TABLE,
        Change(merge_into_visits(fragments), replaced_keys, VISIT_KEY),
        derive_visit_changes,
    )


def stream_browse_visits(views: DataFrame, sink: Sink) -> StreamingQuery:
    """Sessionize views into `browse_visits`. A late view may extend a visit or merge two visits."""
    valid_views = views.where("session_id IS NOT NULL AND viewed_at IS NOT NULL")
    return sink.start("browse_visits", _update_browse_visits, valid_views)


def _update_search_follow_ups(tables: Tables, batch: DataFrame) -> Changes:
    def get_new_events(log_spec: tuple[str, ...]) -> DataFrame:
        table_name, key, *extra_cols = log_spec
        events = batch.where(F.isnotnull(key)).select(
            key, "user_id", "time", *extra_cols
        )
        return unseen(events, tables, table_name, key)

    log_specs = [
        (FOLLOW_UPS_TABLE, "search_id"),
        (USER_VIEWS_TABLE, "view_id", "product_id"),
    ]
    searches, new_views = run_concurrently(
        batch.sparkSession, get_new_events, log_specs
    )
    views, affected_searches = new_views, None
    if FOLLOW_UPS_TABLE in tables:
        event_cols = ["user_id", "time"]
        interval_cols = ("time", "time")
        affected_searches = materialize(
            _filter_near_events(
                tables[FOLLOW_UPS_TABLE],
                interval_cols,
                views.select(event_cols),
                FOLLOW_UP_WINDOW,
                0,
            )
        )
        searches = searches.union(affected_searches.select(searches.columns))
        views = views.union(
            _filter_near_events(
                tables[USER_VIEWS_TABLE],
                interval_cols,
                searches.select(event_cols),
                0,
                FOLLOW_UP_WINDOW,
            )
        )
    return {
        USER_VIEWS_TABLE: Change(new_views),
        FOLLOW_UPS_TABLE: Change(
            count_follow_up_views(searches, views), affected_searches, ["search_id"]
        ),
    }


def stream_search_followups(
    searches: DataFrame, views: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `search_followups`, which counts the views after each signed-in user's search."""
    events = union_all(
        [
            searches.selectExpr("search_id", "user_id", "searched_at AS time"),
            views.selectExpr("view_id", "user_id", "viewed_at AS time", "product_id"),
        ]
    )
    valid_events = events.where("user_id IS NOT NULL AND time IS NOT NULL")
    return sink.start("search_followups", _update_search_follow_ups, valid_events)
