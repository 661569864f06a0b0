"""Test that streams match batch results despite reordering, duplicates, restarts and replays."""

import itertools
import re
from collections import Counter
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import bag, get_expected_rows, create_df, rows_read, collect_tuples
from tests.conftest import create_session_with_conf
from tests.shops import NOW, ago, to_arrow_table, build_request_queue
from tillworks import open_dataset, publish
from tillworks.operators.requests import QUARANTINE_TABLE
from tillworks.operators.statements import delete_rows
from tillworks.operators.updates import STATUS_VERSIONS_TABLE
from tillworks.operators.visits import (
    merge_into_visits,
    summarize_visits,
    views_to_fragments,
)
from tillworks.streaming import browsing, orders, queries, runner, stock
from tillworks.streaming.runner import (
    Sink,
    read_parquet_stream,
    unseen,
    drop_existing_rows,
)


class MicroBatchRunner:
    """Feeds micro-batches to a streaming job, restarting it from its checkpoint each time."""

    def __init__(self, spark, landing, folder):
        self.landing, self.folder = landing, folder
        self.sink = Sink(open_dataset(spark, landing), str(folder / "state"))

    def table(self, name):
        """Read a landing table as an Arrow table. Its rows are in random order."""
        return pq.read_table(f"{self.landing}/{name}.parquet")

    def run(self, job, **batches):
        streams = []
        for name, batch in batches.items():
            source_dir = self.folder / name
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                batch, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            )
            streams.append(
                read_parquet_stream(self.sink.base.spark, str(source_dir), name)
            )
        job(*streams, self.sink).awaitTermination()
        return self.sink.current()

    def assert_matches(self, df, query_name):
        assert bag(collect_tuples(df)) == get_expected_rows(self.landing, query_name)


@pytest.fixture
def feeder(spark, odd_landing, tmp_path):
    return MicroBatchRunner(spark, odd_landing, tmp_path)


def split_into_overlapping_batches(table):
    """Split a table into three batches, with a 20-row overlap between consecutive batches."""
    batch_size = len(table) // 3
    return [
        table[:batch_size],
        table[batch_size - 20 : 2 * batch_size],
        table[2 * batch_size - 20 :],
    ]


def test_redelivered_checkout_requests_create_no_duplicate_orders(feeder):
    def start_checkout(requests_df, sink):
        return orders.stream_checkout(requests_df, sink, NOW)

    requests = feeder.table("write_requests").sort_by("request_id")
    feeder.run(start_checkout, write_requests=requests[:120])
    state = feeder.run(start_checkout, write_requests=requests)
    feeder.assert_matches(state[orders.CHECKOUTS_TABLE], "stream_checkout")
    feeder.assert_matches(state["cart_items"], "checkout_clear_carts")
    feeder.assert_matches(state["inventory"], "checkout_inventory")
    new_items_df = state["order_items"].exceptAll(feeder.sink.base["order_items"])
    feeder.assert_matches(new_items_df, "checkout_order_lines")


def test_keeps_latest_status_with_out_of_order_updates(feeder):
    for batch in split_into_overlapping_batches(feeder.table("write_requests")):
        state = feeder.run(orders.stream_order_status, write_requests=batch)
    statuses_df = state["shop_orders"].select("order_id", "status")
    statuses_df = statuses_df.join(state[STATUS_VERSIONS_TABLE], "order_id", "left")
    feeder.assert_matches(statuses_df, "stream_order_status")
    assert set(bag(collect_tuples(state[QUARANTINE_TABLE])).values()) == {1}


def test_order_split_across_batches_is_counted_once(feeder):
    for batch in split_into_overlapping_batches(feeder.table("order_items")):
        state = feeder.run(orders.stream_category_sales, order_items=batch)
    feeder.assert_matches(state[orders.CATEGORY_SALES_TABLE], "stream_category_sales")


def test_late_and_duplicate_views_are_stored_and_counted_once(feeder):
    for batch in split_into_overlapping_batches(feeder.table("product_views")):
        state = feeder.run(browsing.stream_view_counts, product_views=batch)
    feeder.assert_matches(state[browsing.VIEW_COUNTS_TABLE], "stream_view_counts")
    assert bag(collect_tuples(state[browsing.VIEW_LOG_TABLE])) == bag(
        set(collect_tuples(state["product_views"]))
    )
    assert all(
        "/slice_name=" in file for file in state[browsing.VIEW_LOG_TABLE].inputFiles()
    )


def test_visits_match_batch_result_with_out_of_order_views(feeder):
    for batch in split_into_overlapping_batches(feeder.table("product_views")):
        state = feeder.run(browsing.stream_browse_visits, product_views=batch)
    feeder.assert_matches(state[browsing.VISITS_TABLE], "stream_browse_visits")


def test_visits_match_reference_with_skewed_sessions(cluster, odd_landing, monkeypatch):
    views_df = open_dataset(cluster, odd_landing)["product_views"].distinct()
    views_df = views_df.where("session_id IS NOT NULL AND viewed_at IS NOT NULL")
    max_session_size = max(
        Counter(collect_tuples(views_df.select("session_id"))).values()
    )
    monkeypatch.setattr("tillworks.operators.ordering.HOT_ROWS", max_session_size - 1)
    visits_df = summarize_visits(merge_into_visits(views_to_fragments(views_df)))
    assert bag(collect_tuples(visits_df)) == get_expected_rows(
        odd_landing, "stream_browse_visits"
    )


def test_sessionization_shuffles_once_without_skew(cluster, odd_landing, capsys):
    views_df = open_dataset(cluster, odd_landing)["product_views"]
    merge_into_visits(views_to_fragments(views_df)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_view_outside_session_gap_does_not_reopen_stored_visits(spark):
    visits = [("s", ago(hours=hours), ago(hours=hours)) for hours in (9, 6, 3)]
    stored_df = create_df(
        spark, visits, "session_id string, started_at timestamp, ended_at timestamp"
    )
    views_df = create_df(
        spark, [("s", ago(hours=9.5)), ("s", NOW)], "session_id string, time timestamp"
    )
    reopened_df = browsing._filter_near_events(
        stored_df, ("started_at", "ended_at"), views_df, 1800, 1800
    )
    assert collect_tuples(reopened_df) == visits[:1]


def test_late_view_merges_two_visits(feeder):
    initial_batch = to_arrow_table(
        "product_views", [(1, 5, None, "s", ago(minutes=60)), (2, 5, 9, "s", NOW)]
    )
    state = feeder.run(browsing.stream_browse_visits, product_views=initial_batch)
    assert state[browsing.VISITS_TABLE].count() == 2
    late_batch = to_arrow_table("product_views", [(3, 6, 8, "s", ago(minutes=30))])
    state = feeder.run(browsing.stream_browse_visits, product_views=late_batch)
    assert collect_tuples(state[browsing.VISITS_TABLE]) == [
        ("s", ago(minutes=60), NOW, 3, 2, 8)
    ]


def make_daily_views(day, count=1000):
    """Build one day of views, ten products per visit. View IDs and timestamps increase by day."""
    viewed_at = ago(days=30 - day)
    views = [
        (day * count + i, i % 10, None, f"s{i // 10}", viewed_at) for i in range(count)
    ]
    return to_arrow_table("product_views", views)


def test_visit_stream_limits_batch_scans_and_skips_old_visits(
    spark, odd_landing, tmp_path
):
    conf_key = "spark.sql.parquet.outputTimestampType"
    session = create_session_with_conf(spark, {conf_key: "INT96"})
    run_batch = partial(
        MicroBatchRunner(session, odd_landing, tmp_path).run,
        browsing.stream_browse_visits,
    )
    read_counts = [
        rows_read(spark, partial(run_batch, product_views=make_daily_views(day)))
        for day in range(3)
    ]
    assert 1000 <= read_counts[0] <= 5000 and read_counts[1] == read_counts[2] <= 7000
    assert session.conf.get(conf_key) == "INT96"


@pytest.mark.parametrize("pending_removals", [0, 32])
def test_visits_handle_empty_batches_duplicates_and_nulls(
    feeder, monkeypatch, pending_removals
):
    monkeypatch.setattr(
        "tillworks.sources.dataset.MAX_PENDING_REMOVALS", pending_removals
    )
    initial = [
        (1, None, None, "s", ago(minutes=60)),
        (4, 5, 9, "s", NOW),
        (4, 6, 9, "s", NOW),
    ]
    invalid = [(7, 5, 1, None, NOW), (8, 5, 1, "s", None)]
    null_ids = [(None, 5, None, "", NOW)] * 2
    late = [(2, None, 8, "s", ago(minutes=30)), (4, 7, 1, "t", NOW)]
    for views in ([], initial + null_ids, initial, invalid, late + null_ids):
        batch = to_arrow_table("product_views", views)
        state = feeder.run(browsing.stream_browse_visits, product_views=batch)
    expected_visits = [("s", ago(minutes=60), NOW, 4, 3, 8), ("", NOW, NOW, 2, 1, None)]
    assert bag(collect_tuples(state[browsing.VISITS_TABLE])) == bag(expected_visits)
    assert state[browsing.VISIT_FRAGMENTS_TABLE].count() == 4
    assert state[browsing.VISIT_VIEW_IDS_TABLE].count() == 6


def test_view_batch_is_logged_and_counted_within_three_scans(spark, feeder):
    run_batch = partial(feeder.run, browsing.stream_view_counts)
    read_counts = [
        rows_read(spark, partial(run_batch, product_views=make_daily_views(day)))
        for day in range(3)
    ]
    assert read_counts == [2000, 3000, 3000]


def test_view_counts_handle_empty_batches_duplicates_and_nulls(feeder):
    earlier = ago(days=3)
    initial = [(1, None, None, "s", NOW), (4, 5, 9, None, NOW), (4, 6, 9, None, NOW)]
    null_timestamps = [(8, 5, 1, "s", None)] * 2
    null_ids = [(None, 5, None, "", earlier)] * 2
    late = [(2, 5, 8, "s", earlier), (3, 5, None, "s", NOW), (4, 7, 1, "t", NOW)]
    for views in (
        [],
        initial + null_timestamps,
        initial,
        null_timestamps,
        null_ids,
        [],
        late + null_ids,
    ):
        batch = to_arrow_table("product_views", views)
        state = feeder.run(browsing.stream_view_counts, product_views=batch)
    expected_today = [
        (NOW.date(), *counts) for counts in [(None, 1, 1), (5, 2, 1), (6, 1, 0)]
    ]
    assert bag(collect_tuples(state[browsing.VIEW_COUNTS_TABLE])) == bag(
        [*expected_today, (earlier.date(), 5, 3, 2)]
    )
    assert state[browsing.VIEW_LOG_TABLE].count() == 8


def test_null_product_views_are_counted_once_across_batches(feeder):
    for view_id in (1, 2):
        batch = to_arrow_table("product_views", [(view_id, None, 9, "s", NOW)])
        state = feeder.run(browsing.stream_view_counts, product_views=batch)
    assert (
        collect_tuples(state[browsing.VIEW_COUNTS_TABLE])
        == [(NOW.date(), None, 1, 0)] * 2
    )


def test_searches_join_views_when_either_stream_lags(feeder):
    searches = feeder.table("product_search_logs")
    views = feeder.table("product_views")
    batch_pairs = [
        (searches[:90], views[:0]),
        (searches[:0], views[:250]),
        (searches[60:], pa.concat_tables([views[250:], views[:40]])),
    ]
    for search_batch, view_batch in batch_pairs:
        batches = {"product_search_logs": search_batch, "product_views": view_batch}
        state = feeder.run(browsing.stream_search_followups, **batches)
    matches_df = state[browsing.FOLLOW_UPS_TABLE].drop("user_id", "time")
    feeder.assert_matches(matches_df, "stream_search_followups")


def test_stream_fails_on_stale_checkpoint(feeder):
    feeder.sink.commit("job", lambda tables, batch: {}, None, batch_id=5)
    with pytest.raises(RuntimeError, match="behind the tables"):
        feeder.sink.commit("job", lambda tables, batch: {}, None, batch_id=0)


def test_stream_fails_when_checkpoint_is_lost_after_first_batch(feeder):
    order_items = feeder.table("order_items")
    feeder.run(stock.stream_inventory, order_items=order_items[:30])
    (feeder.folder / "state" / "_streams").rename(feeder.folder / "mislaid")
    with pytest.raises(StreamingQueryException, match="behind the tables"):
        feeder.run(stock.stream_inventory, order_items=order_items[30:])


def test_backfill_ingests_late_rows_with_lower_ids(spark, make_landing, output):
    for view_ids in ([1, 3], [1, 2, 3, 4]):
        landing = make_landing(
            product_views=[(view_id, 5, None, "s", NOW) for view_id in view_ids]
        )
        counts_df = queries.stream_view_counts(spark, landing, output)
    assert collect_tuples(counts_df) == [(NOW.date(), 5, 4, 4)]


def test_checkout_does_not_reuse_deleted_order_ids(spark, make_landing, tmp_path):
    landing = make_landing(
        shop_users=[{"user_id": key, "cart_id": key} for key in (1, 2)],
        products=[(1,)],
        cart_items=[(key, key, 1, 1, Decimal(5)) for key in (1, 2)],
    )
    requests = build_request_queue(
        *(("checkout", "carts", {"cart_id": key, "user_id": key}) for key in (1, 2))
    )
    feeder = MicroBatchRunner(spark, landing, tmp_path)
    requests = to_arrow_table("write_requests", requests)
    state = feeder.run(orders.stream_checkout, write_requests=requests[:1])
    publish(state, state.path, delete_rows(state, "shop_orders", state["shop_orders"]))
    state = feeder.run(orders.stream_checkout, write_requests=requests[1:])
    assert collect_tuples(state["order_items"].select("order_item_id", "order_id")) == [
        (2, 2)
    ]


def test_deduplication_prefilters_stored_log_with_broadcast_semi_join(
    spark, output, capsys
):
    spark.range(3_000_000).write.parquet(output)
    batch_df = spark.range(3, 3_000_004, 3_000_000)
    new_rows_df = drop_existing_rows(batch_df, spark.read.parquet(output), "id")
    new_rows_df.explain()
    assert re.search("BroadcastHashJoin .* LeftSemi", capsys.readouterr().out)
    assert collect_tuples(new_rows_df) == [(3_000_003,)]


def test_large_batch_with_few_duplicates_uses_broadcast_anti_join(
    spark, capsys, monkeypatch
):
    def explain_and_materialize(df, materialize=runner.materialize):
        capsys.readouterr()
        df.explain()
        return materialize(df)

    monkeypatch.setattr(runner, "materialize", explain_and_materialize)
    new_rows_df = unseen(
        spark.range(1_999_990, 4_000_000), {"log": spark.range(2_000_000)}, "log", "id"
    )
    assert re.search("BroadcastHashJoin .* LeftAnti", capsys.readouterr().out)
    assert collect_tuples(new_rows_df.selectExpr("min(id)", "count(*)")) == [
        (2_000_000, 2_000_000)
    ]
