"""Tests for the on-disk output of the load and layout jobs."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.compare import bag, get_expected_rows, rows_read, collect_tuples
from tests.shops import NOW
from tillworks import open_dataset, publish
from tillworks.analytics.fulfilment import payment_method_outcomes
from tillworks.analytics.products import product_catalog
from tillworks.catalog import discover_queries
from tillworks.plans import loading
from tillworks.quality.checks import check_all, check_foreign_keys
from tillworks.quality.reconcile import reconcile_payments, reconcile_shipments
from tillworks.reports.views import BEST_SELLING_VIEW, CATEGORY_REVENUE_VIEW
from tillworks.schema import ENTITIES, ORDER_STATUSES
from tillworks.sources.changes import Change
from tillworks.sources.layout import LOOKUP_LAYOUTS

ARRAY_QUERIES = (reconcile_payments, reconcile_shipments, payment_method_outcomes)
CHECKS = (
    "primary_keys",
    "unique",
    "not_null",
    "ranges",
    "enums",
    "types",
    "json",
    "foreign_keys",
)


@pytest.fixture(scope="module")
def loaded(spark, odd_landing, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    loading.create_dataset(spark, output_dir)
    return loading.load_dataset(spark.newSession(), odd_landing, output_dir, NOW)


def test_loaded_tables_match_declared_schemas(loaded):
    for name, entity in ENTITIES.items():
        assert loaded[name].schema == entity.schema


def test_load_deducts_order_lines_from_inventory(loaded, odd_landing):
    assert bag(collect_tuples(loaded["inventory"])) == get_expected_rows(
        odd_landing, "deplete_inventory"
    )


def test_load_reports_all_violations_except_deduplicated_rows(loaded, odd_landing):
    violations = {
        row[:4]
        for check in CHECKS
        for row in get_expected_rows(odd_landing, f"check_{check}")
    }
    resolved_by_dedup = {
        ("product_views", "primary_key"),
        ("product_search_logs", "primary_key"),
    }
    reported = {row[:4] for row in collect_tuples(loaded[loading.BROKEN_RULES])}
    assert reported == {row for row in violations if row[:2] not in resolved_by_dedup}


def test_describe_tables_avoids_scan_after_load(spark, loaded):
    stats_df = loading.describe_tables(loaded)
    scanned_df = loading.describe_tables(open_dataset(spark, loaded.path))
    assert stats_df.dtypes == scanned_df.dtypes and bag(
        collect_tuples(stats_df)
    ) == bag(collect_tuples(scanned_df))
    assert not stats_df.inputFiles()


def test_table_with_two_foreign_keys_is_checked_within_three_scans(spark, make_landing):
    views = [(view_id, 1, 1, "s", NOW) for view_id in range(1000)]
    landing = make_landing(shop_users=[(1,)], products=[(1,)], product_views=views)
    assert (
        1000
        <= rows_read(
            spark, lambda: collect_tuples(check_all(open_dataset(spark, landing)))
        )
        < 3100
    )


def test_shuffle_joins_check_each_foreign_key_separately(cluster, odd_landing, capsys):
    foreign_keys = ENTITIES["product_views"].foreign_keys
    check_foreign_keys(open_dataset(cluster, odd_landing), foreign_keys).explain(
        "formatted"
    )
    shuffle_column_counts = re.findall(
        r"Exchange\nInput \[(\d+)\]: \[view_id", capsys.readouterr().out
    )
    assert shuffle_column_counts == ["2", "2"]


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_load_reports_null_duplicate_and_orphaned_keys(
    request, session, make_landing, output
):
    landing = make_landing(
        shop_users=[(1,), (1,), (None,)],
        products=[(2,)],
        inventory=[(2,), (9,), (9,), (None,)],
        product_views=[
            (1, 2, 1),
            (2, 1, 2),
            (2, 1, None),
            (3, None, 7),
            (None, 9, 1),
            (4,),
        ]
        * 2,
    )
    dataset = loading.load_dataset(
        request.getfixturevalue(session), landing, output, NOW
    )
    assert bag(
        collect_tuples(dataset[loading.BROKEN_RULES].where("rule LIKE '%key'"))
    ) == bag(
        [
            ("shop_users", "primary_key", "user_id", 1, "2"),
            ("shop_users", "primary_key", "user_id", None, "1"),
            ("inventory", "primary_key", "product_id", 9, "2"),
            ("inventory", "primary_key", "product_id", None, "1"),
            ("inventory", "foreign_key", "product_id", 9, "9"),
            ("product_views", "primary_key", "view_id", 2, "2"),
            ("product_views", "primary_key", "view_id", None, "1"),
            ("product_views", "foreign_key", "product_id", 2, "1"),
            ("product_views", "foreign_key", "product_id", None, "9"),
            ("product_views", "foreign_key", "user_id", 2, "2"),
            ("product_views", "foreign_key", "user_id", 3, "7"),
        ]
    )
    stats = {
        row[0]: row[1:] for row in collect_tuples(loading.describe_tables(dataset))
    }
    assert stats["shop_users"] == (3, 1, 1) and stats["product_views"] == (6, 1, 4)
    assert stats["inventory"] == (4, 2, 9) and stats["product_search_logs"] == (
        0,
        None,
        None,
    )


@pytest.mark.parametrize(
    ("view", "query"),
    [
        (BEST_SELLING_VIEW, "best_selling_30d"),
        (CATEGORY_REVENUE_VIEW, "category_revenue_orders"),
    ],
)
def test_load_registers_views(loaded, odd_landing, view, query):
    assert bag(
        collect_tuples(loaded.spark.sql(f"SELECT * FROM {view}"))
    ) == get_expected_rows(odd_landing, query)


@pytest.mark.parametrize("query", ARRAY_QUERIES)
def test_array_queries_support_flattened_tables(loaded, odd_landing, query):
    assert bag(collect_tuples(query(loaded))) == get_expected_rows(
        odd_landing, query.__name__
    )


def test_main_image_is_primary_image_with_lowest_id(spark, make_landing):
    images = [(7, "later", True), (2, "plain", False), (5, "main", True)]
    landing = make_landing(products=[(1, None, "Arc", None, 5, None, None, images)])
    flat_tables = dict(open_dataset(spark, landing))
    assert collect_tuples(product_catalog(flat_tables).select("image_url")) == [
        ("main",)
    ]


def test_load_with_quarantine_separates_invalid_rows(spark, landed, output):
    dataset = loading.load_with_quarantine(spark, landed(0.01), output)
    assert collect_tuples(check_all(dataset)) == []
    statuses = {
        status for status, in collect_tuples(dataset["shop_orders"].select("status"))
    }
    assert statuses == {*ORDER_STATUSES, None}
    quarantined_df = dataset[loading.quarantine_table_name("reviews")]
    assert quarantined_df.columns == [*ENTITIES["reviews"].columns, "verdict"]
    all_rows = collect_tuples(dataset["reviews"]) + collect_tuples(
        quarantined_df.drop("verdict")
    )
    assert bag(all_rows) == bag(
        collect_tuples(open_dataset(spark, landed(0.01))["reviews"])
    )


@pytest.fixture(scope="module")
def clustered(cluster, odd_landing, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("clustered"))
    return loading.write_clustered(open_dataset(cluster, odd_landing), output_dir)


def assert_files_are_sorted(df, order_by):
    for file in df.inputFiles():
        rows = pq.ParquetFile(urlparse(file).path).read(order_by).to_pylist()
        sort_keys = [
            [(row[column] is not None, row[column]) for column in order_by]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("name", LOOKUP_LAYOUTS)
def test_layout_preserves_rows_and_sorts_each_file(spark, clustered, odd_landing, name):
    assert bag(collect_tuples(clustered[name])) == bag(
        collect_tuples(open_dataset(spark, odd_landing)[name])
    )
    assert_files_are_sorted(clustered[name], LOOKUP_LAYOUTS[name].order_by)


def test_partition_filter_prunes_other_partitions(clustered, capsys):
    single_day_df = clustered.with_slices("product_views").where(
        "slice_name = '2025-08-31'"
    )
    single_day_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(slice_name" in capsys.readouterr().out
    assert {
        viewed_at.date()
        for viewed_at, in collect_tuples(single_day_df.select("viewed_at"))
    } == {NOW.date()}


def test_incremental_publish_preserves_layout(clustered):
    views_df = clustered["product_views"]
    doubled_df = publish(
        clustered, clustered.path, {"product_views": Change(views_df)}
    )["product_views"]
    assert doubled_df.count() == 2 * views_df.count()
    assert all("/slice_name=" in file for file in doubled_df.inputFiles())
    assert_files_are_sorted(doubled_df, LOOKUP_LAYOUTS["product_views"].order_by)


@pytest.mark.parametrize("name", ["shop_orders", "products"])
def test_layout_preserves_array_columns_on_disk(spark, clustered, odd_landing, name):
    stored_df = spark.read.parquet(*clustered[name].inputFiles())
    assert bag(map(str, row) for row in collect_tuples(stored_df)) == bag(
        map(str, row)
        for row in collect_tuples(spark.read.parquet(f"{odd_landing}/{name}.parquet"))
    )


def test_loaded_order_lines_are_not_deducted_from_inventory_twice(
    spark, odd_landing, output
):
    loading.load_dataset(spark, odd_landing, output, NOW)
    for name in ("oversold_products", "deplete_inventory"):
        result_df = discover_queries()[name](spark, output)
        assert bag(collect_tuples(result_df)) == get_expected_rows(odd_landing, name)
