"""Tests for running jobs through the CLI."""

import shutil
from pathlib import Path

import pytest

from tests.compare import bag, get_expected_rows, collect_tuples
from tests.shops import NOW
from tillworks import open_dataset
from tillworks.catalog import discover_queries
from tillworks.cli import main

AS_OF_ARGS = ["--as-of", NOW.isoformat()]


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("best_sellers ") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_docs_list_every_query():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"`{name}`" in page and query.__doc__ in page


def test_run_saves_report(spark, odd_landing, output):
    main(["run", "most_viewed", "--data", odd_landing, "--save", output, *AS_OF_ARGS])
    assert bag(collect_tuples(spark.read.parquet(output))) == get_expected_rows(
        odd_landing, "most_viewed"
    )


def test_run_rejects_unsupported_query_option(spark, odd_landing):
    with pytest.raises(SystemExit, match="takes no --user-id"):
        main(["run", "best_sellers", "--data", odd_landing, "--user-id", "3"])


def test_chaining_jobs_on_one_dataset(spark, odd_landing, output, capsys):
    request_args = [
        "--requests",
        f"{odd_landing}/write_requests.parquet",
        "--output",
        output,
    ]
    main(
        ["apply", "merge_inventory", "--data", odd_landing, *request_args, *AS_OF_ARGS]
    )
    main(["delete", "categories", "--data", output, *request_args])
    main(["compact", "--data", output, "inventory"])
    assert f"{output}/inventory/in_version=1/" in capsys.readouterr().out
    dataset = open_dataset(spark, output)
    assert bag(collect_tuples(dataset["inventory"])) == get_expected_rows(
        odd_landing, "merge_inventory"
    )
    main(["sql", "SELECT concat('n=', count(*)) FROM categories", "--data", output])
    assert f"n={dataset['categories'].count()}" in capsys.readouterr().out


def test_streaming_from_a_feed(spark, odd_landing, output, tmp_path):
    (tmp_path / "product_views").mkdir()
    shutil.copy(f"{odd_landing}/product_views.parquet", tmp_path / "product_views")
    path_args = ["--data", odd_landing, "--feeds", str(tmp_path), "--output", output]
    main(["stream", "view_counts", *path_args])
    counts = open_dataset(spark, output)["daily_view_counts"]
    assert bag(collect_tuples(counts)) == get_expected_rows(
        odd_landing, "stream_view_counts"
    )
