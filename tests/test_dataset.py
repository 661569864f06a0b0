"""Tests for versioned dataset publishing and intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import create_df, collect_tuples
from tillworks import open_dataset, publish
from tillworks.plans.loading import compact
from tillworks.sources import dataset as storage
from tillworks.sources.changes import Change, apply_changes
from tillworks.sources.dataset import find_dataset, save_tables
from tillworks.sources.scratch import materialize, scratch_scope


@pytest.fixture
def table(spark):
    return lambda *rows: create_df(spark, rows, "key long, value string")


def test_failed_job_publishes_no_tables(spark, table, output):
    failing_df = spark.range(1).select(
        F.raise_error("the disk is full").cast("int").alias("never")
    )
    with pytest.raises(PySparkException):
        save_tables(output, first=table((1, "lost")), second=failing_df)
    assert find_dataset(spark, output) is None

    before = save_tables(output, first=table((1, "old")))
    with pytest.raises(PySparkException):
        publish(
            before, output, {"first": Change(table((2, "lost"))), "second": failing_df}
        )
    after = open_dataset(spark, output)
    assert {name: collect_tuples(df) for name, df in after.items()} == {
        "first": [(1, "old")]
    }


def test_rerun_replaces_tables_and_preserves_reader_snapshots(spark, table, output):
    previous = save_tables(output, kept=table((1, "a")), dropped=table())
    save_tables(output, kept=table((2, "b")))
    current = open_dataset(spark, output)
    assert list(current) == ["kept"]
    assert collect_tuples(current["kept"]) == [(2, "b")]
    assert collect_tuples(previous["kept"]) == [(1, "a")]
    assert len(current.unused_folders()) == 2


def test_publish_from_stale_version_fails(spark, table, output):
    base = save_tables(output, rows=table())
    publish(base, output, {"rows": Change(table((1, "first")))})
    with pytest.raises(FileExistsError):
        publish(base, output, {"rows": Change(table((2, "second")))})
    assert collect_tuples(open_dataset(spark, output)["rows"]) == [(1, "first")]


def test_incremental_publish_matches_applying_changes_directly(
    table, output, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PENDING_REMOVALS", 4)
    changes = [
        Change(table((3, "appended"))),
        Change(table((1, "updated"), (4, "new")), key=["key"]),
        Change(removed=table((2, None), (4, None)), key=["key"]),
        Change(table((2, "back again"))),
        Change(table((3, "replaced")), table((3, None), (1, None)), ["key"]),
        Change(removed=table((9, None)), key=["key"]),
        Change(table((5, "last"))),
    ]
    tables = {"rows": table((1, "a"), (2, "b"))}
    dataset = save_tables(output, **tables)
    folder_counts = []
    for change in changes:
        dataset = publish(dataset, output, {"rows": change})
        tables = apply_changes(tables, {"rows": change})
        assert sorted(collect_tuples(dataset["rows"])) == sorted(
            collect_tuples(tables["rows"])
        )
        folder_counts.append(len(dataset.manifest.tables["rows"].folders))
    assert sorted(collect_tuples(dataset["rows"])) == [
        (2, "back again"),
        (3, "replaced"),
        (5, "last"),
    ]
    assert folder_counts == [2, 3, 3, 4, 5, 5, 1]


def test_compaction_preserves_rows(table, output):
    dataset = save_tables(output, rows=table((1, "a")))
    compacted = compact(publish(dataset, output, {"rows": Change(table((2, "b")))}))
    assert len(compacted.manifest.tables["rows"].folders) == 1
    assert sorted(collect_tuples(compacted["rows"])) == [(1, "a"), (2, "b")]


def test_scratch_scope_deletes_only_its_own_tables(spark, table):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    unscoped_file = materialize_to_file(table((1, "a")))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(table((2, "b")))
        assert scoped_file.exists()
    assert unscoped_file.exists()
    assert not scoped_file.exists()
