"""Run streaming queries that apply each micro-batch to a dataset exactly once.

Spark may replay a batch after a restart. The last batch ID is therefore published in the same
manifest as that batch's changes, and an already committed batch is skipped. Batch IDs are tracked
per query ID because a query with a new checkpoint restarts from batch 0.

Jobs keep state in their tables rather than in Spark's state store. No watermark is required, so
late rows are never dropped, and skewed keys are split as in any batch job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.joins import splittable_join
from tillworks.schema import Tables
from tillworks.sources.changes import Change, Changes
from tillworks.sources.dataset import Dataset, DatasetWriter, find_dataset
from tillworks.sources.files import Folder
from tillworks.sources.landing import landed_schema
from tillworks.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class StagedChange:
    """A table change that is written first, so `then` can derive other changes from its rows."""

    name: str
    change: Change
    then: Callable[[Change], Changes]


# Takes the current tables and a micro-batch, and returns the changes to apply.
BatchProcessor = Callable[[Dataset, DataFrame], Changes | StagedChange]


def read_parquet_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from a folder using the named table's declared schema."""
    return spark.readStream.schema(landed_schema(name)).parquet(
        folder, recursiveFileLookup=True
    )


@dataclass
class Sink:
    """A streaming sink that maintains the dataset at `path`, with `base` as its initial state.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it processes
    all available data and stops; restarting it resumes from the checkpoint.
    """

    base: Dataset
    path: str
    interval: str | None = None
    _published: Dataset | None = field(default=None, init=False, repr=False)

    def current(self) -> Dataset:
        """Return the dataset as of the last committed batch."""
        if self._published is None or not self._published.is_newest():
            self._published = find_dataset(self.base.spark, self.path)
        return self.base if self._published is None else self._published

    def commit(
        self, job: str, step: BatchProcessor, batch: DataFrame, batch_id: int
    ) -> None:
        """Apply a micro-batch and publish its changes, unless it is already committed."""
        state = self.current()
        checkpoint = self._checkpoint(job)
        metadata = json.loads(
            Folder(state.spark, checkpoint).read_last("metadata") or "{}"
        )
        stream_key, positions = (
            f"{checkpoint}#{metadata.get('id')}",
            state.manifest.stream_positions,
        )
        checkpoint_replaced = any(
            key.startswith(f"{checkpoint}#") for key in positions.keys() - {stream_key}
        )
        last_committed_id = positions.get(stream_key, -1)
        if checkpoint_replaced or batch_id < last_committed_id:
            raise RuntimeError(
                f"{checkpoint} is behind the tables; was it removed or restored?"
            )
        if batch_id == last_committed_id:
            return
        with scratch_scope(state.spark):
            writer = DatasetWriter(state, self.path)
            changes = step(state, batch)
            if isinstance(changes, StagedChange):
                changes = changes.then(
                    writer.change_and_read(changes.name, changes.change)
                )
            writer.apply(changes)
            self._published = writer.publish({stream_key: batch_id})

    def start(
        self, job: str, step: BatchProcessor, stream: DataFrame
    ) -> StreamingQuery:
        """Start the named job, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(partial(self.commit, job, step))
            .option("checkpointLocation", self._checkpoint(job))
            .trigger(**trigger)
            .start()
        )

    def _checkpoint(self, job: str) -> str:
        return Folder(self.base.spark, f"{self.path}/_streams/{job}").uri


def filter_to_key_range(
    existing: DataFrame, batch: DataFrame, key: str, bounds: tuple = ()
) -> DataFrame:
    """Filter existing rows to the batch's key range, letting the scan skip files outside it.

    Pass the batch's min and max keys as `bounds`, if known, to avoid scanning the batch.
    """
    min_key, max_key = bounds or batch.agg(F.min(key), F.max(key)).first()
    return existing.where(F.col(key).between(min_key, max_key))


def _find_existing_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    return existing.select(key).join(rows.select(key), key, "left_semi")


def drop_existing_rows(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the existing table.

    Existing keys are first semi-joined with the batch, which Spark can broadcast. The table's keys
    are therefore scanned but never shuffled, regardless of how old a duplicate is.
    """
    duplicate_keys = _find_existing_keys(
        rows, filter_to_key_range(existing, rows, key), key
    )
    return splittable_join(rows, duplicate_keys, key, "left_anti")


def unseen(
    rows: DataFrame,
    tables: Tables,
    name: str,
    key: str,
    bounds: tuple = (),
    store: bool = True,
) -> DataFrame:
    """Return the distinct batch rows whose key is not yet in the named table, if it exists.

    Duplicate keys are materialized first so Spark knows their size and, when there are few, can
    anti-join without shuffling the batch. The lookup is skipped if no existing key falls in the
    batch's range. Pass `store=False` if the caller persists the result itself.
    """
    if name in tables:
        existing = filter_to_key_range(tables[name], rows, key, bounds)
        if existing.limit(1).count():
            duplicate_keys = materialize(_find_existing_keys(rows, existing, key))
            rows = splittable_join(rows, duplicate_keys, key, "left_anti")
    return materialize(rows.distinct()) if store else rows.distinct()
