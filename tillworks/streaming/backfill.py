"""Backfill a streaming job's tables from historical data in the landing zone."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.joins import splittable_join
from tillworks.session import run_concurrently
from tillworks.sources.dataset import Dataset
from tillworks.sources.files import Folder
from tillworks.sources.landing import read_landed
from tillworks.streaming.runner import Sink, read_parquet_stream

DEFAULT_BATCHES = 3


def split_by_key_range(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal parts by ascending ranges of its first column."""
    key = F.col(df.columns[0])
    quantiles = [i / num_splits for i in range(1, num_splits + 1)]
    bounds = (
        df.agg(F.percentile_approx(key, quantiles, accuracy=100)).first()[0]
        or [0] * num_splits
    )
    splits, remaining = [], df
    for upper_bound in bounds[:-1]:
        splits.append(remaining.where(key <= upper_bound))
        remaining = df.where(key > upper_bound)
    return [*splits, remaining]


def _stage_batch(df: DataFrame, feed_path: str) -> str:
    """Stage a batch and return its name. A leading `_` hides its folder from stream readers."""
    batch_name = f"delivery-{uuid.uuid4().hex}"
    df.write.parquet(f"{feed_path}/_{batch_name}")
    return batch_name


def _undelivered_rows(df: DataFrame, feed_path: str) -> DataFrame:
    """Return rows whose key (the first column) has not yet been delivered to the feed."""
    spark, key = df.sparkSession, df.columns[0]
    batch_paths = Folder(spark, feed_path).matching("delivery-*")
    if not batch_paths:
        return df
    delivered_keys = (
        spark.read.schema(df.schema).parquet(*batch_paths).select(key).distinct()
    )
    return splittable_join(df, delivered_keys, key, "left_anti")


def backfill(
    job: Callable[..., StreamingQuery],
    landing_dir: str,
    table_names: Sequence[str],
    sink: Sink,
    num_batches: int = DEFAULT_BATCHES,
) -> Dataset:
    """Replay landing tables through a streaming job in batches and return the job's tables.

    The job is called with one stream per table, followed by the sink. It resumes from its
    checkpoint after each batch is delivered to `<sink>/feeds/<name>`. A backfill is safe to rerun
    after an interruption or when late data lands: only the missing IDs are delivered.
    """
    spark = sink.base.spark
    feed_paths = {name: f"{sink.path}/feeds/{name}" for name in table_names}

    def stage_batches(name: str) -> list[str]:
        feed_path = feed_paths[name]
        splits = split_by_key_range(
            _undelivered_rows(read_landed(spark, landing_dir, name), feed_path),
            num_batches,
        )
        return run_concurrently(spark, lambda df: _stage_batch(df, feed_path), splits)

    for batch_names in zip(*run_concurrently(spark, stage_batches, table_names)):
        for batch_name, feed_path in zip(batch_names, feed_paths.values()):
            Folder(spark, feed_path).rename(f"_{batch_name}", batch_name)
        streams = [
            read_parquet_stream(spark, feed_path, name)
            for name, feed_path in feed_paths.items()
        ]
        job(*streams, sink).awaitTermination()
    return sink.current()
