"""Jobs that build a dataset from landing data. A rerun overwrites the previously published output."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.joins import union_all
from tillworks.operators.stock import deduct_unapplied_lines
from tillworks.quality.checks import check_all
from tillworks.quality.quarantine import ACCEPTED, VERDICTS, classify_rows
from tillworks.reports.views import register_views
from tillworks.schema import ENTITIES, LOG_TABLES, Entity, dependency_levels
from tillworks.session import run_concurrently
from tillworks.sources.changes import apply_changes
from tillworks.sources.dataset import (
    Dataset,
    DatasetWriter,
    empty_dataset,
    is_landed,
    empty_dataframe,
    open_landing,
    publish,
)
from tillworks.sources.landing import LANDED_TABLES, read_landed
from tillworks.sources.layout import LOOKUP_LAYOUTS, PARTITION_COLUMN, Layout

BROKEN_RULES = "broken_rules"


class LoadedDataset(Dataset):
    """A newly loaded dataset version, with each table's row count and key range observed on write."""

    def __init__(self, published: Dataset, observations: Mapping[str, Observation]):
        super().__init__(published.spark, published.path, published.manifest)
        self.extents = observations


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that holds an entity's rejected rows."""
    return f"{name}_quarantine"


def create_dataset(spark: SparkSession, output: str) -> Dataset:
    """Create a dataset of the fifteen empty, typed tables, replacing any existing dataset."""
    tables = {
        name: empty_dataframe(spark, entity.schema) for name, entity in ENTITIES.items()
    }
    return publish(empty_dataset(spark), output, tables)


def load_dataset(
    spark: SparkSession, source: str, output: str, as_of: datetime | None
) -> Dataset:
    """Load all fifteen tables, deduct the order lines from stock, and register the views.

    Log tables are deduplicated. Nothing else is dropped or repaired: data quality violations are
    recorded in the `broken_rules` table.
    """
    landing = open_landing(spark, source)
    tables = {
        name: landing[name].distinct() if name in LOG_TABLES else landing[name]
        for name in ENTITIES
    }
    changes = tables | deduct_unapplied_lines(landing, as_of)
    loaded_tables = apply_changes({}, changes)
    observations = {name: Observation() for name in ENTITIES}
    observed_tables = {
        name: loaded_tables[name].observe(observations[name], *_key_stats(name))
        for name in ENTITIES
    }
    writer = DatasetWriter(empty_dataset(spark), output)
    writer.apply(changes | observed_tables)
    writer.write(BROKEN_RULES, check_all(writer.preview()))
    dataset = LoadedDataset(writer.publish(), observations)
    register_views(dataset, as_of)
    return dataset


def load_with_quarantine(spark: SparkSession, source: str, output: str) -> Dataset:
    """Load the valid rows, and quarantine the rest with their rejection reason.

    Parent tables are loaded first, so that rejections cascade to dependent rows.
    """
    landing = open_landing(spark, source)
    writer = DatasetWriter(empty_dataset(spark), output)

    def load_entity(entity: Entity) -> None:
        name = entity.name
        quarantine_name = quarantine_table_name(entity.name)
        classified_df = classify_rows(landing[name], name, writer.preview())
        target_table = F.when(F.col("verdict") == ACCEPTED, name).otherwise(
            quarantine_name
        )
        columns_by_table = {
            name: entity.columns,
            quarantine_name: classified_df.columns,
        }
        writer.write_routed(
            classified_df.withColumn("goes_to", target_table),
            "goes_to",
            columns_by_table,
        )

    for level in dependency_levels():
        run_concurrently(spark, load_entity, level)
    return writer.publish()


def write_clustered(
    dataset: Dataset, output: str, layouts: Mapping[str, Layout] = LOOKUP_LAYOUTS
) -> Dataset:
    """Rewrite tables partitioned and sorted for lookups. Later changes preserve the layout.

    Landing rows are written in full, including their original nested arrays.
    """
    writer = DatasetWriter(dataset, output)

    def write_table(name: str) -> None:
        table_df = full_df = dataset[name]
        if name in LANDED_TABLES and is_landed(dataset, name):
            full_df = read_landed(dataset.spark, dataset.manifest.landing, name)
        writer.write(name, full_df, layouts[name], shown=table_df.columns)

    run_concurrently(dataset.spark, write_table, layouts)
    return writer.publish()


def compact(dataset: Dataset, *table_names: str) -> Dataset:
    """Rewrite tables in place (all by default) to merge the small files left by incremental writes."""
    return publish(
        dataset, dataset.path, {name: dataset[name] for name in table_names or dataset}
    )


def _key_stats(name: str) -> list[Column]:
    key = ENTITIES[name].key
    key_bounds = [F.min(key).alias("min_key"), F.max(key).alias("max_key")]
    return [F.count("*").alias("row_count"), *key_bounds]


def _describe(dataset: Dataset, name: str, *group_cols: str) -> DataFrame:
    if isinstance(dataset, LoadedDataset) and not group_cols:
        metrics = dataset.extents[name].get
        metric_cols = [
            F.lit(value).cast("long").alias(metric) for metric, value in metrics.items()
        ]
        stats_df = dataset.spark.range(1, numPartitions=1).select(metric_cols)
    else:
        stats_df = dataset.with_slices(name).groupBy(*group_cols).agg(*_key_stats(name))
    return stats_df.select(F.lit(name).alias("table_name"), "*")


def describe_tables(dataset: Dataset) -> DataFrame:
    """Return the row count and key range of each of the fifteen tables.

    A `LoadedDataset` reuses the metrics observed on write, which avoids a scan.
    """
    return union_all(_describe(dataset, name) for name in ENTITIES)


def describe_slices(dataset: Dataset) -> DataFrame:
    """Return the row count and key range per partition for tables that have a lookup layout."""
    return union_all(
        _describe(dataset, name, PARTITION_COLUMN) for name in LOOKUP_LAYOUTS
    )


def count_verdicts(dataset: Dataset) -> DataFrame:
    """Count the rows that `load_with_quarantine` read for each entity, in total and by verdict."""
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    return union_all(
        dataset[name]
        .select(F.lit(ACCEPTED).alias("verdict"))
        .union(dataset[quarantine_table_name(name)].select("verdict"))
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_read"), *counts)
        for name in ENTITIES
    )
