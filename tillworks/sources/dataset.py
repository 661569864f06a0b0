"""Versioned datasets: sets of Parquet tables that are updated atomically.

A job writes new files under `<path>/<table>/`, then commits a small manifest under
`<path>/_versions/` that lists every table's files. Readers use the latest manifest, so an aborted
job exposes no partial writes and a rerun supersedes its earlier output. Files are never
overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.joins import splittable_join
from tillworks.schema import ENTITIES, Tables
from tillworks.session import run_concurrently
from tillworks.sources.changes import Change, Changes
from tillworks.sources.files import Folder
from tillworks.sources.landing import load_table
from tillworks.sources.layout import PARTITION_COLUMN, Layout
from tillworks.sources.scratch import materialize

# Compact a table after this many upserts or deletes to limit merge-on-read overhead.
MAX_PENDING_REMOVALS = 32


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(columns).limit(0)


@dataclass(frozen=True)
class StoredTable:
    """A table's storage metadata. Keys in `removals` are tombstones for earlier row versions."""

    root: str
    schema: dict
    folders: Sequence[str]
    layout: Layout | None = None
    key: Sequence[str] = ()
    removals: Sequence[str] = ()

    def _scan(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(self.schema)
            .add("in_version", "long")
            .add("part", "string")
        )
        if self.layout:
            schema.add(PARTITION_COLUMN, "string")
        reader = spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current rows, including the partition column if the table has a layout."""
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return empty_dataframe(spark, schema)
        df = self._scan(spark, self.folders)
        if self.removals:
            deletes_df = self._scan(spark, self.removals).selectExpr(
                *self.key, "in_version AS gone_in"
            )
            is_superseded = F.expr("gone_in > in_version")
            df = splittable_join(df, deletes_df, self.key, "left_anti", is_superseded)
        return df.select(*schema.names, *([PARTITION_COLUMN] if self.layout else []))


def _manifest_file(version: int) -> str:
    return f"_versions/{version:012d}.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one dataset version. Entities not in `tables` are read from `landing`."""

    version: int = 0
    landing: str | None = None
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    stream_positions: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def newest(cls, folder: Folder) -> Manifest | None:
        """Return the latest manifest published in a folder, or None if there is none."""
        manifest_json = folder.read_last("_versions/*.json")
        if manifest_json is None:
            return None
        metadata = json.loads(manifest_json)
        for name, table in metadata["tables"].items():
            table["layout"] = table["layout"] and Layout(**table["layout"])
            metadata["tables"][name] = StoredTable(**table)
        return cls(**metadata)


class Dataset(Mapping[str, DataFrame]):
    """A snapshot of a dataset, as a mapping from table name to DataFrame."""

    def __init__(self, spark: SparkSession, path: str | None, manifest: Manifest):
        self.spark = spark
        self.path = path
        self.manifest = manifest
        self._scans: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(
            {**(ENTITIES if self.manifest.landing else {}), **self.manifest.tables}
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __contains__(self, name: object) -> bool:
        return any(name == table_name for table_name in self)

    def __getitem__(self, name: str) -> DataFrame:
        stored = self.manifest.tables.get(name)
        df = self.with_slices(name)
        return df.drop(PARTITION_COLUMN) if stored and stored.layout else df

    def with_slices(self, name: str) -> DataFrame:
        """Return a table, including `slice_name` for partition pruning if it has a layout."""
        if name not in self:
            raise KeyError(f"no table {name!r} in {self.path}")
        if name not in self._scans:
            stored = self.manifest.tables.get(name)
            self._scans[name] = (
                stored.read(self.spark)
                if stored
                else load_table(self.spark, self.manifest.landing, name)
            )
        return self._scans[name]

    def is_newest(self) -> bool:
        """Return whether this is the latest version, using one file lookup and no listing."""
        return not Folder(self.spark, self.path).matching(
            _manifest_file(self.manifest.version + 1)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from old versions and aborted jobs, for retention cleanup."""
        live_paths = {
            f"{table.root}/{folder}"
            for table in self.manifest.tables.values()
            for folder in (*table.folders, *table.removals)
        }
        all_paths = Folder(self.spark, self.path).matching("*/in_version=*/part=*")
        return [
            path
            for path in all_paths
            if not any(live.startswith(path) for live in live_paths)
        ]


def is_landed(tables: Tables, *names: str) -> bool:
    """Return whether all the named entities are still read from the landing zone."""
    if not isinstance(tables, Dataset) or tables.manifest.landing is None:
        return False
    return tables.manifest.tables.keys().isdisjoint(names)


def select_columns(tables: Tables, name: str, *columns: str) -> DataFrame:
    """Select columns of a table. Unlike `select`, also prune nested fields in landing data."""
    if is_landed(tables, name):
        return load_table(tables.spark, tables.manifest.landing, name, columns)
    return tables[name].selectExpr(*columns)


def empty_dataset(spark: SparkSession) -> Dataset:
    """Return an empty dataset, used as the base for outputs that inherit no input tables."""
    return Dataset(spark, None, Manifest())


def find_dataset(spark: SparkSession, path: str) -> Dataset | None:
    """Return the latest version published at `path`, or None if there is none."""
    folder = Folder(spark, path)
    manifest = Manifest.newest(folder)
    return Dataset(spark, folder.uri, manifest) if manifest else None


def open_landing(spark: SparkSession, path: str) -> Dataset:
    """Open a landing zone as a dataset of the fifteen entities."""
    uri = Folder(spark, path).uri
    return Dataset(spark, uri, Manifest(landing=uri))


def open_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open the latest version published at `path`, falling back to the landing data there."""
    published = find_dataset(spark, path)
    return open_landing(spark, path) if published is None else published


class DatasetWriter:
    """Stages and commits the next version at `path`, inheriting unchanged tables from `base`.

    When `base` was read from the same path, changes are written as small incremental files, and
    publishing fails if another job has committed in the meantime (optimistic concurrency).
    """

    def __init__(self, base: Dataset, path: str):
        self._base = base
        self._folder = Folder(base.spark, path)
        self._tables = dict(base.manifest.tables)
        self._in_place = base.path == self._folder.uri
        previous = base.manifest if self._in_place else Manifest.newest(self._folder)
        self._version = previous.version + 1 if previous else 1

    def _root(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def _save(
        self, name: str, rows: DataFrame, layout: Layout | None, *partition_by: str
    ) -> str:
        folder = f"in_version={self._version}/part={uuid.uuid4().hex}"
        if layout:
            rows = layout.arrange(rows)
            partition_by = (PARTITION_COLUMN,)
        rows.write.parquet(
            f"{self._root(name)}/{folder}", partitionBy=list(partition_by) or None
        )
        return folder

    def write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | None = None,
        shown: Sequence[str] = (),
    ) -> None:
        """Overwrite a table, keeping its existing layout unless one is given.

        All columns of `rows` are written. The table exposes those in `shown`, or all by default.
        """
        if layout is None and name in self._tables:
            layout = self._tables[name].layout
        folders = [self._save(name, rows, layout)]
        schema = StructType([rows.schema[column] for column in shown or rows.columns])
        self._tables[name] = StoredTable(
            self._root(name), schema.jsonValue(), folders, layout
        )

    def write_routed(
        self, rows: DataFrame, route_col: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named in `route_col`.

        `tables` maps each table name to the columns it exposes.
        """
        root_table = next(iter(tables))
        folder = self._save(root_table, rows, None, route_col)
        for name, columns in tables.items():
            partition = f"{folder}/{route_col}={name}"
            folders = (
                [partition]
                if self._folder.matching(f"{root_table}/{partition}")
                else []
            )
            schema = StructType([rows.schema[column] for column in columns])
            self._tables[name] = StoredTable(
                self._root(root_table), schema.jsonValue(), folders
            )

    def change(self, name: str, change: Change) -> None:
        """Write a change incrementally if possible; otherwise rewrite the full table."""
        stored = self._tables.get(name)
        if not (self._in_place and stored and self._can_extend(name, stored, change)):
            self.write(name, change.applied_to(self._base.get(name)), change.layout)
            return
        data_folders, tombstone_folders = [], []
        if change.added is not None:
            added_df = change.added.to(StructType.fromJson(stored.schema).toNullable())
            data_folders = [self._save(name, added_df, stored.layout)]
        if change.removed is not None:
            tombstone_folders = [
                self._save(name, change.removed.select(*change.key), None)
            ]
        elif change.key:
            tombstone_folders = data_folders
        self._tables[name] = replace(
            stored,
            folders=[*stored.folders, *data_folders],
            key=change.key or stored.key,
            removals=[*stored.removals, *tombstone_folders],
        )

    def change_and_read(self, name: str, change: Change) -> Change:
        """Write a change that adds rows, and return a copy backed by the written files.

        Downstream tables can then use its rows without recomputing or copying them.
        """
        stored = self._tables.get(name)
        is_incremental = (
            self._in_place and stored and self._can_extend(name, stored, change)
        )
        if name in self._base and not is_incremental:
            # A full rewrite mixes new and existing rows, so materialize the new rows separately.
            change = replace(change, added=materialize(change.added))
            self.change(name, change)
            return change
        self.change(name, change)
        spark = change.added.sparkSession
        table = self._tables[name]

        def read_latest_folder(
            folders: Sequence[str], columns: Sequence[str]
        ) -> DataFrame:
            return (
                replace(table, folders=folders[-1:], removals=())
                .read(spark)
                .select(*columns)
            )

        if is_incremental and change.removed is not None:
            change = replace(
                change, removed=read_latest_folder(table.removals, change.key)
            )
        return replace(
            change, added=read_latest_folder(table.folders, change.added.columns)
        )

    def _can_extend(self, name: str, stored: StoredTable, change: Change) -> bool:
        keys_compatible = not (change.key and stored.key) or list(change.key) == list(
            stored.key
        )
        mixes_layouts = stored.layout and change.removed is not None
        return (
            stored.root == self._root(name)
            and keys_compatible
            and not mixes_layouts
            and len(stored.removals) < MAX_PENDING_REMOVALS
        )

    def apply(self, changes: Changes) -> None:
        """Write changes to multiple tables concurrently."""

        def write_table(name: str) -> None:
            change = changes[name]
            (self.change if isinstance(change, Change) else self.write)(name, change)

        run_concurrently(self._base.spark, write_table, changes)

    def preview(self, stream_positions: Mapping[str, int] | None = None) -> Dataset:
        """Return a snapshot that includes staged writes not yet visible to other readers."""
        base_manifest = self._base.manifest
        positions = {**base_manifest.stream_positions, **(stream_positions or {})}
        manifest = Manifest(
            self._version, base_manifest.landing, dict(self._tables), positions
        )
        return Dataset(self._base.spark, self._folder.uri, manifest)

    def publish(self, stream_positions: Mapping[str, int] | None = None) -> Dataset:
        """Atomically commit all staged writes and record the stream batches they cover."""
        dataset = self.preview(stream_positions)
        manifest_json = json.dumps(asdict(dataset.manifest))
        self._folder.write_new(_manifest_file(self._version), manifest_json)
        return dataset


def publish(base: Dataset, path: str, changes: Changes) -> Dataset:
    """Publish `base` with the given changes as the next version at `path`."""
    writer = DatasetWriter(base, path)
    writer.apply(changes)
    return writer.publish()


def save_tables(path: str, **tables: DataFrame) -> Dataset:
    """Publish a version containing only these tables, replacing the current one at `path`."""
    spark = next(iter(tables.values())).sparkSession
    return publish(empty_dataset(spark), path, tables)
