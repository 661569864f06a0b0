"""Intermediate tables stored in the shared directory configured by `spark.checkpoint.dir`.

These tables survive executor loss, truncate the lineage of iterative jobs, and provide the size
statistics Spark uses to plan broadcast joins. A local session without that setting falls back to
a temporary directory that is deleted on process exit.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import Folder

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_scratch_root(spark).rstrip('/')}/tillworks/{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, defaulting to a new scratch folder."""
    return output or new_scratch_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "scratch")
    rows.write.parquet(folder)
    created_folders = _scoped_folders.get()
    if created_folders is not None:
        created_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created within this context.

    Any data needed afterwards must be written elsewhere before the context exits.
    """
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            Folder(spark, folder).remove()
