"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.arrays import CHUNK_BYTES, iter_text_chunks
from tillworks.sources.scratch import materialize, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column names of `document_key_columns`. Documents are sorted by this key, with null ids last.
DOCUMENT_KEY = ["id", "digest"]
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_bytes() -> Column:
    """Return `text` as binary, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def words(text: Column) -> Column:
    """Split text into words on spaces, tabs and line breaks."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key_columns() -> dict[str, Column]:
    """Return the composite key (id, text hash) that identifies documents despite null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return dict(zip(DOCUMENT_KEY, (doc_id, F.xxhash64("text"))))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's key columns and its `text` as binary."""
    keys = [expr.alias(name) for name, expr in document_key_columns().items()]
    return docs.select(*keys, text_bytes().alias("text"))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once."""
    temp_col = get_temp_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def enrich_with_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` and add the fields of the struct that `derive_fields` returns.

    `on` maps the join keys of `lookup_df`, which must have one row per key, to expressions over
    `df`. The join is null-safe. `derive_fields` receives the matched row as a struct, or null if
    there is no match. Adaptive query execution can split the join's skewed keys.
    """
    temp_col = get_temp_column_name(df)
    conditions = [expr.eqNullSafe(F.col(temp_col)[key]) for key, expr in on.items()]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)), conditions, "left"
    )
    return with_struct_fields(joined, derive_fields(F.col(temp_col))).drop(temp_col)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. The first array must hold non-null texts.

    Each call receives about `chunk_bytes` of whole texts, regardless of Spark's batch size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(col[chunk] for col in columns)) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the shuffle files and scratch tables of a multi-step job.

    Inside the block, a step's shuffle files are deleted as soon as its result is written. Tables
    created by `materialize` are dropped on exit. Yields a function that materializes a DataFrame
    in the enclosing scope, so that its table outlives the block.
    """
    materialize_result = partial(copy_context().run, materialize)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield materialize_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def balanced_sample(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Return a hash-based stratified sample of at most `size` distinct rows, with equal label quotas."""
    counts = materialize(df.groupBy(label_col).count())
    quota = size / max(counts.count(), 1)
    uniform = hash_to_uniform(*df.columns)
    ranked = enrich_with_lookup(
        df,
        counts,
        {label_col: F.col(label_col)},
        lambda stats: F.struct((uniform * stats["count"]).alias("turn")),
    )
    sampled = (
        ranked.where(F.col("turn") < quota).distinct().orderBy("turn", *df.columns)
    )
    return sampled.limit(size).drop("turn")
