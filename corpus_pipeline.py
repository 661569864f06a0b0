"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All
stages except the last return the columns of the `documents` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import mixing, near_duplicates, packing, suffix_arrays, toxicity
from tillworks.llm.corpus import (
    PACKING_VOCABULARY,
    read_table,
    train_toxicity_model,
    resolve_vocabulary_path,
)
from tillworks.llm.frames import workspace
from tillworks.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty text."""
    return toxicity.drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per duplicate cluster. Null and blank texts form one cluster."""
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte substrings, preserving all rows and nulls."""
    deduplicated_df = suffix_arrays.remove_repeated_bytes(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    updated_df = deduplicated_df.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    )
    return updated_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights (1, 2, 3, 1, ...). Copies keep their ID."""
    plan_df = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    return mixing.explode_copies(plan_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequences of power-of-two length. Treat null text as empty."""
    sequences_df = packing.pack(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
    return sequences_df.selectExpr("*", "crc32(ids) AS ids_crc32", "0L AS offset")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as persist_result:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
