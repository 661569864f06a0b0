"""Predefined queries over a directory containing the `documents`, `labels` and `embeddings` tables.

When an operator returns texts or token ids, its query returns their digests instead, which are
small enough to compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    suffix_arrays,
    suffix_trees,
    token_counts,
    toxicity,
)
from tillworks.llm.corpus import (
    COUNTING_VOCABULARY,
    PACKING_VOCABULARY,
    is_held_out,
    read_table,
    train_toxicity_model,
    resolve_vocabulary_path,
)
from tillworks.llm.frames import words


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _removed_count() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (total, it) -> total + it.stop - it.start) AS n_removed"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and split it into power-of-two sequences of up to 2,048 tokens."""
    path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    return packing.pack(
        _read_texts(spark, data_dir), path, store_ids=F.crc32
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "ids AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by `every`.

    Self-matches are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    nearest = neighbours.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % every == 0)
    )
    return nearest.orderBy("query_id", "rank")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers within each language and source."""
    statistics = quality.text_statistics(read_table(spark, data_dir, "documents"))
    return quality.flag_outliers(statistics.drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the context length `limit`."""
    path = resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return token_counts.count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occur earlier, and summarize the result per document."""
    return suffix_trees.remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("size").alias("n_words"),
        _removed_count(),
        F.sha2(F.array_join(words(F.col("kept")), " "), 256).alias("kept_sha256"),
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and summarize the result per document."""
    return suffix_arrays.remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        _removed_count(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label exact and near duplicates with their cluster's smallest id, and flag which to keep."""
    labelled = near_duplicates.label_near_duplicates(_read_texts(spark, data_dir))
    return labelled.selectExpr("doc_id", "class_id", "is_first AS kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~is_held_out()))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding held-out labels from training."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
