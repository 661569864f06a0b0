"""Search analytics: keyword statistics and spelling corrections for zero-result queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.text import folded, normalize_text
from tillworks.operators.joins import splittable_join, hash_repartition
from tillworks.operators.ordering import assign_keys
from tillworks.schema import Tables

# Hashes of the prefix before a pattern's wildcard and the suffix after it.
PATTERN_KEY = ["head", "tail"]


def search_keywords(tables: Tables) -> DataFrame:
    """Count searches, users and zero-result searches per keyword, ignoring case and accents."""
    words = F.array_distinct(F.array_remove(F.split("query_text", r"[ \t\r\n]+"), ""))
    # A query may contain several spellings of the same keyword. Count only the first.
    is_first_occurrence = F.array_position("keys", F.col("key")) == F.col("place") + 1
    return (
        tables["product_search_logs"]
        .select("search_id", "user_id", "query_text", "result_count")
        .distinct()
        .withColumn("words", words)
        .withColumn("keys", F.transform("words", folded))
        .select(
            "user_id",
            "result_count",
            "keys",
            F.posexplode("words").alias("place", "word"),
        )
        .withColumn("key", F.get("keys", "place"))
        .groupBy("key")
        .agg(
            F.min("word").alias("keyword"),
            F.count_if(is_first_occurrence).alias("searches"),
            F.count_distinct("user_id").alias("searchers"),
            F.count_if(is_first_occurrence & (F.col("result_count") == 0)).alias(
                "zero_result_searches"
            ),
        )
        .drop("key")
    )


def _build_wildcard_patterns(queries: DataFrame) -> DataFrame:
    """Build hashed patterns with a wildcard replacing each character or inserted at each position.

    Two different queries share a pattern if and only if they differ by one insertion, deletion or
    substitution. A query of n characters has 2n + 1 patterns of 16 bytes each.

    The prefix hash (`head`) combines characters with their offsets from the start, and the suffix
    hash (`tail`) with their offsets from the end. Both use a running XOR, so the cost is linear in
    the query length.
    """
    query_window = Window.partitionBy("text_id")
    prefix_window = query_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_suffix_hash = F.bit_xor("in_tail").over(query_window)
    wildcard_at_char = "head ^ in_head, tail, place, size - place - 1"
    wildcard_after_char = "head, tail, place + 1, size - place - 1"
    wildcard_at_start = "IF(place = 0, 0L, NULL), tail ^ in_tail, 0, size"
    return (
        hash_repartition(queries, "text_id")
        .select(
            "text_id",
            "size",
            F.posexplode(F.split("query_text", "")).alias("place", "letter"),
        )
        .withColumn("in_head", F.xxhash64("letter", "place"))
        .withColumn("in_tail", F.xxhash64("letter", F.col("place") - F.col("size")))
        .withColumn("head", F.bit_xor("in_head").over(prefix_window))
        .withColumn(
            "tail",
            full_suffix_hash.bitwiseXOR(F.bit_xor("in_tail").over(prefix_window)),
        )
        .selectExpr(
            "text_id",
            f"stack(3, {wildcard_at_char}, {wildcard_after_char}, {wildcard_at_start})",
        )
        .toDF("text_id", *PATTERN_KEY, "head_size", "tail_size")
        .where("head IS NOT NULL")
    )


def _filter_by_candidate_length(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Filter out queries that are too long or too short to be within one edit of any candidate."""
    length = F.length("query_text")
    allowed_lengths = candidates.select(
        F.explode(F.sequence(length - 1, length + 1)).alias("size")
    ).distinct()
    return splittable_join(
        queries.withColumn("size", length), allowed_lengths, "size", "left_semi"
    )


def search_corrections(tables: Tables) -> DataFrame:
    """Suggest spelling corrections for queries that never return results.

    The suggestion is the most frequent successful query at edit distance 1. A query is successful
    if more than half of its searches return results. Queries are joined on wildcard patterns,
    keeping only the best candidate per pattern before the join. Only the final match is verified
    against the query text.
    """
    queries = (
        tables["product_search_logs"]
        .select(
            "search_id",
            normalize_text("query_text").alias("query_text"),
            "result_count",
        )
        .where("query_text != '' AND result_count IS NOT NULL")
        .distinct()
        .groupBy("query_text")
        .agg(
            F.count("*").alias("searches"),
            F.expr("bool_and(result_count = 0)").alias("fails"),
            F.expr("2 * count_if(result_count > 0) > count(*)").alias("works"),
        )
        .where("fails OR works")
    )
    # Assign IDs by descending search count, so the minimum ID is the best suggestion.
    queries = assign_keys(queries, "text_id", [F.desc("searches"), "query_text"])
    zero_result_queries = queries.where("fails")
    successful_queries = queries.where("works")
    best_per_pattern = (
        _build_wildcard_patterns(
            _filter_by_candidate_length(successful_queries, zero_result_queries)
        )
        .groupBy(PATTERN_KEY)
        .agg(F.min("text_id").alias("best_id"))
    )
    matches = (
        splittable_join(
            _build_wildcard_patterns(
                _filter_by_candidate_length(zero_result_queries, successful_queries)
            ),
            best_per_pattern,
            PATTERN_KEY,
        )
        .groupBy("text_id")
        .agg(F.min(F.struct("best_id", "head_size", "tail_size")).alias("match"))
        .select("text_id", "match.*")
        .join(
            successful_queries.selectExpr(
                "text_id AS best_id", "query_text AS suggestion"
            ),
            "best_id",
        )
    )
    is_valid_match = F.expr(
        "startswith(suggestion, left(query_text, head_size))"
        " AND endswith(suggestion, right(query_text, tail_size))"
        " AND length(suggestion) - head_size - tail_size IN (0, 1)"
    )
    verified_suggestion = F.when(is_valid_match, F.col("suggestion"))
    joined = zero_result_queries.join(matches, "text_id", "left")
    return joined.select(
        "query_text", "searches", verified_suggestion.alias("suggestion")
    )
