"""Upsample and downsample documents so that each source makes up a target share of the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.frames import (
    text_or_empty,
    hash_to_uniform,
    get_temp_column_name,
    enrich_with_lookup,
    words,
    workspace,
)
from tillworks.operators.ordering import assign_keys
from tillworks.sources.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    order = [F.col("source").asc_nulls_last()]
    sources = assign_keys(docs.select("source").distinct(), "turn", order, start=0)
    weight = F.lit([float(value) for value in cycle])[
        (F.col("turn") % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _allocate_source_targets(
    sources: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the others.

    Raising the target per unit of weight can cap more sources, so it is recomputed until the set
    of capped sources stops changing.
    """
    cap = F.col("source_size") * float(max_repeats)
    target_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * target_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, F.col("weight") * target_per_weight)
            )
        target_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _aggregate_source_totals(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    combined = sizes.unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    return combined.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
        F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
    )


def _sample_copy_count(source: Column, hash_col: str, trial: Column) -> Column:
    """Stochastically round the source's sampling rate to an integer copy count."""
    rate = F.coalesce(F.try_divide(source["target"], source["source_size"]), F.lit(0.0))
    return F.floor(rate) + (hash_to_uniform(hash_col, trial) < rate % 1).cast("long")


def _select_best_trials(sizes: DataFrame, targets: DataFrame, trials: int) -> DataFrame:
    """Select the `trial` whose sampled size is closest to each source's target; ties go to the first."""
    join_keys = {"source": F.col("source")}
    with_targets = enrich_with_lookup(
        sizes, targets, join_keys, lambda source: F.struct(source.alias("facts"))
    )
    sampled_size = F.sum(
        F.col("size") * _sample_copy_count(F.col("facts"), "ticket", F.col("trial"))
    )
    abs_error = F.abs(F.col("taken") - F.col("facts.target"))
    return (
        with_targets.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(trials))))
        .groupBy("facts", "trial")
        .agg(sampled_size.alias("taken"))
        .groupBy("facts")
        .agg(F.min_by("trial", F.struct(abs_error, "trial")).alias("trial"))
        .select("facts.*", "trial")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = 0,
    trials: int = 32,
) -> DataFrame:
    """Add each document's `size` and number of `copies`, and its source's `source_size` and `target`.

    `weights` has a `weight` per `source`. A budget of `share` times the corpus size is allocated by
    weight, with each source capped at `max_repeats` times its own size. A source's sampling rate is
    its target divided by its size. Each document gets floor(rate) copies, plus one with probability
    equal to the fractional part. Sampling hashes `seed`, id and text, so it is deterministic.

    Sampling variance can leave a small source far from its target, so each source is sampled with
    `trials` different seeds and the closest result is used. This biases only documents that make up
    a large part of their source. With one trial, all draws are independent.

    `size` defaults to the word count; null is treated as 0. A null source is treated like any
    other. A source without a positive weight or size gets no copies, and multiple weights for one
    source are summed. Duplicate rows all count and get the same number of copies. Only per-source
    aggregates are shuffled, unless there are too many sources for Spark to broadcast.
    """
    if trials < 1:
        raise ValueError("there must be at least one trial")
    size = F.size(words(text_or_empty())) if size is None else size
    sized_docs = docs.withColumn("size", F.coalesce(size.cast("long"), F.lit(0)))
    hash_col = get_temp_column_name(sized_docs)
    sized_docs = sized_docs.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    with workspace(docs.sparkSession) as materialize_result:
        sizes = materialize(
            sized_docs.select("source", "size", F.col(hash_col).alias("ticket"))
        )
        targets = _allocate_source_targets(
            materialize(_aggregate_source_totals(sizes, weights)), share, max_repeats
        )
        sources = materialize_result(_select_best_trials(sizes, targets, trials))

    def build_plan_fields(source: Column) -> Column:
        return F.struct(
            source["source_size"].alias("source_size"),
            source["target"].alias("target"),
            _sample_copy_count(source, hash_col, source["trial"]).alias("copies"),
        )

    return enrich_with_lookup(
        sized_docs, sources, {"source": F.col("source")}, build_plan_fields
    ).drop(hash_col)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode each row from `plan_mix` into `copies` rows, numbered from 1 in `copy`."""
    sampled = plan.where(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
