"""Graph algorithms built on joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import (
    disable_broadcast,
    splittable_join,
    hash_repartition,
)
from tillworks.sources.scratch import materialize

# Number of recent PageRank iterations combined to get the starting point of the next one.
HISTORY_SIZE = 8

# Approximate edges per salt bucket. Salting spreads a high-degree source across several tasks.
PIECE = 50_000

# Target row limit per task. PageRank only uses more tasks than cores to stay near this limit.
ROWS_PER_TASK = 2_000_000


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = splittable_join(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum among them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = splittable_join(edges, _lowest_neighbours(edges), "high")
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a lower vertex has no other edges."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "vertex").groupBy("vertex")
    flagged = endpoints.agg(
        F.expr("bool_or(side = 'high') AND count(*) > 1").alias("tangled")
    )
    return flagged.where("tangled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `vertex` of a two-column edge list to `root`, the lowest vertex in its component.

    Roots have no output row. Alternates large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), roughly halving path lengths in each iteration.
    """
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(oriented.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("vertex", "root")


def _cache_partitioned(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Partition, sort and cache `size` rows so that joins on `keys` need no shuffle or sort.

    The partition count is kept low because each task pre-aggregates contributions per vertex
    before the shuffle.
    """
    target_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, size // ROWS_PER_TASK + 1
    )
    # Use at least two partitions, since Spark would reshuffle a single partition for a join.
    max_partitions = max(2, min(size // PIECE + 1, target_partitions))
    return (
        hash_repartition(df, *keys, most=max_partitions)
        .sortWithinPartitions(*keys)
        .cache()
    )


class _IterationHistory:
    """Recent PageRank iterations, each with a `score` and residual (`move`) per vertex `slot`.

    Each iteration is materialized and shuffled once. The caches are co-partitioned, so joining them
    needs no shuffle. `state` is that join, with the columns `score_<age>` and `move_<age>`; the
    latest iteration has age 0.
    """

    def __init__(self, size: int):
        self._size = size
        self._steps: list[DataFrame] = []
        self.newest = self.state = None

    def add(self, scores: DataFrame, history_size: int) -> None:
        """Store an iteration's scores, retaining the latest `history_size` iterations in total."""
        self.newest = materialize(scores)
        self.release(history_size - 1)
        self._steps.insert(0, _cache_partitioned(self.newest, self._size, "slot"))
        state = self._steps[0].withColumnsRenamed(
            {"score": "score_0", "move": "move_0"}
        )
        for age, previous in enumerate(self._steps[1:], 1):
            previous = previous.selectExpr(
                "slot", f"score AS score_{age}", f"move AS move_{age}"
            )
            state = state.join(disable_broadcast(previous), "slot")
        self.state = state.cache()

    def release(self, history_size: int = 0) -> None:
        """Unpersist the joined state and all but the latest `history_size` iterations."""
        if self.state is not None:
            self.state.unpersist()
        while len(self._steps) > history_size:
            self._steps.pop().unpersist()


def _page_rank_step(
    state: DataFrame, transitions: DataFrame, weights: np.ndarray, teleport: float
) -> DataFrame:
    """Compute the next `score` and residual (`move`) from a weighted sum of recent scores."""
    weighted_score = sum(
        F.col(f"score_{age}") * float(weight) for age, weight in enumerate(weights)
    )
    start_scores = state.withColumn("start", weighted_score)
    sources = start_scores.where("pieces > 0").selectExpr(
        "vertex AS source", "explode(sequence(0, pieces - 1)) AS piece", "start"
    )
    contributions = (
        transitions.join(disable_broadcast(sources), ["source", "piece"])
        .groupBy(F.col("target").alias("vertex"))
        .agg(F.expr("sum(share * start) AS inflow"))
    )
    return (
        start_scores.join(disable_broadcast(contributions), "vertex", "left")
        .withColumn("score", zero_if_null("inflow") + teleport)
        .selectExpr("slot", "vertex", "pieces", "score", "score - start AS move")
    )


def _anderson_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the norm of the combined residuals."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()


def _iterate_until_converged(
    history: _IterationHistory, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate until every score's relative change is within `tolerance`. Scores have a mean of 1.

    Each iteration starts from the combination of recent ones that minimizes the residual (Anderson
    acceleration), which saves most passes over the edges. If convergence lags the rate guaranteed
    by power iteration, this falls back to power iteration until it catches up.
    """
    # Mean rank propagated along edges per iteration. Teleportation redistributes the rest.
    flow_expr = f"coalesce(avg(IF(pieces > 0, score_0, 0)), 0) * {damping}D"
    flows = np.array([history.state.selectExpr(flow_expr).first()[0]])
    weights, gram_matrix = np.ones(1), np.eye(0)
    for iteration in count(1):
        teleport = 1 - float(weights @ flows[: len(weights)])
        history_size = min(iteration, HISTORY_SIZE)
        history.add(
            _page_rank_step(history.state, transitions, weights, teleport), history_size
        )
        max_relative_change, mean_residual, latest_flow, *inner_products = (
            history.state.selectExpr(
                "coalesce(max(abs(try_divide(move_0, score_0))), 0)",
                "avg(abs(move_0))",
                flow_expr,
                *(f"sum(move_0 * move_{age})" for age in range(history_size)),
            ).first()
        )
        if max_relative_change <= tolerance:
            return history.newest.select("vertex", "score")
        flows = np.insert(flows, 0, latest_flow)[:history_size]
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
        weights = (
            _anderson_weights(gram_matrix)
            if mean_residual <= 2 * damping ** (iteration / 2)
            else np.ones(1)
        )


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute the stationary PageRank `score` of each `vertex` from (source, target, weight) edges.

    The random walk follows an edge with probability `damping`. Otherwise, or at a dangling vertex,
    it teleports to a random vertex. Edges are partitioned once, and each iteration shuffles the
    scores to match. Lost cache partitions are recomputed from the materialized edges or scores.
    """
    edges = materialize(edges)
    num_buckets = F.ceil(F.count("*") / PIECE).cast("int").alias("pieces")
    sources = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"), num_buckets)
    )
    transitions = edges.join(sources, "source").select(
        "source",
        F.pmod(F.hash("target"), "pieces").alias("piece"),
        "target",
        (F.col("weight") / F.col("total") * damping).alias("share"),
    )
    initial_scores = vertices.join(
        sources, F.expr("vertex = source"), "left"
    ).selectExpr(
        "monotonically_increasing_id() AS slot",
        "vertex",
        "pieces",
        "1D AS score",
        "0D AS move",
    )
    history = _IterationHistory(vertices.count())
    transitions = _cache_partitioned(transitions, edges.count(), "source", "piece")
    try:
        history.add(initial_scores, 1)
        scores = _iterate_until_converged(history, transitions, damping, tolerance)
    finally:
        history.release()
        transitions.unpersist()
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )
