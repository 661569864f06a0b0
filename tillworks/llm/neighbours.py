"""Approximate nearest neighbour search using Gaussian random projections (Sun et al., "SRS", 2014).

The Gaussian is 2-stable: a squared projected distance is the true squared distance times a
chi-square variable. A kd-tree yields candidates by increasing projected distance, and each is
verified on its full vector. The search terminates early once a chi-square test shows that any point
as close as the k-th best has, with high probability, already been visited.

The top levels of the tree are fitted on a sample and partition the vectors into cells. Each task
builds the subtree for one shard of a cell. A query searches its home cell first, then only the
cells that the same test does not prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillworks.llm import chi_square
from tillworks.llm.frames import hash_to_uniform, workspace
from tillworks.llm.kd_tree import KDTree
from tillworks.operators.joins import splittable_join, hash_repartition
from tillworks.sources.scratch import materialize

_LEAF_SIZE = 64

# Batch size for verifying candidates and routing queries.
_SEARCH_STEP_SIZE = 256

# Tolerance for floating-point error in a projected point, relative to its squared norm.
_ROUNDING_TOLERANCE = 1e-20

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding the shorter ones."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class _KnnSearch:
    """A k-NN search that stops at `reach`, a ratio of squared projected to squared true distance."""

    k: int
    projections: int
    reach: float
    seed: int

    def project(self, matrix: np.ndarray) -> np.ndarray:
        shape = (matrix.shape[1], self.projections)
        return matrix @ np.random.default_rng(self.seed).standard_normal(shape)

    def radius(self, point: np.ndarray, distance: float) -> float:
        """Return the squared projected radius expected to contain all vectors within `distance`."""
        return self.reach * distance**2 + _ROUNDING_TOLERANCE * (point @ point)

    def in_shard(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        """Return each query's k nearest neighbours in a shard, within its distance `bound`."""
        chunks = queries["vector"].chunks + shard["vector"].chunks
        matrix = _to_padded_matrix(
            pa.concat_arrays([chunk.cast(pa.list_(pa.float64())) for chunk in chunks])
        )
        projected = self.project(matrix)
        num_queries = len(queries)
        tree = KDTree(projected[num_queries:], _LEAF_SIZE)
        ids = shard["id"].to_numpy()
        results = []
        query_rows = zip(
            queries["id"].to_numpy(), queries["bound"].to_numpy(), matrix, projected
        )
        for query_id, bound, vector, point in query_rows:
            best_ids = np.empty(0, np.int64)
            scores = np.empty(0)
            for indices, lower_bound in tree.nearest_first(point, _SEARCH_STEP_SIZE):
                distances = np.sqrt(
                    np.square(matrix[num_queries + indices] - vector).sum(axis=1)
                )
                is_candidate = (distances <= bound) & (ids[indices] != query_id)
                if is_candidate.any():
                    best_ids = np.append(best_ids, ids[indices[is_candidate]])
                    scores = np.append(scores, distances[is_candidate])
                    order = np.lexsort((best_ids, scores))[: self.k]
                    best_ids, scores = best_ids[order], scores[order]
                    bound = scores[-1] if len(best_ids) == self.k else bound
                if lower_bound > self.radius(point, bound):
                    break
            results.append(
                pa.record_batch(
                    [np.full(len(best_ids), query_id), best_ids, scores],
                    _NEIGHBOURS_SCHEMA,
                )
            )
        return pa.Table.from_batches(results, _NEIGHBOURS_SCHEMA).combine_chunks()


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one `vector` per `id`."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    by_id = vectors.where(is_valid).groupBy(F.col("vec_id").cast("long").alias("id"))
    return by_id.agg(F.min(vector).alias("vector"))


def _fit_cells(
    points: DataFrame, search: _KnnSearch, shard_size: int, sample_size: int
) -> KDTree:
    """Fit the top-level tree on a sample and discard its points. Each leaf should fit in one shard."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(list(search.project(_to_padded_matrix(vectors))))

    rate = min(1.0, sample_size / max(points.count(), 1))
    sample = points.where(hash_to_uniform("id") < rate).select(
        "id", project("vector").alias("point")
    )
    sample = (
        sample.orderBy(hash_to_uniform("id"))
        .limit(sample_size)
        .toArrow()["point"]
        .combine_chunks()
    )
    projected = sample.flatten().to_numpy().reshape(-1, search.projections)
    cells = KDTree(projected, math.ceil(0.9 * rate * shard_size))
    cells.leaves.clear()
    return cells


def _assign_home_cells(rows: DataFrame, cells: KDTree, search: _KnnSearch) -> DataFrame:
    """Add the `cell` that contains each projected vector and materialize the result."""

    @F.arrow_udf("long")
    def find_home_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(
            map(cells.leaf_of, search.project(_to_padded_matrix(vectors))), pa.int64()
        )

    return materialize(rows.withColumn("cell", find_home_cell("vector")))


def _replicate_to_candidate_cells(
    queries: DataFrame, cells: KDTree, search: _KnnSearch
) -> DataFrame:
    """Replicate each query to every other `cell` that may contain a vector within its bound."""

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, _SEARCH_STEP_SIZE)
            for batch in batches
            for start in range(0, len(batch), _SEARCH_STEP_SIZE)
        ):
            query_rows = zip(
                search.project(_to_padded_matrix(rows["vector"])),
                rows["bound"].to_numpy(),
            )
            candidate_cells = [
                np.flatnonzero(cells.gaps(point) <= search.radius(point, bound))
                for point, bound in query_rows
            ]
            yield rows.append_column(
                "near", pa.array(candidate_cells, pa.list_(pa.int64()))
            )

    routed = queries.mapInArrow(
        add_candidate_cells, f"{queries.schema.toDDL()}, near array<long>"
    )
    other_cells = F.explode(F.array_remove("near", F.col("cell")))
    return materialize(routed).withColumn("cell", other_cells).drop("near")


def _search_cells(
    queries: DataFrame, points: DataFrame, search: _KnnSearch, shard_size: int
) -> DataFrame:
    """Search each query row's `cell`, salting both the queries and the points of oversized cells."""

    def count_splits(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_size).alias(count_col)
        )

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    split_counts = materialize(
        count_splits(points, "shards").join(count_splits(queries, "blocks"), "cell")
    )

    def group_by_tile(rows: DataFrame, shard: Column, block: Column) -> GroupedData:
        salted = splittable_join(rows, split_counts, "cell").select(
            F.col("cell").alias("tile"),
            shard.alias("shard"),
            block.alias("block"),
            *rows.columns,
        )
        return hash_repartition(salted, "tile", "shard", "block").groupBy(
            "tile", "shard", "block"
        )

    grouped_queries = group_by_tile(
        queries, explode_salts("shards"), assign_salt("blocks")
    )
    return grouped_queries.cogroup(
        group_by_tile(points, assign_salt("shards"), explode_salts("blocks"))
    ).applyInArrow(
        lambda block, shard: search.in_shard(block, shard),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.99,
    projections: int = 8,
    shard_size: int = 16_384,
    sample_size: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest vectors as (query_id, rank, vec_id, score), excluding its own id.

    Both inputs have `vec_id` and `embedding` columns. `score` is the exact Euclidean distance, and
    ties go to the smaller id. Each true neighbour is found with a probability of about
    `confidence` or more. The cells are fitted on at most `sample_size` vectors, but every vector is
    indexed. Each task holds about `shard_size` vectors and as many queries.

    Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
    non-finite component. For duplicate ids, the smallest vector is kept. Shorter vectors are
    zero-padded. A query with fewer than `k` candidates returns all of them.
    """
    search = _KnnSearch(
        k, projections, chi_square.quantile(confidence, projections), seed
    )
    with workspace(vectors.sparkSession) as materialize_result:
        points = materialize(_prepare_vectors(vectors))
        cells = _fit_cells(points, search, shard_size, sample_size)
        points = _assign_home_cells(points, cells, search)
        home_queries = _assign_home_cells(
            _prepare_vectors(queries), cells, search
        ).withColumn("bound", F.lit(math.inf))
        home_matches = materialize(
            _select_top_k(_search_cells(home_queries, points, search, shard_size), k)
        )

        bounds = home_matches.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score"
        )
        bounded_queries = home_queries.join(bounds, "id", "left").withColumn(
            "bound", F.least("bound", "score")
        )
        replicated_queries = _replicate_to_candidate_cells(
            bounded_queries.drop("score"), cells, search
        )
        other_matches = _search_cells(replicated_queries, points, search, shard_size)
        return materialize_result(
            _select_top_k(home_matches.drop("rank").unionByName(other_matches), k)
        )
