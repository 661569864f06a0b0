"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

The MCD estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is found by concentration steps (C-steps): select the closest half under the current
estimate, then refit (Rousseeuw and Van Driessen, 1999). Every covariance is regularized by adding
the identity (following Boudt et al., 2020), so distances stay defined for constant features and
very small groups. Scale each feature so that a difference of 1 is negligible.

Each step is a single aggregation over all rows; a group's rows are never sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm import chi_square
from tillworks.operators.joins import splittable_join
from tillworks.sources.scratch import materialize

# Number of log-scale bins per factor of e used to rank squared distances. The bin containing the
# halfway cutoff is weighted fractionally, so distances within about 0.1% are treated as ties.
_NUM_BINS = 512

# The final estimate is fitted on the rows within this quantile of the raw estimate.
_REWEIGHTING_QUANTILE = 0.975


def _lower_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dim) for j in range(i + 1)]


def _moment_expressions(dim: int) -> dict[str, str]:
    """Return the SQL expressions, keyed by alias, whose sums give the mean and covariance."""
    first_moments = {f"s{i}": f"x[{i}]" for i in range(dim)}
    return (
        {"n": "1D"}
        | first_moments
        | {f"s{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indices(dim)}
    )


def _sum_moments(dim: int) -> list[Column]:
    return [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in _moment_expressions(dim).items()
    ]


def _consistency_factor(fraction: float, dim: int) -> float:
    """Return the covariance correction for using only the central `fraction` of normal data."""
    return fraction / chi_square.cdf(chi_square.quantile(fraction, dim), dim + 2)


def _estimate_from_moments(moments: DataFrame, dim: int, factor: float) -> DataFrame:
    """Compute `center`, a row-major triangular `whitening` matrix and `log_det` from moment sums.

    The whitening matrix `w` is the inverse of the covariance's Cholesky factor `l`.
    """
    exprs = [f"s{i} / n AS m{i}" for i in range(dim)]
    for i, j in _lower_triangle_indices(dim):
        solved_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        residual = f"{factor}D * (s{i}_{j} / n - m{i} * m{j}){solved_terms}"
        entry = f"sqrt(1 + {residual})" if i == j else f"({residual}) / l{j}_{j}"
        exprs.append(f"{entry} AS l{i}_{j}")
    for i, j in _lower_triangle_indices(dim):
        solved_terms = "".join(f" - l{i}_{k} * w{k}_{j}" for k in range(j, i))
        exprs.append(f"({int(i == j)}{solved_terms}) / l{i}_{i} AS w{i}_{j}")
    return moments.selectExpr("group", "start", *exprs).selectExpr(
        "group",
        "start",
        f"array({', '.join(f'm{i}' for i in range(dim))}) AS center",
        f"array({', '.join(f'w{i}_{j}' for i, j in _lower_triangle_indices(dim))}) AS whitening",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(dim))}) AS log_det",
    )


def squared_mahalanobis_distance(
    point: Column, center: Column, whitening: Column, dim: int
) -> Column:
    """Return the squared Mahalanobis distance between `point` and `center`."""
    whitened = [F.lit(0.0)] * dim
    for index, (i, j) in enumerate(_lower_triangle_indices(dim)):
        whitened[i] += whitening[index] * (point[j] - center[j])
    return sum(F.pow(component, 2) for component in whitened)


def _starts(points: DataFrame, dim: int) -> DataFrame:
    """Return two initial estimates per group: classical, and medians with identity covariance.

    Rounding keeps feature cardinality low, so the medians come from small frequency tables.
    """
    medians = F.array(*(F.median(F.round(F.col("x")[i])) for i in range(dim)))
    stats = materialize(
        points.groupBy("group").agg(medians.alias("medians"), *_sum_moments(dim))
    )
    median_estimates = stats.select(
        "group",
        F.lit("median").alias("start"),
        F.col("medians").alias("center"),
        F.lit([float(i == j) for i, j in _lower_triangle_indices(dim)]).alias(
            "whitening"
        ),
    )
    mean_estimates = _estimate_from_moments(
        stats.withColumn("start", F.lit("mean")), dim, 1.0
    )
    return median_estimates.unionByName(mean_estimates.drop("log_det"))


def _run_concentration_step(scored: DataFrame, dim: int) -> DataFrame:
    """Refit each group on the half of its rows with the smallest `distance`."""
    distance_bin = F.floor(F.log1p("distance") * _NUM_BINS).alias("bin")
    bins = scored.groupBy("group", "start", distance_bin).agg(*_sum_moments(dim))
    group_window = Window.partitionBy("group", "start")
    support_size = F.floor(F.sum("n").over(group_window) / 2) + 1
    preceding_count = F.sum("n").over(group_window.orderBy("bin")) - F.col("n")
    moments = (
        bins.withColumn(
            "part", F.least((support_size - preceding_count) / F.col("n"), F.lit(1.0))
        )
        .where("part > 0")
        .groupBy("group", "start")
        .agg(
            *(
                F.expr(f"sum(part * {name}) AS {name}")
                for name in _moment_expressions(dim)
            )
        )
    )
    return _estimate_from_moments(moments, dim, _consistency_factor(0.5, dim))


def fit_covariances(
    points: DataFrame, dim: int, tolerance: float = 0.02, max_steps: int = 20
) -> DataFrame:
    """Fit a `center` and `whitening` matrix per `group` of points `x` (arrays of length `dim`).

    Iterates until no log-determinant decreases by more than `tolerance`, or `max_steps` is reached.
    Each group's estimate with the lowest determinant is then refitted on all of its inliers.
    """
    distance = squared_mahalanobis_distance(
        F.col("x"), F.col("center"), F.col("whitening"), dim
    )

    def score_points(estimates: DataFrame) -> DataFrame:
        return splittable_join(points, estimates, "group").withColumn(
            "distance", distance
        )

    estimates = materialize(
        _run_concentration_step(score_points(materialize(_starts(points, dim))), dim)
    )
    for _ in range(max_steps):
        previous = estimates.selectExpr("group", "start", "log_det AS before")
        estimates = materialize(_run_concentration_step(score_points(estimates), dim))
        comparison = estimates.join(previous, ["group", "start"])
        if comparison.where(F.col("before") - F.col("log_det") > tolerance).isEmpty():
            break
    best = F.min(F.struct("log_det", "start", "center", "whitening")).alias("best")
    raw_estimates = materialize(
        estimates.groupBy("group").agg(best).select("group", "best.*")
    )
    inliers = score_points(raw_estimates).where(
        F.col("distance") <= chi_square.quantile(_REWEIGHTING_QUANTILE, dim)
    )
    moments = inliers.groupBy("group", "start").agg(*_sum_moments(dim))
    reweighted = _estimate_from_moments(
        moments, dim, _consistency_factor(_REWEIGHTING_QUANTILE, dim)
    )
    return reweighted.select("group", "center", "whitening")
