"""K-means segmentation of buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillworks.analytics.customers import aggregate_buyer_orders
from tillworks.functions.clock import timestamp_or_now, utc_day
from tillworks.functions.numbers import money
from tillworks.schema import Tables
from tillworks.session import run_concurrently

RFM_FEATURES = ("days_since_order", "orders_count", "spent")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)


def buyer_features(tables: Tables, as_of: datetime | None) -> DataFrame:
    """Compute each buyer's RFM features, clipped to a minimum of 0."""
    recency_days = F.datediff(
        utc_day(timestamp_or_now(as_of)), utc_day("last_order_at")
    )
    return aggregate_buyer_orders(tables).select(
        "user_id",
        F.greatest(recency_days, F.lit(0)).alias("days_since_order"),
        "orders_count",
        money(F.greatest("spent", F.lit(0))).alias("spent"),
    )


def _standardize_features(scaling: Row) -> Column:
    """Return the standardized log features as an array. Zero-variance features map to 0."""
    return F.array(
        [
            (F.log1p(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                RFM_FEATURES, scaling.means, scaling.spreads
            )
        ]
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the lowest-cost centroids, or the distinct points if at most `num_segments` exist."""
    distinct_rows = points.distinct().take(num_segments + 1)
    if len(distinct_rows) <= num_segments:
        return sorted(row.point for row in distinct_rows) or [[0.0] * len(RFM_FEATURES)]
    vectors_df = points.select(array_to_vector(F.col("point")).alias("features"))
    estimators = [KMeans(k=num_segments, seed=seed, tol=0.01) for seed in SEEDS]
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(vectors_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def fit_segments(buyers: DataFrame, num_segments: int = 5) -> dict[str, DataFrame]:
    """Fit scaling parameters and centroids as two tables. Segment 1 has the most recent buyers."""
    single_row_df = buyers.sparkSession.range(1)
    stddevs = [
        F.when(F.min(feature) < F.max(feature), F.stddev_pop(F.log1p(feature)))
        for feature in RFM_FEATURES
    ]
    scaling = buyers.agg(
        F.array([F.avg(F.log1p(feature)) for feature in RFM_FEATURES]).alias("means"),
        F.array(stddevs).alias("spreads"),
    ).first()
    centroids = _fit_centroids(
        buyers.select(_standardize_features(scaling).alias("point")), num_segments
    )
    return {
        "scaling": single_row_df.select(
            F.lit(list(RFM_FEATURES)).alias("measures"),
            F.lit(scaling.means).cast("array<double>").alias("means"),
            F.lit(scaling.spreads).cast("array<double>").alias("spreads"),
        ),
        "centres": single_row_df.select(F.posexplode(F.lit(centroids))).selectExpr(
            "pos + 1 AS segment", "col AS centre"
        ),
    }


def assign_segments(model: Tables, buyers: DataFrame) -> DataFrame:
    """Assign each buyer to the `segment` with the nearest centroid."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in model["centres"].collect()
    ]
    scaled_df = buyers.withColumn(
        "point", _standardize_features(model["scaling"].first())
    )
    return scaled_df.withColumn(
        "segment", F.array_min(F.array(distances)).segment
    ).drop("point")
