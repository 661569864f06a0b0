"""Predict ratings as the global mean plus a product bias and a user bias.

Most users have only one or two reviews, which is too few to learn latent factors but enough to
estimate whether they tend to rate high or low.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join
from tillworks.schema import ENTITIES, Tables
from tillworks.sources.scratch import materialize

LOWEST, HIGHEST = ENTITIES["reviews"].field("rating").bounds

# Biases are shrunk towards zero as if there were this many extra reviews with a zero residual.
PRODUCT_SHRINKAGE = 2.0
USER_SHRINKAGE = 3.0
ALS_ITERATIONS = 3


def valid_reviews(tables: Tables) -> DataFrame:
    """Return reviews with a non-null timestamp and a rating within bounds."""
    return (
        tables["reviews"]
        .where(F.col("rating").between(LOWEST, HIGHEST) & F.isnotnull("created_at"))
        .select(
            "review_id",
            "user_id",
            "product_id",
            F.col("rating").cast("int"),
            "created_at",
        )
    )


def _fit_biases(
    reviews: DataFrame, key: str, shrinkage: float, fixed_biases: DataFrame | None
) -> DataFrame:
    """Fit regularized least-squares biases per `key`, holding the other side's biases fixed."""
    residual = F.col("residual")
    if fixed_biases is not None:
        reviews = splittable_join(reviews, fixed_biases, fixed_biases.columns[0])
        residual -= F.col("bias")
    return reviews.groupBy(key).agg(
        (F.sum(residual) / (F.count("*") + shrinkage)).alias("bias")
    )


def fit_ratings(reviews: DataFrame) -> dict[str, DataFrame]:
    """Fit the model by alternating least squares, and return it as three tables."""
    reviews = materialize(reviews.select("user_id", "product_id", "rating"))
    global_mean = reviews.agg(F.avg("rating")).first()[0] or (LOWEST + HIGHEST) / 2
    reviews = reviews.withColumn("residual", F.col("rating") - global_mean)
    user_biases_df = None
    for _ in range(ALS_ITERATIONS):
        product_biases_df = _fit_biases(
            reviews, "product_id", PRODUCT_SHRINKAGE, user_biases_df
        )
        user_biases_df = _fit_biases(
            reviews, "user_id", USER_SHRINKAGE, product_biases_df
        )
    user_biases_df = materialize(user_biases_df)
    return {
        "mean_rating": reviews.sparkSession.range(1).select(
            F.lit(global_mean).alias("mean")
        ),
        "product_biases": _fit_biases(
            reviews, "product_id", PRODUCT_SHRINKAGE, user_biases_df
        ),
        "user_biases": user_biases_df,
    }


def predict_ratings(model: Tables, pairs: DataFrame) -> DataFrame:
    """Add the `predicted` rating to each (user_id, product_id) row. Unseen ids have zero bias."""
    estimate = (
        model["mean_rating"].first().mean
        + zero_if_null("of_product")
        + zero_if_null("of_user")
    )
    predicted = F.least(F.greatest(estimate, F.lit(LOWEST)), F.lit(HIGHEST))
    return (
        pairs.join(
            model["product_biases"].toDF("product_id", "of_product"),
            "product_id",
            "left",
        )
        .join(model["user_biases"].toDF("user_id", "of_user"), "user_id", "left")
        .select(*pairs.columns, predicted.alias("predicted"))
    )
