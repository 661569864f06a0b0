"""Entry points that train each model on data before a cutoff and apply it to the holdout period.

Models are saved to `output`, which defaults to a new folder in shared storage, and predictions are
made from the saved tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.clock import LANDING_TIME, timestamp_or_now
from tillworks.models import (
    demand,
    order_loss,
    ratings,
    recommendations,
    segments,
    sentiment,
)
from tillworks.sources.dataset import open_dataset, save_tables
from tillworks.sources.scratch import materialize, resolve_output_folder

# Hold out the last three months and the last four full weeks before the landing snapshot.
TRAIN_UNTIL = datetime(2025, 6, 1, tzinfo=timezone.utc)
FORECAST_FROM = date(2025, 8, 3)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Save and return the top ten product recommendations for each buyer."""
    recommendations_df = recommendations.recommend_products(
        open_dataset(spark, data_dir), train_until
    )
    return save_tables(
        resolve_output_folder(spark, output), suggestions=recommendations_df
    )["suggestions"]


def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Return the predicted and actual rating of each review created at or after the cutoff."""
    reviews_df = ratings.valid_reviews(open_dataset(spark, data_dir))
    is_train = F.col("created_at") < timestamp_or_now(train_until)
    model = save_tables(
        resolve_output_folder(spark, output),
        **ratings.fit_ratings(reviews_df.where(is_train)),
    )
    return ratings.predict_ratings(
        model, reviews_df.where(~is_train).drop("created_at")
    )


def review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Predict the probability of positive sentiment from the text of each non-training review."""
    reviews_df = sentiment.labelled_reviews(open_dataset(spark, data_dir))
    is_before_cutoff = (F.col("created_at") < timestamp_or_now(train_until)).eqNullSafe(
        True
    )
    is_train = is_before_cutoff & F.isnotnull("favourable")
    model_tables = sentiment.fit_sentiment(reviews_df.where(is_train))
    model = save_tables(resolve_output_folder(spark, output), **model_tables)
    return sentiment.score_sentiment(model, reviews_df.where(~is_train))


def predict_order_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Return the predicted risk and actual outcome of each closed order at or after the cutoff."""
    orders_df = order_loss.order_features(open_dataset(spark, data_dir))
    closed_df = materialize(orders_df.where("lost IS NOT NULL"))
    is_train = F.col("order_date") < timestamp_or_now(train_until)
    model_tables = order_loss.fit_order_loss(closed_df.where(is_train))
    model = save_tables(resolve_output_folder(spark, output), **model_tables)
    return order_loss.predict_order_loss(model, closed_df.where(~is_train))


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = LANDING_TIME,
) -> DataFrame:
    """Compute each buyer's recency, frequency and spend, and assign one of five segments."""
    buyers_df = materialize(
        segments.buyer_features(open_dataset(spark, data_dir), as_of)
    )
    model = save_tables(
        resolve_output_folder(spark, output), **segments.fit_segments(buyers_df)
    )
    return segments.assign_segments(model, buyers_df)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual daily units per category over a four-week horizon."""
    return demand.forecast_category_demand(open_dataset(spark, data_dir), start)
