"""Predict order cancellations and refunds with logistic regression.

Features use only information available when the order is placed.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import is_one_of
from tillworks.operators.children import first_where, summarize_children
from tillworks.schema import PAYMENT_METHODS, Tables

LOST_STATUSES = ("Cancelled", "Refunded")
NON_FEATURE_COLUMNS = ("order_id", "order_date", "lost")
INTERCEPT = "intercept"
REGULARIZATION = 0.01


def _log_scale(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def _indicator(condition: Column) -> Column:
    return condition.eqNullSafe(True).cast("double")


def order_features(tables: Tables) -> DataFrame:
    """Build features and the `lost` label for each dated order. Open orders have a null label."""
    line_stats_df = (
        tables["order_items"]
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"), F.max("unit_price").alias("dearest"))
    )
    is_lost = F.when(is_one_of("status", LOST_STATUSES), True)
    first_payment = first_where(lambda payment: F.lit(True))
    return (
        summarize_children(
            tables, "payments", ["payment_method"], first_payment=first_payment
        )
        .where("order_date IS NOT NULL")
        .withColumn("method", F.col("first_payment.payment_method"))
        .join(line_stats_df, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            is_lost.when(is_one_of("status", ["Delivered"]), False).alias("lost"),
            _log_scale("total_amount").alias("log_total"),
            _log_scale("lines").alias("log_lines"),
            _log_scale("dearest").alias("log_dearest_item"),
            _indicator(F.col("total_amount") <= 0).alias("no_total"),
            _indicator(F.col("shipping_amount") > 0).alias("pays_shipping"),
            _indicator(F.isnull("user_id")).alias("no_user"),
            _indicator(F.isnull("address_id")).alias("no_address"),
            *(
                _indicator(is_one_of("method", [method])).alias(f"by_{method.lower()}")
                for method in PAYMENT_METHODS
            ),
        )
    )


def fit_order_loss(orders: DataFrame) -> dict[str, DataFrame]:
    """Fit the model on closed orders from `order_features`, and return its weights as a table.

    Unless both classes are present, falls back to an intercept-only model of the smoothed loss rate.
    """
    feature_cols = [
        column for column in orders.columns if column not in NON_FEATURE_COLUMNS
    ]
    num_lost, num_delivered = orders.agg(
        F.count_if("lost"), F.count_if(~F.col("lost"))
    ).first()
    weights = {INTERCEPT: math.log((num_lost + 1) / (num_delivered + 1))}
    if num_lost and num_delivered:
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(orders)
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
            train_df.select("features", F.col("lost").cast("double").alias("label"))
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients.tolist())),
        }
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    single_row_df = orders.sparkSession.range(1)
    return {
        "weights": single_row_df.select(
            F.explode(weight_map).alias("feature", "weight")
        )
    }


def predict_order_loss(model: Tables, orders: DataFrame) -> DataFrame:
    """Return each order's predicted loss probability, `risk`, with its actual `lost` label."""
    weights = dict(model["weights"].collect())
    intercept = F.lit(weights.pop(INTERCEPT))
    log_odds = sum(
        (F.col(feature) * weight for feature, weight in weights.items()), intercept
    )
    return orders.select("order_id", "lost", (1 / (1 + F.exp(-log_odds))).alias("risk"))
