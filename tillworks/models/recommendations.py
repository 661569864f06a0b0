"""Product recommendations based on category affinity and product popularity.

The model assumes that a buyer usually chooses from the whole catalogue, and otherwise from a
category they have bought from before. In both cases, products are weighted by their buyer counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.clock import timestamp_or_now
from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join, hash_repartition
from tillworks.operators.ordering import range_partition
from tillworks.operators.sales import purchases, with_product
from tillworks.schema import Tables
from tillworks.sources.scratch import materialize

# Weight of a buyer's category affinity, tuned on two earlier quarters of the training period.
PERSONALIZATION_WEIGHT = 0.3

# A buyer's category shares are smoothed by adding this many purchases to their total.
PRIOR_PURCHASES = 2

# Rankings are joined in pages of this many products.
PAGE_SIZE = 16

GLOBAL_SCOPE = "all"


def _expand_to_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into two ranking scopes (`shelf`): its category and the global scope."""
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("none"))
    return df.withColumn("shelf", F.explode(F.array(category, F.lit(GLOBAL_SCOPE))))


def _rank_by_popularity(scoped_purchases: DataFrame) -> DataFrame:
    """Return each product's `buyers`, `share` and zero-based rank (`ahead`) within each scope."""
    popularity_df = scoped_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    partitioned = range_partition(
        popularity_df, ["shelf"], [F.desc("buyers"), "product_id"]
    )
    scope_totals_df = partitioned.rows.groupBy("shelf").agg(
        F.sum("buyers").alias("size")
    )
    ranked_df = partitioned.preceding(sums={"ahead": F.lit(1)}).rows.fillna(0, "ahead")
    return splittable_join(ranked_df, scope_totals_df, "shelf").selectExpr(
        "*", f"ahead div {PAGE_SIZE} AS page", "buyers / size AS share"
    )


def _generate_candidates(scoped_purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the top `top_k + n` products for each user and scope in which they bought n products.

    Every user joins to the first pages, so those are materialized separately to allow a broadcast.
    """
    rankings_df = materialize(_rank_by_popularity(scoped_purchases))
    user_scopes_df = scoped_purchases.groupBy("user_id", "shelf").agg(
        F.count("*").alias("owned")
    )
    total_purchased = F.max("owned").over(Window.partitionBy("user_id"))
    affinity = F.when(
        F.col("shelf") != GLOBAL_SCOPE,
        F.col("owned") / (total_purchased + PRIOR_PURCHASES),
    )
    user_scopes_df = hash_repartition(user_scopes_df, "user_id").withColumns(
        {"depth": F.col("owned") + top_k, "taste": affinity}
    )
    first_pages_df = user_scopes_df.join(
        materialize(rankings_df.where("page = 0")), "shelf"
    )
    later_pages_df = (
        user_scopes_df.where(F.col("depth") > PAGE_SIZE)
        .withColumn(
            "page", F.expr(f"explode(sequence(1, (depth - 1) div {PAGE_SIZE}))")
        )
        .join(rankings_df, ["shelf", "page"])
    )
    return first_pages_df.unionByName(later_pages_df).where("ahead < depth")


def recommend_products(
    tables: Tables, train_until: datetime, top_k: int = 10
) -> DataFrame:
    """Recommend `top_k` unpurchased products to each user with a purchase before `train_until`.

    Within a scope, less popular products score lower. A user who bought n products in a scope can
    therefore only be recommended its top `top_k + n`, so pruning the rest keeps the result exact.
    """
    train_df = purchases(tables).where(
        F.col("order_date") < timestamp_or_now(train_until)
    )
    purchased_df = train_df.select("user_id", "product_id").distinct()
    purchased_df = materialize(with_product(purchased_df, tables, "category_id"))
    affinity_score = zero_if_null("taste") * F.col("share")
    popularity_score = F.col("buyers") / max(purchased_df.count(), 1)
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        _generate_candidates(_expand_to_scopes(purchased_df), top_k)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(
                PERSONALIZATION_WEIGHT * affinity_score
                + (1 - PERSONALIZATION_WEIGHT) * popularity_score
            ).alias("score")
        )
        .join(purchased_df, ["user_id", "product_id"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_k)
        .select("user_id", "place", "product_id", "score")
    )
