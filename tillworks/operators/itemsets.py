"""Exact frequent itemset mining for baskets of any size.

Baskets are given as distinct (order_id, product_id) rows. Pair generation is quadratic in basket
size, and nearly all pairs in a very wide basket occur nowhere else. Each product is therefore
excluded from pair generation in its *home* basket, the largest wide basket that contains it. Among
the baskets that contain a pair, at most one is the home of either product, so a pair that occurs
twice is still generated and a single lookup completes its count. The largest basket generates no
pairs, and the second largest generates pairs only where the two overlap.

Identical baskets can be merged into one with a `weight`. A merged basket is never a home basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import splittable_join, union_all
from tillworks.sources.scratch import materialize

# Baskets with more products than this are wide. Their self-join is salted into tiles.
WIDE_BASKET_THRESHOLD = 32
MAX_TILES = 1024

PAIR_COLUMNS = ["product_a", "product_b"]


def _wide_basket_members(basket_items: DataFrame, wide_basket: int) -> DataFrame:
    basket_sizes = basket_items.groupBy("order_id").agg(F.count("*").alias("size"))
    wide_baskets = materialize(basket_sizes.where(F.col("size") > wide_basket))
    num_tiles = F.least(F.ceil(F.col("size") / wide_basket), F.lit(MAX_TILES))
    return materialize(
        basket_items.join(wide_baskets, "order_id").withColumn(
            "tiles", num_tiles.cast("int")
        )
    )


def _pair_occurrences(basket_items: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Generate product pairs per basket, excluding each product from its home basket.

    `home_id` is the only skipped basket that could contain the pair. It does so if it also contains
    the product in `home_lacks`.
    """
    largest_basket = F.max(F.struct("size", "order_id")).alias("home")
    home_baskets = (
        wide_items.where("weight = 1").groupBy("product_id").agg(largest_basket)
    )
    pairable_items = materialize(
        splittable_join(basket_items, home_baskets, "product_id", "left")
        .where(~F.col("order_id").eqNullSafe(F.col("home.order_id")))
        .transform(
            splittable_join,
            wide_items.select("order_id", "tiles").distinct(),
            "order_id",
            "left",
        )
        .fillna(1, "tiles")
    )
    left_df = pairable_items.select(
        "order_id",
        "weight",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.col("product_id").alias("product_a"),
        F.col("home").alias("home_a"),
    )
    right_df = pairable_items.select(
        "order_id",
        F.pmod(F.hash("product_id"), "tiles").alias("tile"),
        F.col("product_id").alias("product_b"),
        F.col("home").alias("home_b"),
    )
    return (
        left_df.join(right_df, ["order_id", "tile"])
        .where("product_a < product_b")
        .selectExpr(
            "order_id",
            "weight",
            *PAIR_COLUMNS,
            "CASE WHEN home_a <= home_b THEN home_a.order_id"
            " WHEN home_b < home_a THEN home_b.order_id END AS home_id",
            "IF(home_a <= home_b, product_b, product_a) AS home_lacks",
        )
    )


def _count_pairs(
    occurrences: DataFrame, wide_items: DataFrame, min_support: int
) -> DataFrame:
    """Return pairs that meet `min_support`. `home_id` is null unless that basket has the pair."""
    if min_support < 2:
        raise ValueError("a pair has to be shared by at least 2 baskets")
    home_lookup = wide_items.selectExpr(
        "order_id AS home_id", "product_id AS home_lacks", "1 AS at_home"
    )
    return (
        occurrences.groupBy(*PAIR_COLUMNS, "home_id", "home_lacks")
        .agg(F.sum("weight").alias("count"))
        .where(F.col("count") + F.isnotnull("home_id").cast("int") >= min_support)
        .join(home_lookup, ["home_id", "home_lacks"], "left")
        .selectExpr(
            *PAIR_COLUMNS,
            "count + coalesce(at_home, 0) AS baskets",
            "IF(at_home = 1, home_id, NULL) AS home_id",
        )
        .where(F.col("baskets") >= min_support)
    )


def frequent_pairs(
    basket_items: DataFrame, min_support: int, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return pairs (product_a < product_b) in at least `min_support` baskets, with their counts."""
    basket_items = basket_items.withColumn("weight", F.lit(1))
    wide_items = _wide_basket_members(basket_items, wide_basket)
    return _count_pairs(
        _pair_occurrences(basket_items, wide_items), wide_items, min_support
    ).drop("home_id")


def product_supports(basket_items: DataFrame) -> DataFrame:
    """Count the baskets that contain each product."""
    return basket_items.groupBy("product_id").agg(F.count("*").alias("support"))


def with_supports(pairs: DataFrame, supports: DataFrame) -> DataFrame:
    """Add the support counts of each pair's products as `support_a` and `support_b`."""
    for side in "ab":
        product_col = f"product_{side}"
        pairs = splittable_join(
            pairs, supports.toDF(product_col, f"support_{side}"), product_col
        )
    return pairs


def _merge_identical_baskets(
    df: DataFrame, item_col: str, *group_keys: str
) -> DataFrame:
    """Deduplicate baskets with identical items within each group, summing their weights.

    Itemsets are compared by a 128-bit hash to avoid collecting them into arrays.
    """
    digests = [
        F.bit_xor(F.xxhash64(F.lit(half), item_col)).alias(half)
        for half in ("low", "high")
    ]
    merged_baskets = (
        df.groupBy("order_id", "weight", *group_keys)
        .agg(*digests)
        .groupBy("low", "high", *group_keys)
        .agg(F.min("order_id").alias("order_id"), F.sum("weight").alias("weight"))
        .drop("low", "high")
    )
    return materialize(
        splittable_join(df.drop("weight"), merged_baskets, ["order_id", *group_keys])
    )


def _frequent_pairs_by_basket(
    basket_items: DataFrame, min_support: int, wide_basket: int
) -> DataFrame:
    """Return each basket's frequent pairs as `prefix` (an array of the rarer item) and `last`."""
    supports = materialize(
        product_supports(basket_items).where(F.col("support") >= min_support)
    )
    basket_items = materialize(basket_items.join(supports, "product_id", "left_semi"))
    basket_items = _merge_identical_baskets(
        basket_items.withColumn("weight", F.lit(1)), "product_id"
    )
    wide_items = _wide_basket_members(basket_items, wide_basket)
    occurrences = _pair_occurrences(basket_items, wide_items)
    pairs = materialize(
        with_supports(_count_pairs(occurrences, wide_items, min_support), supports)
    )
    home_pairs = pairs.where("home_id IS NOT NULL").withColumnRenamed(
        "home_id", "order_id"
    )
    non_home_pairs = occurrences.select("order_id", "weight", *PAIR_COLUMNS).join(
        pairs, PAIR_COLUMNS
    )
    return union_all([non_home_pairs, home_pairs]).selectExpr(
        "order_id",
        "coalesce(weight, 1) AS weight",
        "array(IF(support_a <= support_b, product_a, product_b)) AS prefix",
        "IF(support_a <= support_b, product_b, product_a) AS last",
        "baskets",
    )


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, wide_basket: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return itemsets of size 2 or more in at least `min_support` baskets, as sorted `products`.

    Itemsets grow one product per level by joining two frequent itemsets from the same basket that
    differ only in their last product. Each itemset starts with its lowest-support product, which
    is in few frequent pairs, so the work per basket depends on the frequent itemsets rather than on
    basket size. Baskets with the same candidate extensions are merged, so the cost of a product
    bundle does not grow with its sales volume.
    """
    levels = [
        materialize(_frequent_pairs_by_basket(basket_items, min_support, wide_basket))
    ]
    while not levels[-1].isEmpty():
        basket_itemsets = _merge_identical_baskets(
            levels[-1].drop("baskets"), "last", "prefix"
        )
        extensions = basket_itemsets.withColumnRenamed("last", "next")
        candidates = (
            basket_itemsets.join(extensions, ["order_id", "weight", "prefix"])
            .where("last < next")
            .withColumns(
                {
                    "prefix": F.array_append("prefix", F.col("last")),
                    "last": F.col("next"),
                }
            )
            .drop("next")
        )
        support_counts = candidates.groupBy("prefix", "last").agg(
            F.sum("weight").alias("baskets")
        )
        frequent_df = support_counts.where(F.col("baskets") >= min_support)
        levels.append(
            materialize(splittable_join(candidates, frequent_df, ["prefix", "last"]))
        )
    itemsets = union_all(levels).select("prefix", "last", "baskets").distinct()
    return itemsets.selectExpr(
        "sort_array(array_append(prefix, last)) AS products", "baskets"
    )
