"""Naive Bayes sentiment classifier for review text.

Training is a single aggregation. The model is a table of token weights, so scoring is a join and
scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numbers import zero_if_null
from tillworks.operators.joins import splittable_join
from tillworks.schema import Tables
from tillworks.sources.scratch import materialize

# Pictographs and scripts written without spaces are tokenized one character at a time.
_SINGLE_CHAR_TOKENS = r"\p{So}\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = (
    rf"[{_SINGLE_CHAR_TOKENS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_SINGLE_CHAR_TOKENS}]]+"
)

# Decimal sums are order-independent, so identical texts get identical scores.
_WEIGHT_TYPE = "decimal(12,9)"


def labelled_reviews(tables: Tables) -> DataFrame:
    """Label reviews with `favourable`: true for 4 or 5 stars, false for 1 to 3, otherwise null."""
    rating = F.col("rating")
    return tables["reviews"].withColumn(
        "favourable", F.when(rating.between(1, 5), rating >= 4)
    )


def _words() -> Column:
    """Split a review into lowercase tokens, deduplicating the title and body separately."""
    texts = (F.lower(F.coalesce(column, F.lit(""))) for column in ("title", "body"))
    return F.concat(
        *(
            F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0))
            for text in texts
        )
    )


def fit_sentiment(reviews: DataFrame) -> dict[str, DataFrame]:
    """Fit the `prior` log odds of a favourable review and the per-token weights in `words`.

    Laplace (add-one) smoothing keeps the model defined even if a class has no examples.
    """
    class_counts = F.expr("count_if(favourable) + 1 AS pro"), F.expr(
        "count_if(!favourable) + 1 AS con"
    )
    tokens = reviews.select("favourable", F.explode(_words()).alias("word"))
    token_counts = materialize(tokens.groupBy("word").agg(*class_counts))
    baseline_odds = token_counts.agg(F.sum("pro") / F.sum("con")).scalar()
    weight = F.log(F.col("pro") / F.col("con") / baseline_odds).cast(_WEIGHT_TYPE)
    return {
        "prior": reviews.agg(*class_counts).selectExpr("ln(pro / con) AS log_odds"),
        "words": token_counts.select("word", weight.alias("weight")),
    }


def score_sentiment(model: Tables, reviews: DataFrame) -> DataFrame:
    """Predict each review's probability of being favourable, or the prior if no token is known."""
    tokens = reviews.select(
        "review_id", "favourable", F.explode_outer(_words()).alias("word")
    )
    log_odds = F.col("evidence") + model["prior"].scalar()
    return (
        splittable_join(tokens, model["words"], "word", "left")
        .groupBy("review_id", "favourable")
        .agg(zero_if_null(F.sum("weight")).cast("double").alias("evidence"))
        .select("review_id", "favourable", (1 / (1 + F.exp(-log_odds))).alias("score"))
    )
