"""Test that sentiment scores rank held-out reviews and depend only on text. Texts are synthetic."""

import pytest

from tests.compare import collect_tuples
from tests.shops import NOW, ago
from tillworks.models.queries import review_sentiment


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_holdout_auc_meets_threshold(spark, landed, scale, record_property):
    predictions = review_sentiment(spark, landed(scale)).dropna().toArrow().to_pandas()
    num_pos = predictions.favourable.sum()
    num_neg = (~predictions.favourable).sum()
    u_statistic = (
        predictions.score.rank()[predictions.favourable].sum()
        - num_pos * (num_pos + 1) / 2
    )
    record_property("area_under_curve", u_statistic / (num_pos * num_neg))
    assert u_statistic / (num_pos * num_neg) >= 0.92


def test_scores_depend_only_on_review_text(cluster, make_landing):
    training_time = ago(days=200)
    reviews = [
        (5, "Lovely", "很好 👍", training_time),
        (1, "Broken", "很差 👎", training_time),
        (1, "LOVELY", None, NOW),
        (5, "lovely", "", None),
        (0, None, None, training_time),
        (None, "unseen", "x" * 100_000, NOW),
        (4, None, "filler " * 20_000 + "太差了", NOW),
        (3, "👍", None, NOW),
    ]
    landing = make_landing(
        reviews=[(key, 1, 1, *review) for key, review in enumerate(reviews)]
    )
    keys, labels, scores = zip(
        *sorted(collect_tuples(review_sentiment(cluster, landing)))
    )
    assert keys == (2, 3, 4, 5, 6, 7)
    assert labels == (False, True, None, None, True, False)
    assert scores == pytest.approx((2 / 3, 2 / 3, 1 / 2, 1 / 2, 1 / 3, 2 / 3))
    assert scores[0] == scores[1]


def test_score_is_neutral_without_training_data(spark, make_landing):
    landing = make_landing(reviews=[(1, 1, 1, 5, "fine", None, NOW)])
    assert collect_tuples(review_sentiment(spark, landing)) == [(1, True, 0.5)]
