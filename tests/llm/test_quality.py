"""Tests for exact text statistics, robust covariance estimation and plans free of Python UDFs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import bag, collect_dicts, create_df, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillworks.llm import chi_square, queries
from tillworks.llm.crosscheck import statement
from tillworks.llm.quality import flag_outliers, text_statistics
from tillworks.llm.robust_covariance import fit_covariances

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts_of(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [row[1] for row in make_edge_case_rows()] + [
        "a " * 8,
        "a " * 9,
        "l\n \n \nl\nl \nl\r\nl",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=num_words))
        for num_words in range(5, 90)
    ]
    actual = collect_tuples(
        text_statistics(documents(spark, list(enumerate(texts)))).select(COUNT_COLUMNS)
    )
    assert actual == list(map(counts_of, texts))


def fit_reference_covariance(points):
    """Return the center and covariance from a NumPy reference estimator with exact half-samples."""

    def fit(subset, support_fraction):
        consistency_factor = support_fraction / chi_square.cdf(
            chi_square.quantile(support_fraction, 3), 5
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(3)

    def squared_mahalanobis(center, covariance):
        return ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(
            axis=1
        )

    estimate = np.median(points, axis=0), np.eye(3)
    for _ in range(50):
        estimate = fit(
            points[np.argsort(squared_mahalanobis(*estimate))[: len(points) // 2 + 1]],
            0.5,
        )
    return fit(
        points[squared_mahalanobis(*estimate) <= chi_square.quantile(0.975, 3)], 0.975
    )


def test_covariance_estimate_is_robust_to_one_third_outliers(cluster):
    rng = np.random.default_rng(2)
    covariance = np.array([[100, 90, 0], [90, 100, 0], [0, 0, 25]])
    inliers = rng.multivariate_normal([5, -5, 50], covariance, 3000)
    # Multivariate outliers: each coordinate is in the normal range, but their combination is not.
    outliers = rng.normal([25, -25, 50], 6, (1500, 3))
    rows = [("mixed", point) for point in [*inliers.tolist(), *outliers.tolist()]]
    points_df = create_df(
        cluster, [*rows, ("lone", [1.0, 2.0, 3.0])], "group string, x array<double>"
    )
    estimates = {
        group: params
        for group, *params in collect_tuples(fit_covariances(points_df, 3))
    }
    assert estimates["lone"] == [[1, 2, 3], [1, 0, 1, 0, 0, 1]]
    whitening = np.zeros((3, 3))
    center, whitening[np.tril_indices(3)] = estimates["mixed"]
    assert center == pytest.approx([5, -5, 50], abs=0.7)
    assert (np.linalg.norm((outliers - center) @ whitening.T, axis=1) > 4).mean() > 0.99
    reference_center, reference_covariance = fit_reference_covariance(
        np.vstack([inliers, outliers])
    )
    assert center == pytest.approx(reference_center, abs=0.05)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        reference_covariance, abs=1
    )


def test_flags_outliers_per_group(spark, capsys):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(30, 400)), "north", "web")
        for doc_id in range(40)
    ]
    rows += [
        (doc_id, generate_text(rng, 80).replace(" ", " | "), None, "tables")
        for doc_id in range(40, 60)
    ]
    outlier_texts = [
        generate_text(rng, 80).replace(" ", " | "),
        generate_text(rng, 80).upper(),
        "1984 " * 3 + "x" * 900,
    ]
    rows += [
        (60 + i, f"{text} {generate_text(rng, 20)}", "north", "web")
        for i, text in enumerate(outlier_texts)
    ]
    statistics_df = text_statistics(documents(spark, rows + make_edge_case_rows()))
    flagged_df = flag_outliers(statistics_df)
    results = collect_dicts(flagged_df)
    assert len(results) == len(rows + make_edge_case_rows())
    outlier_ids = {
        row["doc_id"] for row in results if not row["kept"] and not row["base_failed"]
    }
    assert outlier_ids == {60, 61, 62}
    for row in results:
        num_words, *_, num_repeated = counts_of(row["text"])
        assert row["base_failed"] == (
            num_words < 20 or 100 * num_repeated > 30 * num_words
        )
        assert not row["base_failed"] or (row["kept"], row["distance"]) == (False, None)
    output_columns = [
        *COUNT_COLUMNS,
        "n_capitals",
        "n_non_letters",
        "base_failed",
        "distance",
        "kept",
    ]
    assert_columns_preserved(results, output_columns)
    statistics_df.explain()
    flagged_df.explain()
    assert not re.findall("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_produces_no_outliers(spark):
    assert not collect_dicts(flag_outliers(text_statistics(documents(spark, []))))


def test_query_matches_crosscheck_sql_and_quality_labels(spark, landed):
    actual = collect_tuples(queries.quality_outliers(spark, landed(0.01)))
    expected = query_corpus(landed(0.01), statement("text_statistics"))
    assert bag(row[:6] for row in actual) == bag(expected)
    labels = dict(query_corpus(landed(0.01), "SELECT doc_id, quality FROM labels"))
    confusion_matrix = Counter(
        (labels.get(row[0]), row[7]) for row in actual if not row[6]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
