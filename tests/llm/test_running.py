"""Tests for the text query CLI, recovery from lost shuffle output and balanced sampling."""

from collections import Counter

import pytest

from tests.compare import bag, collect_tuples
from tests.test_lost_executors import losing_shuffle_output
from tillworks.llm import queries
from tillworks.llm.__main__ import main
from tillworks.llm.frames import balanced_sample


@pytest.mark.parametrize("name", ["repeated_bytes_removed", "near_duplicate_classes"])
def test_recomputed_stages_match_cli_output(spark, cluster, landed, output, name):
    main([name, "--data", landed(0.01), "--save", output])
    with losing_shuffle_output(cluster):
        rows = collect_tuples(getattr(queries, name)(cluster, landed(0.01)))
    assert bag(rows) == bag(collect_tuples(spark.read.parquet(output)))


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 2990, 'common', 'rare') AS label", "id AS value"
    )
    label_counts = Counter(
        label for label, _ in collect_tuples(balanced_sample(df, "label", 200))
    )
    assert label_counts["rare"] == 10 and 60 <= label_counts["common"] <= 140
    duplicates_df = df.selectExpr("label", "value % 30 AS value")
    assert set(
        bag(collect_tuples(balanced_sample(duplicates_df, "label", 2000))).values()
    ) == {1}
