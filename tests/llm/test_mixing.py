"""Tests for source mixing: weighted targets, upsampling caps and resampling accuracy."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import bag, collect_dicts, create_df, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.mixing import assign_round_robin_weights, explode_copies, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(cluster):
    sources = ["", "Z", "a10", "a2", "\uffff", "😀", None]
    docs = documents(cluster, [(1, "", None, source) for source in sources[::-1] * 2])
    assert dict(collect_tuples(assign_round_robin_weights(docs))) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3, 1])
    )


def test_redistributes_excess_from_capped_sources(spark):
    # Of 1,000 words, "a" is capped at 30. That pushes "b" from 250 past its 300 cap, leaving 670.
    sizes = {"a": 10, "b": 100, "c": 400, None: 480, "empty": 0, "unweighted": 10}
    docs = documents(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights = [("a", 2), ("b", 2), ("c", 1), (None, 3), ("empty", 5), ("absent", 9)]
    plan_df = plan_mix(docs, create_df(spark, weights, WEIGHTS_SCHEMA))
    expected = {"a": 30, "b": 300, "c": 167.5, None: 502.5, "empty": 0, "unweighted": 0}
    assert dict(collect_tuples(plan_df.select("source", "target"))) == pytest.approx(
        expected
    )


def test_copies_match_sampling_rates_regardless_of_partitioning(spark, cluster):
    rng = random.Random(1)
    sources = rng.choices(["hot", "mid", "rare"], [70, 25, 5], k=12_000)
    rows = [
        (doc_id, "w " * rng.randint(1, 9), None, source)
        for doc_id, source in enumerate(sources)
    ]

    def collect_mix(docs, seed=0):
        plan_df = plan_mix(docs, assign_round_robin_weights(docs), seed=seed)
        columns = ["doc_id", "copy", "source", "size", "source_size", "target"]
        return collect_tuples(explode_copies(plan_df).select(columns))

    copies = collect_mix(documents(spark, rows))
    target_ratios = Counter()
    assert bag(copies) == bag(
        collect_mix(documents(cluster, rows[::-1]).repartition(3))
    )
    assert bag(copies) != bag(collect_mix(documents(spark, rows), seed=1))
    counts = Counter(row[0] for row in copies)
    for doc_id, copy, source, size, source_size, target in copies:
        assert copy <= counts[doc_id] and abs(counts[doc_id] - target / source_size) < 1
        target_ratios[source] += size / target
    assert target_ratios == pytest.approx({"hot": 1, "mid": 1, "rare": 1}, rel=0.05)


def test_small_sources_approximate_targets_without_length_bias(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "w " * rng.randint(1, 200), None, f"s{doc_id % 60}")
        for doc_id in range(2400)
    ]
    docs = documents(spark, rows)
    weights = assign_round_robin_weights(docs)

    def max_relative_error(plan_df):
        ratios_df = plan_df.groupBy("source").agg(F.expr("sum(size * copies / target)"))
        return max(abs(ratio - 1) for _, ratio in collect_tuples(ratios_df))

    plan_df = plan_mix(docs, weights)
    assert (
        max_relative_error(plan_df)
        < 0.04
        < 0.15
        < max_relative_error(plan_mix(docs, weights, trials=1))
    )
    by_length = plan_df.groupBy(F.col("size") > 100)
    bias = collect_tuples(by_length.agg(F.expr("avg(copies - target / source_size)")))
    assert dict(bias) == pytest.approx({False: 0, True: 0}, abs=0.03)
    with pytest.raises(ValueError, match="trial"):
        plan_mix(docs, weights, trials=0)


def test_plan_handles_edge_case_rows(cluster):
    docs = documents(cluster, make_edge_case_rows())
    results = collect_dicts(plan_mix(docs, assign_round_robin_weights(docs)))
    expected = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert bag((row["doc_id"], row["size"]) for row in results) == bag(expected)
    assert all(0 <= row["copies"] <= 3 for row in results)
    assert_columns_preserved(results, ["size", "source_size", "target", "copies"])


@pytest.mark.parametrize("rows", [[], [(1, None, None, "web")]])
def test_corpus_without_words_produces_no_copies(spark, rows):
    docs = documents(spark, rows)
    assert not collect_dicts(
        explode_copies(plan_mix(docs, assign_round_robin_weights(docs)))
    )


def test_query_allocates_total_word_count_across_sources(spark, landed):
    rows_by_source = defaultdict(list)
    for row in collect_dicts(queries.source_mix(spark, landed(0.01))):
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    texts = query_corpus(landed(0.01), "SELECT text FROM documents")
    total_words = sum(len(split_words(text)) for text, in texts)
    assert sum(target for *_, target in rows_by_source) == pytest.approx(total_words)
    for (_, source_size, target), rows in rows_by_source.items():
        assert sum(doc["size"] for doc in rows) == source_size
        max_stddev = math.hypot(*(doc["size"] for doc in rows)) / 2
        assert sum(doc["taken"] for doc in rows) == pytest.approx(
            target, abs=4 * max_stddev
        )
