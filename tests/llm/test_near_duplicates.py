"""Tests that MinHash estimates weighted Jaccard similarity and clusters match brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.compare import bag, collect_dicts, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillworks.llm import near_duplicates, queries
from tillworks.llm.arrays import sizes_to_offsets, mix64
from tillworks.llm.bag_minhash import Bags, compute_minhash_signatures
from tillworks.llm.near_duplicates import drop_near_duplicates, label_near_duplicates


def make_bags(*weights):
    """Build one multiset per weight vector, where the i-th weight is the count of element i."""
    hashes = [
        np.repeat(mix64(np.arange(len(counts), dtype=np.uint64)), counts)
        for counts in weights
    ]
    return Bags(
        np.concatenate(list(map(np.sort, hashes))),
        sizes_to_offsets(list(map(len, hashes))),
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [2]),
        ([5], [7]),
        ([3, 20, 0], [30, 7, 1]),
        ([1000, 1], [777, 300]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([4, 0], [0, 4]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    num_hashes = 20_000
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    signature_a, signature_b = compute_minhash_signatures(
        make_bags(first, second), num_hashes
    )
    stddev = (similarity * (1 - similarity) / num_hashes) ** 0.5
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity, abs=4 * stddev
    )


def test_union_signature_is_elementwise_minimum():
    weights = (
        np.random.default_rng(1).integers(0, 40, (60, 6)) + np.eye(6, dtype=int)[0]
    )
    signatures = np.vstack(
        [compute_minhash_signatures(make_bags(counts), 64) for counts in weights]
    )
    union_signatures = compute_minhash_signatures(
        make_bags(*np.maximum(weights[:30], weights[30:])), 64
    )
    assert np.array_equal(
        union_signatures, np.minimum(signatures[:30], signatures[30:])
    )


def brute_force_clusters(rows):
    """Compare all pairs and return (ID, lowest ID in cluster) per row, plus the cluster count."""
    shingles = []
    for words in (split_words(row[1]) for row in rows):
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingles.append(
            {(shingle, i) for shingle, count in counts.items() for i in range(count)}
        )
    labels = np.arange(len(rows))
    for (a, shingles_a), (b, shingles_b) in itertools.combinations(
        enumerate(shingles), 2
    ):
        overlap = len(shingles_a & shingles_b)
        if 5 * overlap >= 4 * (len(shingles_a) + len(shingles_b) - overlap):
            labels[labels == labels[a]] = labels[b]
    ids = np.array([row[0] for row in rows])
    min_ids = [
        min(set(ids[labels == label]) - {None}, default=None) for label in labels
    ]
    return list(zip(ids, min_ids)), len(set(labels))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build edge cases, an edit chain, clusters near the threshold and texts sharing a passage."""
    rng = random.Random(7)
    chain = [generate_text(rng, 150)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([2, 3, 3, 4])))
    base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 10) + " "
    texts = [
        *chain,
        base,
        base,
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(50)),
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(30)]
    texts += [line * 3, line * 20, line * 22]
    threshold_words = generate_text(rng, 104).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    return [*make_edge_case_rows(1000), *zip(rng.sample(range(500), len(texts)), texts)]


def test_clusters_match_brute_force(cluster):
    rows = make_near_duplicate_rows()
    results = collect_dicts(
        label_near_duplicates(documents(cluster, rows), block_shingles=500)
    )
    assert bag((row["doc_id"], row["class_id"]) for row in results) == bag(
        brute_force_clusters(rows)[0]
    )
    assert_columns_preserved(results, ["class_id", "is_first"])


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    deduplicated = collect_dicts(drop_near_duplicates(documents(spark, rows)))
    assignments, num_clusters = brute_force_clusters(rows)
    assert len(deduplicated) == num_clusters
    assert {row["doc_id"] for row in deduplicated} == {
        class_id for _, class_id in assignments
    }
    assert_columns_preserved(deduplicated, [])


def test_resolves_large_groups_without_pairwise_comparison(spark, monkeypatch):
    def checked_remaining_links(
        members_df, *args, original=near_duplicates._remaining_links
    ):
        assert members_df.where("label != arena").isEmpty()
        return original(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_links", checked_remaining_links)
    rng = random.Random(8)
    duplicate, base, passage = (generate_text(rng, 120) for _ in range(3))
    texts = [duplicate] * 700 + [apply_random_edits(rng, base, 1) for _ in range(700)]
    texts += [f"{passage} {generate_text(rng, 50)}" for _ in range(700)]
    labelled_df = label_near_duplicates(documents(spark, list(enumerate(texts))))
    expected = [0] * 700 + [700] * 700 + list(range(1400, 2100))
    assert sorted(collect_tuples(labelled_df.select("doc_id", "class_id"))) == list(
        enumerate(expected)
    )


def test_empty_input_produces_no_clusters(spark):
    assert not collect_dicts(label_near_duplicates(documents(spark, [])))


def test_query_matches_brute_force(spark, landed):
    expected, _ = brute_force_clusters(
        query_corpus(landed(0.001), "SELECT doc_id, text FROM documents")
    )
    actual = collect_tuples(queries.near_duplicate_classes(spark, landed(0.001)))
    assert bag(actual) == bag(
        (doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected
    )
