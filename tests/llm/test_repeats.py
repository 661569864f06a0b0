"""Both suffix indexes match a brute-force deduplication that tracks all earlier windows."""

import itertools
import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import bag, collect_dicts, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillworks.llm import queries
from tillworks.llm.anchors import find_anchor_runs
from tillworks.llm.arrays import ByteTokens
from tillworks.llm.crosscheck import statement
from tillworks.llm.repeats import MatchStrategy, remove_repeats
from tillworks.llm.suffix_arrays import remove_repeated_bytes, find_tied_suffixes
from tillworks.llm.suffix_trees import NO_NODE, SuffixTree, remove_repeated_words


def bytes_of(text):
    return (text or "").encode()


def brute_force_remove_repeats(sequences, window):
    """Yield the size, removed ranges and remaining tokens of each token sequence, in order."""
    seen = set()
    for tokens in sequences:
        is_removed = np.zeros(len(tokens), bool)
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            if ngram in seen:
                is_removed[start : start + window] = True
            seen.add(ngram)
        ranges = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield len(tokens), ranges, list(itertools.compress(tokens, ~is_removed))


def make_repeated_passage_rows():
    """Build rows with edge cases, a common passage, overlapping copies and a two-word vocabulary."""
    rng = random.Random(3)
    passage = generate_text(rng, 45)
    source = generate_text(rng, 300)
    texts = [
        f"{generate_text(rng, rng.randint(0, 25))} {passage} {generate_text(rng, 20)}"
        for _ in range(40)
    ]
    texts += [source[rng.randint(0, 900) : rng.randint(800, 1800)] for _ in range(15)]
    texts += [" ".join(rng.choices(["é", "è"], [30, 1], k=250)) for _ in range(8)]
    texts += [
        passage.replace(" ", " \n"),
        passage[:60],
        passage[60:120],
        "y" * 99,
        "y" * 100,
        "y" * 101,
    ]
    ids = rng.sample(range(500), len(texts))
    return [*make_edge_case_rows(), *zip(ids, texts)]


@pytest.mark.parametrize(
    ("remove", "tokens_of", "window", "group_size"),
    [
        (remove_repeated_bytes, bytes_of, 100, 4),
        (remove_repeated_bytes, bytes_of, 13, 5000),
        (remove_repeated_words, lambda text: tuple(split_words(text)), 20, 4),
        (remove_repeated_words, lambda text: tuple(split_words(text)), 7, 5000),
    ],
)
def test_repeat_removal_matches_brute_force(
    cluster, remove, tokens_of, window, group_size
):
    docs = documents(cluster, make_repeated_passage_rows()).repartition(3)
    sorted_docs = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).select(
        "doc_id", "text"
    )
    distinct = list(dict.fromkeys(collect_tuples(sorted_docs)))
    expected = dict(
        zip(
            distinct,
            brute_force_remove_repeats(
                [tokens_of(text) for _, text in distinct], window
            ),
        )
    )
    results = collect_dicts(remove(docs, window, group_size=group_size))
    assert len(results) == len(make_repeated_passage_rows())
    for row in results:
        kept_tokens = (
            list(row["kept"])
            if isinstance(row["kept"], bytes)
            else split_words(row["kept"])
        )
        removed_ranges = [[span["start"], span["stop"]] for span in row["removed"]]
        assert (row["size"], removed_ranges, kept_tokens) == expected[
            row["doc_id"], row["text"]
        ]
    assert_columns_preserved(results, ["size", "removed", "kept"])


def test_group_size_stays_bounded_when_all_documents_share_a_passage(spark):
    def fail_on_large_group(runs, groups, leads, window):
        if np.bincount(groups).max() > 10:
            raise MemoryError("the group is too large")
        return np.zeros((np.diff(runs.bounds) - window + 1).sum(), bool)

    rng = random.Random(4)
    passage = generate_text(rng, 40)
    rows = [
        (doc_id, f"{generate_text(rng, 15)} {passage} {generate_text(rng, 15)}")
        for doc_id in range(300)
    ]
    strategy = MatchStrategy(ByteTokens, 100, fail_on_large_group)
    assert (
        remove_repeats(documents(spark, rows), strategy, group_size=10).count() == 300
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = documents(spark, [(1, "shared é"), (2, "a shared è!")])
    cleaned = remove_repeated_bytes(docs, 5, whole_characters=True).where("doc_id = 2")
    assert collect_tuples(cleaned.select("removed", "kept")) == [
        ([{"start": 2, "stop": 10}], b"a !")
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, remove):
    assert not collect_dicts(remove(documents(spark, [])))
    assert collect_tuples(
        remove(documents(spark, [(1, None)])).select("size", "removed")
    ) == [(0, [])]


def test_equal_windows_have_equal_anchors_regardless_of_position():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab", k=size)) for size in (40_000, 11, 0, 12, 300)]
    tokens = ByteTokens(pa.array(texts))
    anchors = {}
    starts = []
    for _, run_start, run_stop, anchor_pos, anchor in zip(
        *find_anchor_runs(tokens, 12, 5)
    ):
        for start in range(run_start, run_stop):
            relative_anchor = (anchor_pos - start, anchor)
            assert (
                anchors.setdefault(
                    tokens.data[start : start + 12].tobytes(), relative_anchor
                )
                == relative_anchor
            )
            starts.append(start)
    assert starts == [
        pos for a, b in itertools.pairwise(tokens.bounds) for pos in range(a, b - 11)
    ]


def test_radix_sort_orders_tied_suffixes_only_up_to_depth():
    data = bytes(random.Random(6).choices(b"\x00a\xff", k=3000))
    starts = np.arange(len(data) - 6)
    tied, _ = find_tied_suffixes(np.frombuffer(data, np.uint8), starts, starts * 0, 7)
    counts = bag(data[pos : pos + 7] for pos in starts)
    expected = [pos for pos in starts if counts[tuple(data[pos : pos + 7])] > 1]
    assert list(tied) == sorted(expected, key=lambda pos: data[pos : pos + 7])


def test_suffix_tree_has_one_node_per_branching_repeat():
    text = b"mississippi"
    starts = np.arange(len(text))
    tree = SuffixTree(np.array(list(text)), starts, len(text) - starts)
    branching_repeats = ["", "i", "p", "s", "si", "ssi", "issi"]
    assert sorted(tree.depth[1:]) == list(map(len, branching_repeats))
    for depth, (a, b) in itertools.product(range(6), itertools.combinations(starts, 2)):
        nodes = tree.deep_ancestors(depth)
        common_prefix = os.path.commonprefix([text[a:], text[b:]])
        assert (nodes[a] == nodes[b] != NO_NODE) == (len(common_prefix) >= depth)


def test_repeated_words_query_matches_reference_sql(spark, landed):
    expected = query_corpus(landed(0.01), statement("repeated_words_removed"))
    assert bag(
        collect_tuples(queries.repeated_words_removed(spark, landed(0.01)))
    ) == bag(expected)


def test_repeated_bytes_query_matches_brute_force(spark, landed):
    ids, texts = zip(
        *query_corpus(landed(0.01), "SELECT doc_id, text FROM documents ORDER BY 1")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_tokens),
            len(removed_ranges),
            sha256(bytes(kept_tokens)).hexdigest(),
        )
        for doc_id, (size, removed_ranges, kept_tokens) in zip(
            ids, brute_force_remove_repeats(map(bytes_of, texts), 100)
        )
    ]
    assert bag(
        collect_tuples(queries.repeated_bytes_removed(spark, landed(0.01)))
    ) == bag(expected)
