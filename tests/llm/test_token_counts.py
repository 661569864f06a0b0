"""Merge-based token counts match the number of token IDs that SentencePiece produces."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import bag, collect_dicts, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
)
from tillworks.llm import queries
from tillworks.llm.corpus import COUNTING_VOCABULARY, resolve_vocabulary_path
from tillworks.llm.token_counts import TokenCounter, count_merges, count_tokens


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def emitted(path):
    tokenizer = SentencePieceProcessor(model_file=path)
    return lambda text: len(tokenizer.encode(text or ""))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


def test_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=300, deadline=None, database=None)
@given(st.text() | st.text(" ▁\n\rthein;)=", max_size=80))
def test_count_matches_sentencepiece_for_arbitrary_text(counter, emitted, text):
    assert counter.count(text) == emitted(text)


def test_counts_tokens_in_edge_case_rows(spark, path, emitted):
    rows = make_edge_case_rows()
    results = collect_dicts(count_tokens(documents(spark, rows), path))
    expected = [(doc_id, emitted(text)) for doc_id, text, *_ in rows]
    assert bag((row["doc_id"], row["n_tokens"]) for row in results) == bag(expected)
    assert_columns_preserved(results, ["n_tokens"])
    assert not collect_dicts(count_tokens(documents(spark, []), path))


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, path, emitted):
    # Synthetic text that is deliberately not valid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert collect_tuples(count_tokens(invalid_df, path).select("n_tokens")) == [
        (emitted("a\ufffdb"),)
    ]


def test_token_counts_query_matches_sentencepiece(spark, landed, emitted):
    rows = query_corpus(landed(0.001), "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(text.encode()), emitted(text), emitted(text) > 4096)
        for doc_id, text in rows
    ]
    assert bag(
        collect_tuples(queries.document_token_counts(spark, landed(0.001)))
    ) == bag(expected)
