"""Tests that concatenating packed sequences reproduces the tokenizer's IDs exactly."""

import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import bag, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    query_corpus,
    make_edge_case_rows,
)
from tillworks.llm import queries
from tillworks.llm.corpus import PACKING_VOCABULARY, resolve_vocabulary_path
from tillworks.llm.packing import (
    ByteLevelTokenizer,
    split_into_powers_of_two,
    pack,
    write_buckets,
)


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(PACKING_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encode(path):
    return ByteLevelTokenizer(path).encoder()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_splits_into_full_chunks_then_powers_of_two():
    assert list(split_into_powers_of_two(2600, 2048)) == [
        (0, 2048),
        (2048, 512),
        (2560, 32),
        (2592, 8),
    ]
    assert list(split_into_powers_of_two(9, 4)) == [(0, 4), (4, 4), (8, 1)]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n\u00a0\u2003'sé1."), min_size=1, max_size=5))
def test_encoder_matches_reference_on_arbitrary_text(encode, ids_of, texts):
    assert [ids.tolist() for ids in encode(pa.array(texts))] == list(map(ids_of, texts))


def test_encoder_matches_reference_on_concatenated_edge_cases(encode, ids_of):
    rng = random.Random(2)
    texts = ["".join(rng.choices([*EDGE_CASE_TEXTS[1:], " "], k=3)) for _ in range(200)]
    assert [ids.tolist() for ids in encode(pa.array(texts))] == list(map(ids_of, texts))


def test_packs_each_token_into_exactly_one_sequence(cluster, path, ids_of, output):
    rows = make_edge_case_rows()
    packed_df = pack(
        documents(cluster, rows).repartition(3, "text"), path, max_length=256, end_id=7
    )
    sequences = sorted(collect_dicts(packed_df), key=lambda seq: seq["sequence_id"])
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + length]))
        for doc_id, ids in ((row[0], [*ids_of(row[1]), 7]) for row in rows)
        for start, length in split_into_powers_of_two(len(ids), 256)
    ]
    actual = [
        (seq["doc_id"], seq["start"], seq["doc_tokens"], seq["ids"])
        for seq in sequences
    ]
    assert bag(actual) == bag(expected)
    assert [seq["sequence_id"] for seq in sequences] == list(range(len(expected)))
    lengths = [seq["length"] for seq in sequences]
    assert (
        lengths
        == sorted(lengths, reverse=True)
        == [2 ** seq["bucket"] for seq in sequences]
    )
    write_buckets(packed_df, output)
    assert cluster.read.parquet(f"{output}/length=256").count() == lengths.count(256)


def test_empty_input_produces_no_sequences(spark, path):
    assert pack(documents(spark, []), path).isEmpty()


def test_rejects_invalid_max_length_and_tokenizer(spark, path):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), path, max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_vocabulary_path("word_bpe_49k.json"))


def test_query_covers_all_corpus_tokens(spark, landed, ids_of):
    sequences_by_doc = defaultdict(list)
    for seq in collect_dicts(
        queries.pack_documents(spark, landed(0.001)).orderBy("start")
    ):
        sequences_by_doc[seq["doc_id"]].append(seq)
    for doc_id, text in query_corpus(
        landed(0.001), "SELECT doc_id, text FROM documents"
    ):
        ids, start = [*ids_of(text), 1], 0
        for seq in sequences_by_doc[doc_id]:
            assert (seq["start"], seq["doc_tokens"], seq["offset"]) == (
                start,
                len(ids),
                0,
            )
            assert seq["ids_crc32"] == zlib.crc32(
                pack_token_ids(ids[start : start + seq["length"]])
            )
            start += seq["length"]
        assert start == len(ids)
