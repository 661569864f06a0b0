"""Tests for the subsequence kernel and toxicity detection, including obfuscated insults."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_dicts, create_df, collect_tuples
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    generate_text,
)
from tillworks.llm import queries
from tillworks.llm.string_kernel import DECAY, SubsequenceKernel
from tillworks.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)

# Made-up insults for the tests.
INSULTS = ["blockwhig", "fuzzgrub", "chumwobble"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"<{word}>", Counter()
        for a, b, c in itertools.combinations(range(len(padded)), 3):
            weights[padded[a] + padded[b] + padded[c]] += DECAY ** (c - a - 2)
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    left_vec = extract_features(left)
    right_vec = extract_features(right)
    return sum(
        left_vec[key] * right_vec[key] for key in left_vec.keys() & right_vec.keys()
    )


def test_kernel_matches_gap_weighted_subsequence_reference():
    words = ["cat", "cart", "a", "banana", "ananas", "жук"]
    landmarks = ["cat", "bandana", "a"]
    kernel = SubsequenceKernel(pa.array(landmarks))
    coefficients = np.array([2.0, -1.0, 0.5])
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert kernel.matrix(pa.array(words), pa.array(landmarks)) == pytest.approx(
        expected, abs=1e-5
    )
    sums = kernel.weighted_sums(
        pa.array(words), kernel.combine(pa.array(landmarks), coefficients)
    )
    assert sums == pytest.approx(expected @ coefficients, abs=1e-5)


@pytest.fixture(scope="module")
def sentences(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        words = generate_text(rng, 80).split(" ")
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (800, 1), (801, 1), (900, 0), (12345, 1)]
    return label_sentences(
        documents(spark, rows + make_edge_case_rows()),
        create_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.fixture(scope="module")
def model(sentences):
    return fit_toxicity(sentences)


def predict_toxicity(spark, model, *texts):
    scored = score_toxicity(documents(spark, list(enumerate(texts))), model).orderBy(
        "doc_id"
    )
    return [predicted for predicted, in collect_tuples(scored.select("predicted"))]


def test_only_sentences_with_an_insult_are_labelled_toxic(sentences):
    labelled = collect_tuples(sentences)
    assert all(
        toxic == any(insult in text for insult in INSULTS) for text, toxic in labelled
    )
    assert sum(toxic for _, toxic in labelled) > 120


def test_detects_obfuscated_insults(spark, model):
    # Deliberately corrupted spellings of the made-up insults.
    spellings = [
        "BLOCKWHIG!!",
        "b.l.o.c.k.w.h.i.g",
        "f u z z g r u b",
        "fuzz\u200bgr4ub",
        "blocxkwhig",
        "fuzzzgruub",
        "chumiwobble",
        "chumwbble",
        "kari,fuzzgrub,tomel",
        "bloooooockwhiiiiig",
        "fuzzzzzzzzzgrub",
        "chumw" + "o" * 500 + "bble",
    ]
    rng = random.Random(2)
    texts = [
        f"{generate_text(rng, 30)} {spelling} {generate_text(rng, 30)}"
        for spelling in spellings
    ]
    assert predict_toxicity(spark, model, *texts) == [1] * len(texts)


def test_detects_insults_with_an_inserted_letter(spark, model):
    # Deliberately corrupted spellings of the made-up insults.
    spellings = [
        word[:i] + char + word[i:]
        for word in INSULTS
        for i in range(1, 8)
        for char in "aqx"
    ]
    assert predict_toxicity(spark, model, *spellings) == [1] * len(spellings)


def test_classifies_long_documents_correctly(spark, model):
    clean_text = generate_text(random.Random(3), 50_000)
    assert predict_toxicity(spark, model, clean_text, f"{clean_text} {INSULTS[0]}") == [
        0,
        1,
    ]


def test_edge_case_rows_are_not_flagged_as_toxic(spark, model):
    docs = documents(spark, [*make_edge_case_rows(), (1, INSULTS[1])])
    results = collect_dicts(score_toxicity(docs, model))
    non_toxic_rows = collect_dicts(drop_toxic(docs, model))
    assert [row["doc_id"] for row in results if row["predicted"]] == [1]
    assert all(
        0 <= row["score"] <= 1 and (row["text"] or not row["score"]) for row in results
    )
    assert len(non_toxic_rows) == len(make_edge_case_rows())
    assert_columns_preserved(results, ["score", "predicted"])
    assert_columns_preserved(non_toxic_rows, [])
    assert predict_toxicity(spark, model) == []
    assert (
        predict_toxicity(spark, model, None)
        == predict_toxicity(spark, model, "42")
        == [0]
    )


def test_fits_on_empty_or_single_class_training_data(spark):
    empty_model = fit_toxicity(
        label_sentences(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    )
    assert predict_toxicity(spark, empty_model, INSULTS[0], "") == [0, 0]
    toxic_only_model = fit_toxicity(
        create_df(spark, [(INSULTS[0], 1)] * 2, "text string, toxic int")
    )
    assert predict_toxicity(spark, toxic_only_model, INSULTS[0], "kari tomel") == [1, 0]


def test_toxicity_query_meets_f1_threshold_on_held_out_documents(spark, landed):
    labels = dict(query_corpus(landed(0.01), "SELECT doc_id, toxic FROM labels"))
    rows = collect_dicts(
        queries.document_toxicity(spark, landed(0.01)).where("held_out")
    )
    confusion = Counter((labels.get(row["doc_id"]), row["predicted"]) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )
