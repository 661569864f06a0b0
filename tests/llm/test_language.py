"""Tests for language identification: training, full-text scoring and unknown-language rejection."""

import random

import pytest

from tests.compare import collect_dicts, collect_tuples
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    query_corpus,
    make_edge_case_rows,
    generate_text,
)
from tillworks.llm import queries
from tillworks.llm.language import UNDETERMINED, fit_language_model, identify_languages


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["north"] * 300 + ["south", "east"] * 20
    rows = [
        (doc_id, generate_text(rng, 50, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    return fit_language_model(
        documents(spark, rows + make_edge_case_rows()), sample_size=150, steps=4000
    )


def predict_languages(spark, model, *texts):
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return collect_tuples(
        predictions_df.orderBy("doc_id").select("lang_pred", "score", "rejected")
    )


def test_identifies_rare_and_common_languages_in_unseen_text(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 20
    predictions = predict_languages(
        spark, model, *(generate_text(rng, 12, lang).upper() for lang in languages)
    )
    assert [lang for lang, _, _ in predictions] == languages
    assert all(0.9 < score <= 1 and not rejected for _, score, rejected in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 3000, 'north')} {generate_text(rng, 12_000, 'east')} {generate_text(rng, 3000)}"
    assert predict_languages(spark, model, text)[0][0] == "east"


def test_unknown_script_is_rejected_but_still_gets_prediction(spark, model):
    ((lang, _, rejected),) = predict_languages(
        spark, model, "καλημέρα κόσμε ελληνικά γράμματα"
    )
    assert rejected and lang in SYLLABLES


def test_rejection_rate_stays_low_with_label_noise(spark):
    rng = random.Random(4)
    languages = rng.choices(list(SYLLABLES), k=600)
    labels = [
        lang if rng.random() < 0.85 else rng.choice(languages) for lang in languages
    ]
    rows = [
        (None, generate_text(rng, 50, lang), label)
        for lang, label in zip(languages, labels)
    ]
    noisy_model = fit_language_model(documents(spark, rows), steps=4000)
    predictions = predict_languages(
        spark, noisy_model, *(generate_text(rng, 100, lang) for lang in languages[:100])
    )
    assert [lang for lang, _, _ in predictions] == languages[:100]
    assert sum(rejected for _, _, rejected in predictions) <= 10


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 \u0301 ...")]
    results = collect_dicts(identify_languages(documents(spark, rows), model))
    assert len(results) == len(rows)
    for row in results:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == (
                UNDETERMINED,
                0,
                True,
            )
    assert_columns_preserved(results, ["lang_pred", "score", "rejected"])
    assert predict_languages(spark, model) == []
    assert (
        predict_languages(spark, model, None)
        == predict_languages(spark, model, "?")
        == [(UNDETERMINED, 0, True)]
    )


def test_fits_model_with_zero_or_one_usable_document(spark):
    empty_model = fit_language_model(
        documents(spark, [(1, "words", None), (2, "123", "north")])
    )
    assert predict_languages(spark, empty_model, "words") == [(UNDETERMINED, 0, True)]
    assert fit_language_model(documents(spark, [])).languages == (UNDETERMINED,)
    single_doc_model = fit_language_model(
        documents(spark, [(1, "a", "north")]), steps=10
    )
    assert predict_languages(spark, single_doc_model, "words") == [("north", 1, False)]


def test_query_is_accurate_on_held_out_documents(spark, landed):
    labels = dict(query_corpus(landed(0.01), "SELECT doc_id, lang FROM documents"))
    rows = collect_dicts(queries.document_languages(spark, landed(0.01)))
    held_out = [row for row in rows if row["held_out"]]
    accuracy = sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out) / len(
        held_out
    )
    assert len(rows) == len(labels) and accuracy >= 0.98
    assert sum(row["score"] for row in held_out) / len(held_out) == pytest.approx(
        accuracy, abs=0.03
    )
