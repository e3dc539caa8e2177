"""Tests for language identification, using synthetic languages with different alphabets."""

import math

import numpy as np
import pytest

from tallybridge.llm import language, queries
from tallybridge.llm.language import (
    filter_by_language,
    fit_language_model,
    identify_languages,
)
from tallybridge.llm.spectrum_kernel import landmark_spectrum
from tallybridge.llm.tables import read_corpus
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoubdgrst", "cc": "абвгдеиоы"}
LABELLED_ROWS = [
    (generate_text(5 + 3 * n, n, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(40)
]
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("abc", None)]
    return fit_language_model(
        with_colliding_columns(create_df(spark, LABELLED_ROWS + invalid_rows, SCHEMA)),
        n_landmarks=48,
    )


def compute_kernel_matrix(texts, landmarks, max_length):
    def extract_ngrams(text):
        padded = (
            "    " + "".join(c if c.isalpha() else " " for c in text.lower()) + "    "
        )
        return {
            padded[i : i + n]
            for n in range(1, max_length + 1)
            for i in range(len(padded) - n + 1)
        }

    text_ngrams = list(map(extract_ngrams, texts))
    landmark_ngrams = list(map(extract_ngrams, landmarks))
    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in landmark_ngrams]
            for a in text_ngrams
        ]
    )


def test_kernel_counts_shared_ngrams():
    landmarks = ["Grüße, Welt", "the world"]
    texts = ["WELT", "the the 42 world!", "", "水"]
    spectrum, presence_matrix = landmark_spectrum(landmarks, 3)
    assert spectrum.project(texts, presence_matrix) / np.sqrt(
        presence_matrix.sum(axis=0)
    ) == pytest.approx(compute_kernel_matrix(texts, landmarks, 3))


def test_scores_match_dense_ridge_regression_on_landmarks(spark, docs, monkeypatch):
    # For texts this short, every passage is the full text, so each appears four times in the training data.
    labelled_rows = [
        (generate_text(3, n, letters)[:16], lang)
        for lang, letters in ALPHABETS.items()
        for n in range(8)
    ]
    landmarks = []
    monkeypatch.setattr(
        language,
        "landmark_spectrum",
        lambda *args: landmarks.extend(args[0]) or landmark_spectrum(*args),
    )
    fitted_model = fit_language_model(
        create_df(spark, labelled_rows, SCHEMA), n_landmarks=9, ridge=0.5
    )

    train_kernel = compute_kernel_matrix(
        [text for text, _ in labelled_rows * 4], landmarks, 4
    )
    targets = np.array(
        [[lang == label for label in ALPHABETS] for _, lang in labelled_rows * 4]
    )
    coefficients = np.linalg.solve(
        train_kernel.T @ train_kernel
        + 0.5 * compute_kernel_matrix(landmarks, landmarks, 4),
        train_kernel.T @ targets,
    )
    held_out_texts = [generate_text(4, 99, letters) for letters in ALPHABETS.values()]
    expected_scores = compute_kernel_matrix(held_out_texts, landmarks, 4) @ coefficients
    _, predicted, scores = zip(
        *collect_sorted_rows(
            identify_languages(docs(*held_out_texts), fitted_model),
            "doc_id",
            "lang_pred",
            "score",
        )
    )
    assert list(predicted) == [
        list(ALPHABETS)[best_index] for best_index in expected_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1).clip(0, 1), abs=1e-3)


def test_language_ties_are_broken_alphabetically(spark, docs):
    tied_model = fit_language_model(
        create_df(spark, [("same words", "zz"), ("same words", "mm")], SCHEMA)
    )
    assert collect_sorted_rows(
        identify_languages(docs("same words"), tied_model), "lang_pred"
    ) == ["mm"]


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted_model = fit_language_model(
        create_df(spark, LABELLED_ROWS[::-1] * 2, SCHEMA).repartition(5), n_landmarks=48
    )
    assert refitted_model.languages == model.languages == list(ALPHABETS)
    assert np.array_equal(refitted_model.weights, model.weights)


def test_capped_training_sample_covers_every_language(spark):
    small_model = fit_language_model(
        create_df(spark, LABELLED_ROWS[:81], SCHEMA), max_examples=3
    )
    assert (
        small_model.languages == list(ALPHABETS)
        and np.linalg.matrix_rank(small_model.weights) == 3
    )


def test_handles_null_non_alphabetic_long_and_duplicate_texts(docs, model):
    digit_prefixed_text = "1 " * 300_000 + generate_text(30, 99, ALPHABETS["cc"])
    rows = [
        None,
        "",
        "12 + 3 📈",
        digit_prefixed_text,
        generate_text(100_000, 99, ALPHABETS["aa"]),
        *[(None, "BURD GOUD")] * 2,
    ]
    predictions_df = identify_languages(
        with_colliding_columns(docs(*rows)).selectExpr("*", "'mine' AS score"), model
    )
    results = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in results] == [
        "bb",
        "bb",
        "und",
        "und",
        "und",
        "cc",
        "aa",
    ]
    assert results[0] == results[1]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in results
    )
    assert_colliding_columns_preserved(predictions_df)


def test_filter_drops_texts_outside_target_languages(docs, model):
    docs_df = with_colliding_columns(
        docs(
            *(
                generate_text(20, 99, letters)
                for letters in (*ALPHABETS.values(), "水火木金土")
            ),
            None,
            "...",
        )
    )
    filtered_df = filter_by_language(docs_df, model)
    assert collect_sorted_rows(filtered_df, "doc_id", "lang") == list(
        enumerate(ALPHABETS)
    )
    assert_colliding_columns_preserved(filtered_df)
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, wanted=["bb"]), "doc_id"
    ) == [1]


def test_filter_does_not_penalize_long_texts(spark, docs):
    alphabets = {
        "aa": "abcdefghijklmnopqrstuvwxyzäöüß",
        "cc": "абвгдежзийклмнопрстуфхцчшщыэюя",
    }
    labelled_rows = [
        (generate_text(5 + 3 * n, n, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(40)
    ]
    fitted_model = fit_language_model(
        create_df(spark, labelled_rows, SCHEMA), n_landmarks=48
    )
    long_texts = [generate_text(320_000, 99, letters) for letters in alphabets.values()]
    mostly_unknown_text = f"{long_texts[0][:3000]} {generate_text(50_000, 99, 'αβγδεζηθικλμνξοπρστυφχψω')}"
    docs_df = docs(*long_texts, mostly_unknown_text)
    assert min(map(len, long_texts)) > 2_000_000
    assert collect_sorted_rows(
        filter_by_language(docs_df, fitted_model), "doc_id", "lang"
    ) == list(enumerate(alphabets))
    scores = collect_sorted_rows(
        identify_languages(
            docs(*(long_texts[0][:n] for n in (1024, 1025, 50_000, None))), fitted_model
        ),
        "score",
    )
    assert min(scores) > 0.5 and max(scores) - min(scores) < 0.1


def test_handles_empty_training_data_and_empty_input(spark, docs, model):
    assert fit_language_model(create_df(spark, [], SCHEMA)) is None
    assert collect_sorted_rows(
        identify_languages(docs("abc"), None), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_sorted_rows(filter_by_language(docs("abc", "1"), None), "text") == [
        "abc"
    ]
    assert identify_languages(docs(), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    predictions = (
        queries.language_id(spark, sample)
        .join(read_corpus(spark, sample), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(predictions) > 200
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99
