"""Tests for language identification: held-out accuracy and edge cases."""

import random

import pytest

from bedspan.llm.language import fit_language_filter
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_synthetic_language_docs(n_docs: int, seed: int) -> list[tuple]:
    """Generate documents in 11 synthetic languages, most of which share an alphabet.

    With 11 languages, the language bitmask needs more than one byte.
    """
    alphabets = ["abcdefghijkl"] * 9 + ["абвгдежзик", "語言識別文字本日中"]
    lang_rngs = [random.Random(lang_index) for lang_index in range(len(alphabets))]
    syllables = [
        ["".join(lang_rng.choices(letters, k=3)) for _ in range(14)]
        for lang_rng, letters in zip(lang_rngs, alphabets)
    ]
    rng, rows = random.Random(seed), []
    for doc_id in range(n_docs):
        lang_index = doc_id % len(alphabets)
        words = [
            "".join(rng.choices(syllables[lang_index], k=rng.randint(1, 3)))
            for _ in range(40)
        ]
        rows.append((doc_id, " ".join(words), f"l{lang_index}"))
    return rows


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(-1, None, "l0"), (-2, "xyz", None), (-3, "123", "digits")]
    return create_local_dataframe(
        spark, generate_synthetic_language_docs(220, 1) + edge_cases, LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def learned(training):
    return fit_language_filter(training)


def test_predicts_language_of_unseen_texts_case_insensitively(spark, learned):
    rows = [
        (doc_id, text.upper(), lang)
        for doc_id, text, lang in generate_synthetic_language_docs(110, 2)
    ]
    predictions = learned.predict(
        create_local_dataframe(spark, rows, LABELLED_SCHEMA)
    ).collect()
    assert sorted(learned.languages) == sorted(
        f"l{lang_index}" for lang_index in range(11)
    )
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in predictions
    )


def test_scores_correct_for_false_positives_in_undersized_filter(spark, training):
    undersized_filter = fit_language_filter(training, n_slots=2003)
    assert undersized_filter.false_positive_rates().min() > 0.3
    unknown_lang_text = "".join(
        random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω ", k=50_000)
    )
    rows = [*generate_synthetic_language_docs(44, 3), (-1, unknown_lang_text, None)]
    predictions = collect_by_doc_id(
        undersized_filter.predict(create_local_dataframe(spark, rows, LABELLED_SCHEMA))
    )
    assert predictions.pop(-1).score < 0.15
    assert all(row.lang_pred == row.lang for row in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, learned):
    docs = make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    docs = with_conflicting_columns(docs, "score", "fields")
    predictions = learned.predict(docs).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (learned.languages if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.fields == "mine"


def test_long_text_is_not_truncated(spark, learned):
    (_, prefix, _), (_, body, lang) = generate_synthetic_language_docs(2, 4)
    text = " ".join([prefix] * 2000 + [body] * 9000)
    assert (
        learned.predict(make_documents_df(spark, [(1, text)])).first().lang_pred == lang
    )


def test_tie_break_prefers_language_with_more_training_text(spark):
    tied_docs = create_local_dataframe(
        spark, [(1, "same", "a"), (2, "same same", "b")], LABELLED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in fit_language_filter(tied_docs).predict(tied_docs).collect()
    } == {"b"}


def test_empty_training_set_predicts_undetermined(spark):
    empty_filter = fit_language_filter(
        create_local_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert empty_filter.predict(make_documents_df(spark, [(1, "text")])).collect() == [
        (1, "text", "und", 0.0)
    ]
    assert empty_filter.predict(make_documents_df(spark, [])).collect() == []
