"""Tests for the co-trained quality classifier, measuring accuracy on held-out labels."""

import random

import numpy as np
import pytest

from bedspan.llm.logistic import fit_logistic, fit_wide_logistic
from bedspan.llm.quality import CoTraining
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, is_good boolean"
N_LABELLED = 150
LANGUAGES = ["en"] * 4 + ["de", "fr", "es"]


def generate_page(
    rng: random.Random, doc_id: int, spam_words: list[str], source: str
) -> tuple:
    words = generate_words(rng, rng.randint(30, 90)) + spam_words
    return doc_id, " ".join(rng.sample(words, len(words))), source, "xx"


def generate_crawl(n_docs: int) -> list[tuple]:
    """Generate synthetic pages where every third page is spam from a single source.

    One of the two sets of spam words appears only in unlabelled pages.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(n_docs):
        spam_words = (
            ["jackpot", "bonus"]
            if doc_id >= N_LABELLED and doc_id % 2
            else ["cheap", "pills"]
        )
        is_spam = doc_id % 3 == 0
        rows.append(
            generate_page(
                rng,
                doc_id,
                spam_words * is_spam,
                "farm" if is_spam else f"site{doc_id % 4}",
            )
        )
    return rows


def generate_multilingual_crawl(n_docs: int) -> list[tuple]:
    """Generate synthetic pages in several languages.

    In every five pages, one draws from a 700-word junk vocabulary and one contains a toxic word.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(n_docs):
        lang = LANGUAGES[doc_id % len(LANGUAGES)]
        words = [lang + word for word in generate_words(rng, 60, n_syllables=3)]
        if doc_id % 5 == 0:
            words += [f"junk{n}" for n in rng.sample(range(700), 200)]
        if doc_id % 5 == 1:
            words[0] = f"{lang}bah{rng.choice('abc')}"
        rows.append((doc_id, " ".join(words), "site", lang))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    edge_cases = [
        (None, "no id", None, None),
        (2000, None, None, None),
        *generate_crawl(2),
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, generate_crawl(900) + edge_cases, DOCS_SCHEMA),
        "label",
        "views",
        "page",
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, True), (2000, None), (5000, False), (0, True)]
    return create_local_dataframe(
        spark, [(n, n % 3 != 0) for n in range(N_LABELLED)] + edge_cases, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return CoTraining(growth=1).fit(docs, labels)


def test_classifies_unlabelled_documents_accurately_with_calibrated_scores(docs, model):
    predictions = (
        model.score(docs).where(f"doc_id BETWEEN {N_LABELLED} AND 899").collect()
    )
    assert (
        sum(row.keep == (row.doc_id % 3 != 0) for row in predictions) / len(predictions)
        > 0.98
    )
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        2 / 3, abs=0.05
    )
    assert all(set(exchange) == {"text", "page"} for exchange in model.exchanged)


def test_text_view_learns_new_spam_words_from_page_view_pseudo_labels(
    spark, docs, labels, model
):
    rng = random.Random(1)
    unseen_spam = create_local_dataframe(
        spark,
        [generate_page(rng, n, ["jackpot", "bonus"], "new") for n in range(20)],
        DOCS_SCHEMA,
    )
    baseline = CoTraining(n_exchanges=0).fit(docs, labels)
    assert min(row.text_score for row in baseline.score(unseen_spam).collect()) > 0.5
    assert max(row.text_score for row in model.score(unseen_spam).collect()) < 0.5


def test_detects_toxic_words_in_every_language_despite_large_junk_vocabulary(spark):
    docs = create_local_dataframe(spark, generate_multilingual_crawl(2100), DOCS_SCHEMA)
    labels = create_local_dataframe(
        spark, [(n, n % 5 > 1) for n in range(1050)], LABELS_SCHEMA
    )
    held_out = (
        CoTraining().fit(docs, labels).score(docs.where("doc_id >= 1050")).toPandas()
    )
    recall = 1 - held_out[held_out.doc_id % 5 == 1].groupby("lang").keep.mean()
    assert recall.to_dict() == pytest.approx(dict.fromkeys(LANGUAGES, 1), abs=0.05)
    assert held_out[held_out.doc_id % 5 > 1].keep.mean() > 0.98


def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(spark, model):
    long_text = " ".join(generate_words(random.Random(2), 400_000))
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text + " cheap pills"]
    edge_case_docs = create_local_dataframe(
        spark, [(None, text, None, None) for text in texts], DOCS_SCHEMA
    )
    predictions = model.score(
        with_conflicting_columns(edge_case_docs, "score", "views")
    ).collect()
    assert all(0 <= row.score <= 1 and row.views == "mine" for row in predictions)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) : -2]
    assert predictions[-1].text_score < predictions[-2].text_score


@pytest.mark.parametrize("known, expected", [([], 0.5), ([(1, True), (2, True)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, expected):
    docs = create_local_dataframe(spark, generate_crawl(6), DOCS_SCHEMA)
    predictions = (
        CoTraining()
        .fit(docs, create_local_dataframe(spark, known, LABELS_SCHEMA))
        .score(docs)
        .collect()
    )
    assert [(row.score, row.keep) for row in predictions] == [
        (pytest.approx(expected), True)
    ] * 6


def test_logistic_regression_recovers_log_odds_and_penalty_zeroes_weak_features():
    # The positive rate is 1/4 for the 40 rows with the strong feature and 4/5 for the rest.
    targets = np.array([1, 0, 0, 0] * 10 + [1, 1, 1, 1, 0] * 12)
    weights = np.ones(100)
    strong = (np.arange(40), 1.0)
    weak = (np.array([40]), 1.0)
    (slope,), intercept = fit_logistic([strong], targets, weights)
    assert (intercept, intercept + slope) == pytest.approx(np.log([4, 1 / 3]), abs=0.01)
    assert np.sign(fit_logistic([strong, weak], targets, weights, 1.0)[0]).tolist() == [
        -1,
        0,
    ]


def test_wide_logistic_regression_fits_all_informative_features():
    # Each feature covers its own four rows, which are all positive, all negative or evenly split.
    targets = np.array([1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 0, 0] * 400)
    weights = np.ones(4800)
    coefficients, _ = fit_wide_logistic(
        np.arange(4800), np.arange(0, 4801, 4), targets, weights, 0.5
    )
    assert coefficients == pytest.approx(np.log([7, 1 / 7, 1] * 400), abs=0.01)
