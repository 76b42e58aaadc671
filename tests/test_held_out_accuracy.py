"""Tests that every model clearly beats a naive baseline on held-out rows, using 10,000+ stays."""

import numpy as np
import pandas as pd
import pytest

from bedspan.plans import followup, incremental, inputs, training
from bedspan.schema import SCORES


@pytest.fixture
def run(spark, medium_dir):
    return lambda query: query(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def majority(spark, medium_dir) -> float:
    """Return the accuracy of the majority-class baseline."""
    labels = inputs.read_valid_stays(spark, medium_dir).select("label").toPandas().label
    return labels.value_counts(normalize=True).max()


def held_out(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.subset == "test"]


def get_held_out_hits(pdf: pd.DataFrame) -> pd.Series:
    return held_out(pdf).eval("prediction == label")


def test_tuning_selects_best_params_and_beats_baseline(run, majority):
    folds = run(training.tune_stay_model)
    best_folds = folds[folds.is_best]
    assert (len(folds), len(best_folds)) == (50, 5) and (
        folds.n_rows == best_folds.n_fold.sum()
    ).all()
    assert (best_folds.n_correct / best_folds.n_fold).mean() == pytest.approx(
        folds.mean_accuracy.max()
    )
    assert folds.mean_accuracy.max() >= majority + 0.2


def test_one_vs_rest_beats_baseline(run, majority):
    pdf = run(training.svm_predict_ranges)
    assert (pdf.prediction == pdf[list(SCORES)].to_numpy().argmax(axis=1) + 1).all()
    assert get_held_out_hits(pdf).mean() >= majority + 0.2


def test_long_stays_get_higher_margins(run):
    pdf = held_out(run(training.long_stay_svm))
    pos_margins = pdf.margin[pdf.is_long].to_numpy()
    neg_margins = pdf.margin[~pdf.is_long].to_numpy()
    assert np.greater.outer(pos_margins, neg_margins).mean() >= 0.85
    assert (pdf.flagged == (pdf.margin > 0)).all()


def test_balanced_svm_meets_minimum_recall_per_class(run):
    pdf = run(training.svm_balanced_ranges)
    recalls = get_held_out_hits(pdf).groupby(pdf.label).mean()
    assert recalls.min() >= 0.4 and recalls.mean() >= 0.55
    assert held_out(pdf).class_weight.isna().all()
    assert np.allclose(
        pdf.groupby("label").class_weight.sum(), (pdf.subset == "train").sum() / 4
    )


def test_per_hospital_models_beat_baseline(run, majority):
    pdf = run(training.per_hospital_models)
    assert (
        pdf.own_model == (pdf.hospital_id.map(pdf.hospital_id.value_counts()) >= 100)
    ).all()
    assert get_held_out_hits(pdf[pdf.own_model]).mean() >= majority + 0.1


def test_regression_beats_median_baseline(run):
    pdf = run(training.stay_days_regression)
    test_pdf = held_out(pdf)
    train_median = pdf[pdf.subset == "train"].stay_days.median()
    assert pdf.predicted_days.between(1, 300).all()
    assert (pdf.prediction == np.digitize(pdf.predicted_days, [12, 42, 71]) + 1).all()
    mae = (test_pdf.predicted_days - test_pdf.stay_days).abs().mean()
    assert mae <= 0.75 * (train_median - test_pdf.stay_days).abs().mean()


def test_probabilities_have_lower_log_loss_than_class_priors(run):
    pdf = run(training.range_probabilities)
    test_pdf = held_out(pdf)
    priors = pdf[pdf.subset == "train"].label.value_counts(normalize=True)
    probabilities = test_pdf[["p_1", "p_2", "p_3", "p_4"]].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (test_pdf.prediction == probabilities.argmax(axis=1) + 1).all()
    log_loss = -np.log(
        probabilities[np.arange(len(test_pdf)), test_pdf.label - 1]
    ).mean()
    assert log_loss <= 0.8 * -np.log(priors[test_pdf.label]).mean()


def test_tree_ensemble_beats_baseline(run, majority):
    assert (
        get_held_out_hits(run(training.tree_ensemble_ranges)).mean() >= majority + 0.15
    )


def test_deployed_model_beats_baseline_on_later_admissions(run):
    months = run(followup.deployed_model_accuracy).dropna()
    assert len(months) > 1 and (months.accuracy_pct >= months.majority_pct + 20).all()


def test_online_svm_beats_baseline_after_first_batch(run):
    batches = run(incremental.stream_online_svm).sort_values("batch_id")
    assert (batches.n_trained_before == batches.n_rows.cumsum() - batches.n_rows).all()
    later_batches = batches.iloc[1:]
    assert (
        len(later_batches) > 1
        and (later_batches.accuracy >= later_batches.majority_accuracy + 0.2).all()
    )


def test_larger_vocabulary_improves_accuracy(run, majority):
    accuracy = run(training.vocabulary_size_search).set_index("vocab_size").accuracy
    assert accuracy[1000] > max(accuracy[10], majority + 0.2)


def test_ablating_diagnoses_reduces_accuracy_most(run, majority):
    accuracy = run(training.feature_group_ablation).set_index("left_out").accuracy
    assert accuracy.idxmin() == "diagnoses" and accuracy["nothing"] >= majority + 0.2


def test_more_training_data_improves_accuracy(run, majority):
    accuracy = run(training.learning_curve).set_index("train_pct").accuracy
    assert accuracy[100] > max(accuracy[10], majority + 0.2)


@pytest.mark.parametrize(
    "study", [training.backtest_by_quarter, training.validate_across_districts]
)
def test_model_generalizes_to_later_quarters_and_other_districts(run, majority, study):
    pdf = run(study)
    assert pdf.n_correct.sum() / pdf.n_test.sum() >= majority + 0.2


def test_retraining_serves_the_more_accurate_model(run):
    pdf = run(followup.retrain_and_promote_model)
    test_pdf = held_out(pdf)
    old_acc, new_acc = (
        (test_pdf[name] == test_pdf.label).mean()
        for name in ("old_prediction", "new_prediction")
    )
    assert (
        min(old_acc, new_acc) >= test_pdf.label.value_counts(normalize=True).max() + 0.2
    )
    assert (pdf.promoted == (new_acc > old_acc)).all() and (
        pdf.subset.isna() == pdf.label.isna()
    ).all()
    assert pdf.prediction.equals(
        pdf.new_prediction if new_acc > old_acc else pdf.old_prediction
    )
