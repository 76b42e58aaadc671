"""Tests for the training studies, using data where the main diagnosis predicts 90% of labels."""

import re

import numpy as np
import pandas as pd
import pytest
from bedspan.operators.encoding import encode
from bedspan.operators.layout import fit_layout
from bedspan.operators.splitting import assign_splits
from bedspan.plans import training


@pytest.fixture
def run(spark, learnable_dir):
    return (
        lambda query, index_col: query(spark, learnable_dir)
        .toPandas()
        .set_index(index_col)
        .sort_index()
    )


def test_ablation_degrades_accuracy_only_for_diagnoses(run, learnable):
    study = run(training.feature_group_ablation, "left_out")
    assert (
        study.accuracy["diagnoses"] < 0.5 < 0.8 < study.accuracy.drop("diagnoses").min()
    )
    assert study.n_features["nothing"] == learnable.layout.width
    assert study.n_features["measures"] == learnable.layout.width - 22
    assert (study.n_test == (learnable.table.subset == "test").sum()).all()
    assert (study.n_rows == len(learnable.table)).all()


def test_accuracy_plateaus_once_vocabulary_covers_all_codes(run, learnable):
    study = run(training.vocabulary_size_search, "vocab_size")
    assert study.n_features[10] == fit_layout(learnable.stays, 10).width
    assert study.accuracy[100] == study.accuracy[1000] == study.accuracy[10000] > 0.8


def test_accuracy_improves_with_training_set_size(run, learnable):
    curve = run(training.learning_curve, "train_pct")
    n_train = (learnable.table.subset == "train").sum()
    assert curve.n_train[100] == n_train == curve.n_rows[100] - curve.n_test[100]
    assert (abs(curve.n_train - n_train * curve.index / 100) <= 3 * n_train**0.5).all()
    assert curve.accuracy[100] > max(curve.accuracy[10], 0.8)


def test_each_district_with_stays_is_held_out(run, learnable):
    study = run(training.validate_across_districts, "district")
    stay_counts = learnable.table.hospital_id.value_counts()
    assert study.n_test.to_dict() == {
        "north": stay_counts[1],
        "North": stay_counts[2],
        "unknown": stay_counts[4],
    }
    assert (study.n_train + study.n_test == len(learnable.table)).all()
    assert study.accuracy.min() > 0.8


def test_backtest_trains_only_on_stays_received_before_each_quarter(run, learnable):
    study = run(training.backtest_by_quarter, "quarter_start")
    stays = learnable.table
    assert list(map(str, study.index)) == ["2022-04-01", "2022-07-01", "2022-10-01"]
    for day, quarter in study.iterrows():
        start = pd.Timestamp(day, tz="UTC")
        in_quarter = stays.admitted_at.between(
            start, start + pd.DateOffset(months=3), "left"
        )
        assert quarter.n_test == in_quarter.sum() and quarter.accuracy > 0.6
        assert (
            quarter.n_train
            == ((stays.admitted_at < start) & (stays.received_at < start)).sum()
        )
        train_df = learnable.stays.where(
            f"admitted_at < '{start}' AND received_at < '{start}'"
        )
        assert quarter.n_features == fit_layout(train_df).width


def test_feature_elimination_keeps_predictive_codes(run, learnable):
    slots = run(training.recursive_feature_elimination, "slot")
    assert len(slots) == learnable.layout.width >= 4 * slots.selected.sum()
    # Every stay has exactly one of the twelve main diagnoses, so any eleven imply the last.
    assert slots[slots.feature == "diag_main"].selected.sum() >= 11
    accuracy = slots.groupby("last_step").accuracy.first()
    assert accuracy[slots[slots.selected].last_step.min()] == accuracy.max()


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (training.tune_stay_model, 50),
        (training.feature_group_ablation, 6),
        (training.backtest_by_quarter, 0),
        (training.validate_across_districts, 0),
        (training.recursive_feature_elimination, 22),
        (training.svm_weights, 0),
        (training.svm_regularization_path, 0),
        (training.feature_principal_components, 0),
    ],
)
def test_studies_handle_empty_input(spark, barren_dir, query, n_rows):
    assert query(spark, barren_dir).count() == n_rows
