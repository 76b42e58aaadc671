"""Tests for the physical plan properties that queries need in order to scale."""

import re
import threading

import pytest

from bedspan.operators import tasks
from bedspan.operators.encoding import encode
from bedspan.plans import evaluation, inputs, preparation, profiling, scoring
from bedspan.streaming import runner
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.filter_valid_stays,
        preparation.preview_stays,
        preparation.impute_missing_values,
        preparation.bucketize_measures,
        preparation.recode_indicators,
        preparation.clean_code_lists,
        preparation.tokenize_code_lists,
        preparation.assign_cv_folds,
    ],
)
def test_row_level_transforms_push_down_filters_and_avoid_shuffle(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert "GreaterThan(stay_days,0), LessThanOrEqual(stay_days,300)" in plan
    assert "Exchange" not in plan


def test_encoding_avoids_shuffle_and_python_udfs(learnable):
    plan = get_physical_plan(encode(learnable.stays, learnable.layout))
    assert not re.search("Exchange|Python|Arrow", plan)


def test_evaluation_report_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(evaluation.evaluation_report(spark, small_dir))
    assert "ReadSchema: struct<forecaster:string,prediction:int,stay_days:int>" in plan


@pytest.mark.parametrize(
    "query", [preparation.code_vocabulary, evaluation.errors_by_diagnosis]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, small_dir))
    )


def test_all_vocabularies_are_built_in_one_scan(spark, small_dir):
    assert (
        get_physical_plan(preparation.code_vocabulary(spark, small_dir)).count(
            "ReadSchema"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.measure_profile,
        profiling.cut_point_impurity,
        evaluation.roc_auc_by_range,
        evaluation.long_stay_threshold_curve,
    ],
)
def test_running_totals_scan_input_once(spark, small_dir, settings, query):
    settings("spark.sql.adaptive.enabled", False)
    assert get_physical_plan(query(spark, small_dir)).count("ReadSchema") == 1


def test_explanations_shuffle_admissions_once(spark, small_dir):
    plan = get_physical_plan(scoring.explain_admission_scores(spark, small_dir))
    assert plan.count("hashpartitioning") == 1


def test_only_small_inputs_are_repartitioned(spark, medium_dir, monkeypatch):
    assert "Exchange" in get_physical_plan(
        inputs.read_valid_stays_repartitioned(spark, medium_dir)
    )
    monkeypatch.setattr(tasks, "SMALL_INPUT_BYTES", 1000)
    assert "Exchange" not in get_physical_plan(
        inputs.read_valid_stays_repartitioned(spark, medium_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.evaluate_scorecards,
        profiling.diagnosis_pair_stays,
        profiling.vocabulary_coverage,
    ],
)
def test_terms_are_looked_up_without_shuffling_stays(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(tasks, "SMALL_INPUT_BYTES", 0)
    assert not re.search(
        r"hashpartitioning\((record_id|codes)",
        get_physical_plan(query(spark, small_dir)),
    )


def test_concurrent_jobs_have_isolated_local_properties(spark):
    barrier = threading.Barrier(2)

    def set_and_get_property(value: str) -> str:
        spark.sparkContext.setLocalProperty("trial", value)
        barrier.wait(timeout=30)
        return spark.sparkContext.getLocalProperty("trial")

    assert tasks.side_by_side(spark, set_and_get_property, ["a", "b"], 2) == ["a", "b"]


def test_explanations_avoid_explode_window_and_join(spark, small_dir):
    plan = get_physical_plan(scoring.explain_admission_scores(spark, small_dir))
    assert not re.search("Generate|Window|Join", plan)


def test_encoding_avoids_interpreted_lambda_expressions(learnable):
    assert "lambdafunction" not in get_physical_plan(
        encode(learnable.stays, learnable.layout)
    )


def test_replay_by_quarter_limits_rows_per_file(spark, learnable_dir, monkeypatch):
    monkeypatch.setattr(runner, "_MOST_FILE_ROWS", 20)
    monkeypatch.setattr(
        runner, "follow_table", lambda spark, path, *_: spark.read.parquet(path)
    )
    quarter_df = next(runner.replay_by_quarter(spark, learnable_dir, "stays"))
    rows_per_file = [
        n for _, n in quarter_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_file) > 1 and max(rows_per_file) == 20
