"""Test metrics against `pyspark.ml`, and calibration and bootstrapping against brute force."""

import numpy as np
import pytest
from bedspan.operators import ranking
from bedspan.plans import evaluation, inputs
from tests import brute_force
from tests.support import to_sorted_tuples


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "barren_dir"])
def test_calibration_matches_brute_force_isotonic_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts_pdf = inputs.read_labelled_forecasts(spark, data_dir).toPandas()
    scored_pdf = forecasts_pdf.assign(is_long=forecasts_pdf.label == 4)[
        np.isfinite(forecasts_pdf.score_4)
    ]
    expected = []
    for forecaster, group in scored_pdf.groupby("forecaster"):
        counts = group.groupby("score_4").is_long.agg(n_rows="size", n_long="sum")
        fitted = brute_force.isotonic_fit(
            counts.n_rows.tolist(), counts.n_long.tolist()
        )
        for rate, block in counts.groupby(np.array(fitted)):
            bounds = block.index.min(), block.index.max()
            expected.append(
                (
                    forecaster,
                    *bounds,
                    block.n_rows.sum(),
                    block.n_long.sum(),
                    float(rate),
                )
            )
    assert to_sorted_tuples(
        evaluation.calibrate_long_stay_scores(spark, data_dir)
    ) == sorted(expected)


def test_isotonic_calibration_does_not_pool_all_blocks_in_one_task(spark, monkeypatch):
    original_pool = ranking._pool

    def pool_with_size_limit(blocks):
        if len(blocks) > 50:
            raise ValueError(f"{len(blocks)} runs in one task")
        return original_pool(blocks)

    monkeypatch.setattr(ranking, "_pool", pool_with_size_limit)
    scores = [1.05**power for power in range(-500, 500)]
    rows = [("ward", score, 4) for score in scores] + [
        ("ward", -score, 1) for score in scores
    ]
    scored_df = spark.createDataFrame(
        rows, "forecaster string, score_4 double, label int"
    )
    assert to_sorted_tuples(
        ranking.fit_isotonic_calibration(scored_df, ["forecaster"])
    ) == [
        ("ward", -scores[-1], -scores[0], 1000, 0, 0.0),
        ("ward", scores[0], scores[-1], 1000, 1000, 1.0),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "barren_dir"])
def test_f1_intervals_match_brute_force_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts_pdf = (
        inputs.read_labelled_forecasts(spark, data_dir)
        .where("prediction IS NOT NULL")
        .toPandas()
    )
    intervals = to_sorted_tuples(evaluation.bootstrap_f1_intervals(spark, data_dir))
    assert intervals == to_sorted_tuples(
        evaluation.bootstrap_f1_intervals(spark, data_dir)
    )
    assert len(intervals) == forecasts_pdf.forecaster.nunique()
    for forecaster, n_rows, macro_f1, low, high in intervals:
        rows = forecasts_pdf.loc[
            forecasts_pdf.forecaster == forecaster, ["label", "prediction"]
        ].to_numpy()
        assert n_rows == len(rows) and macro_f1 == pytest.approx(
            brute_force.macro_f1(*rows.T)
        )
        resamples = np.random.default_rng(0).choice(rows, (1000, n_rows))
        f1_scores = [brute_force.macro_f1(*resample.T) for resample in resamples]
        assert np.percentile(f1_scores, 0.5) <= low <= np.percentile(f1_scores, 6)
        assert np.percentile(f1_scores, 94) <= high <= np.percentile(f1_scores, 99.5)
