"""Tests that queries on small synthetic datasets match hand-calculated results."""

from datetime import date

import pytest
from pytest import approx

from bedspan.plans import evaluation, followup, profiling
from tests.support import parse_utc_timestamp, to_sorted_tuples, write_tables

# Two short stays with code A (one lists it three times) and two longer stays with code B.
FOUR_STAYS = [
    {"stay_days": 5, "diag_main": "A,a,A", "pfeiffer": 1.0, "readmission": 0},
    {"stay_days": 6, "diag_main": "A", "pfeiffer": 2.0, "readmission": 0},
    {"stay_days": 20, "diag_main": "B", "pfeiffer": 2.0, "readmission": 0},
    {"stay_days": 30, "diag_main": "B", "pfeiffer": 9.0, "readmission": 1},
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_timestamp_fields(timestamp: str, *columns: str) -> dict:
    return dict.fromkeys(columns, parse_utc_timestamp(timestamp))


def test_chi_square_features(run):
    slots = run(profiling.chi_square_features, stays=FOUR_STAYS)
    actual = {row[:2]: row[2:] for row in to_sorted_tuples(slots.drop("slot"))}
    # The four cells differ from their expected counts by 1 (from 1), then by 1/2 (from 3/2, 3/2, 1/2, 1/2).
    assert actual["diag_main", "a"] == (2, approx(4))
    assert actual["readmission", "0"] == (3, approx(4 / 3))
    assert actual["diag_sec", "0"] == (4, 0)


def test_scaling_statistics(run):
    slots = run(profiling.feature_scaling_stats, stays=FOUR_STAYS).where("term = 'a'")
    # The term counts 3, 1, 0 and 0 have mean 1, and their squared deviations sum to 6.
    assert to_sorted_tuples(slots.drop("slot")) == [
        ("diag_main", "a", 2, 3, 1.0, approx(2**0.5))
    ]


def test_cut_point_impurity(run):
    # Each cut point isolates one stay and leaves three with a Gini impurity of 1 - 1/9 - 4/9.
    assert to_sorted_tuples(run(profiling.cut_point_impurity, stays=FOUR_STAYS)) == [
        ("pfeiffer", 2.0, 1, 3, approx(1 / 3)),
        ("pfeiffer", 9.0, 3, 1, approx(1 / 3)),
    ]


def test_category_drift(run):
    admissions = [
        {"readmission": n, **make_timestamp_fields("2025-02-28T23:59", "admitted_at")}
        for n in (0, 2)
    ]
    drift = run(profiling.category_drift, stays=FOUR_STAYS, admissions=admissions)
    # The proportions of categories 0, 1 and 2 shift from 3/4, 1/4 and 0 to 1/2, 0 and 1/2.
    expected = (date(2025, 2, 1), "readmission", 4, 2, 1, approx(0.5))
    assert to_sorted_tuples(drift.where("feature = 'readmission'")) == [expected]


def test_vocabulary_coverage(run):
    stays = [
        {"stay_days": 5, "diag_sec": codes}
        for codes in ("a,b,c,d,e,f,g,h,i,j,k", "a,j", ",")
    ]
    actual = run(profiling.vocabulary_coverage, stays=stays).where(
        "list_name = 'diag_sec'"
    )
    assert to_sorted_tuples(actual)[:2] == [
        ("diag_sec", 10, 11, 13, 12, 2),
        ("diag_sec", 100, 11, 13, 13, 3),
    ]


def test_compare_forecasters(run):
    predictions_by_forecaster = {"a": [1, 1, 1, 1, 2, 2], "b": [1, 2, 2, 2, 1, 2, 1]}
    forecasts = [
        {
            "forecaster": name,
            "stay_id": stay_id,
            "prediction": prediction,
            "stay_days": 5,
        }
        for name, predictions in predictions_by_forecaster.items()
        for stay_id, prediction in enumerate(predictions)
    ]
    actual = run(evaluation.compare_forecasters, forecasts=forecasts)
    assert to_sorted_tuples(actual) == [
        ("a", "b", 6, 1, 3, 1, 1, (3 - 1) ** 2 / (3 + 1))
    ]


def test_ordinal_agreement(run):
    cases = [(5, 1), (20, 1), (100, 2)]
    forecasts = [
        {"forecaster": "a", "stay_days": days, "prediction": k} for days, k in cases
    ]
    # The errors are 0, -1 and -2. Squared differences over all nine pairs sum to 10 + 10 + 5.
    expected = ("a", 3, 2, approx(-1), approx(1), approx(1 - (5 / 3) / (25 / 9)))
    assert to_sorted_tuples(run(evaluation.ordinal_agreement, forecasts=forecasts)) == [
        expected
    ]


def test_bed_census(run):
    stays = [
        {
            "id": 1,
            "hospital_id": 9,
            "stay_days": 3,
            **make_timestamp_fields("2023-01-01T23:00", "admitted_at"),
        },
        {
            "id": 2,
            "hospital_id": 9,
            "stay_days": 1,
            **make_timestamp_fields("2023-01-02", "admitted_at"),
        },
    ]
    daily_counts = [(1, 1, 0, 1), (2, 1, 0, 2), (3, 0, 1, 1), (4, 0, 1, 0)]
    expected = [(9, date(2023, 1, day), *counts) for day, *counts in daily_counts]
    assert to_sorted_tuples(run(followup.daily_bed_census, stays=stays)) == expected


def test_survival_curve(run):
    admission_dates = ["2025-01-01"] * 3 + ["2025-01-08"]
    admissions = [
        {"hospital_id": 9, **make_timestamp_fields(day, "admitted_at")}
        for day in admission_dates
    ]
    received_at = make_timestamp_fields("2025-01-11", "received_at")
    discharges = [
        {"stay_id": 1, "stay_days": 2, **received_at},
        {"stay_id": 2, "stay_days": 5, **received_at},
    ]
    # Two stays end on days 2 and 5. One of the open stays is right-censored after three days.
    actual = run(
        followup.stay_survival_curve, admissions=admissions, discharges=discharges
    )
    assert to_sorted_tuples(actual) == [
        (9, 2, 4, 1, approx(3 / 4)),
        (9, 5, 2, 1, approx(3 / 8)),
    ]


def test_label_corrections(run):
    versions = {1: [5], 2: [5, 6], 3: [5, 50], 4: [5, None], 5: [0, 5], 6: [5, 50, 5]}
    stays = [
        {"id": stay_id, "stay_days": days}
        for stay_id, history in versions.items()
        for days in history
    ]
    assert to_sorted_tuples(run(followup.label_correction_rates, stays=stays)) == [
        (None, 6, 5, 1, 1, 1)
    ]


def test_bed_demand(run):
    admission_dates = [
        "2025-06-30",
        "2025-06-25",
        "2025-01-01",
        "2025-06-30",
        "2025-07-01",
    ]
    actual = run(
        followup.forecast_bed_demand,
        stays=FOUR_STAYS,
        admissions=[
            make_timestamp_fields(day, "admitted_at") for day in admission_dates
        ],
        discharges=[
            {"stay_id": 4},
            {"stay_id": 1, **make_timestamp_fields("2025-07-01", "received_at")},
        ],
        scorecards=[{"scorecard": "flat", "feature": "intercept"}],
    )
    beds = dict(
        to_sorted_tuples(
            actual.where("n_inpatients = 3").select("days_ahead", "expected_beds")
        )
    )
    # Comparable past stays: four for the patient at day 1, three for the one at day 6, none for the third.
    expected = {1: 1 + 2 / 3, 5: 3 / 4 + 2 / 3, 15: 1 / 2 + 1 / 3, 28: 1 / 4}
    assert {day: beds[day] for day in expected} == approx(expected)
