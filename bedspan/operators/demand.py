"""Forecast bed occupancy for current inpatients from their predicted stay ranges."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    date_diff,
    desc,
    flatten,
    lead,
    lit,
    posexplode,
    sort_array,
    try_divide,
    try_element_at,
)

from bedspan.functions.dates import utc_date
from bedspan.operators.cleaning import label_valid_stays, deduplicate_admissions
from bedspan.operators.scorecards import Scorecards
from bedspan.operators.skew import LookupTable

HORIZON_DAYS = 28

_FORECAST_KEYS = ["scorecard", "prediction"]


def expected_beds(
    stays: DataFrame,
    admissions: DataFrame,
    discharges: DataFrame,
    scorecards: Scorecards,
    as_of_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute `n_inpatients` and `expected_beds` per scorecard, hospital and `days_ahead`.

    Only records received before 00:00 UTC on `as_of_date` are used. An inpatient's cohort is the
    completed stays with the same prediction that lasted at least as long as the current stay so
    far. The probability of still occupying a bed on a given day is the cohort's survival rate on
    that day, or 0 if the cohort is empty.
    """
    cutoff = datetime.combine(as_of_date, time(), UTC)
    received_before_cutoff = col("received_at") < cutoff
    discharged_ids = (
        discharges.where(received_before_cutoff)
        .select(col("stay_id").alias("id"))
        .distinct()
    )
    inpatients = (
        deduplicate_admissions(
            admissions.where(received_before_cutoff & (col("admitted_at") < cutoff))
        )
        .join(discharged_ids, "id", "left_anti")
        .withColumn("elapsed", date_diff(lit(as_of_date), utc_date("admitted_at")))
    )
    inpatient_counts = (
        scorecards.score(inpatients, ["id", "hospital_id", "elapsed"])
        .groupBy(*_FORECAST_KEYS, "hospital_id", "elapsed")
        .count()
    )
    history = scorecards.score(
        label_valid_stays(stays.where(received_before_cutoff)),
        ["record_id", "stay_days"],
    )
    joined_df = LookupTable(_survival_counts(history), _FORECAST_KEYS).join(
        inpatient_counts, "left"
    )

    def get_survival_count(days_ahead: int) -> Column:
        return try_element_at("n_lasting", col("elapsed") + days_ahead)

    # A single aggregation sums every day in the same order, so floating-point rounding cannot
    # make occupancy increase on a later day.
    daily_beds = [
        coalesce(
            F.sum(
                col("count")
                * try_divide(get_survival_count(day), get_survival_count(0))
            ),
            lit(0.0),
        )
        for day in range(1, horizon_days + 1)
    ]
    return (
        joined_df.groupBy("scorecard", "hospital_id")
        .agg(F.sum("count").alias("n_inpatients"), array(*daily_beds).alias("beds"))
        .select("*", posexplode("beds").alias("day", "expected_beds"))
        .withColumn("days_ahead", col("day") + 1)
        .select(
            "scorecard", "hospital_id", "days_ahead", "n_inpatients", "expected_beds"
        )
    )


def _survival_counts(history: DataFrame) -> DataFrame:
    """Build the `n_lasting` array per forecast: counts of stays lasting at least 1, 2, 3... days."""
    duration_window = Window.partitionBy(*_FORECAST_KEYS).orderBy(desc("stay_days"))
    gap_days = col("stay_days") - lead("stay_days", default=0).over(duration_window)
    step = array_repeat(F.sum("count").over(duration_window), gap_days)
    steps_df = (
        history.groupBy(*_FORECAST_KEYS, "stay_days").count().withColumn("step", step)
    )
    survival_counts = sort_array(flatten(collect_list("step")), asc=False)
    return steps_df.groupBy(*_FORECAST_KEYS).agg(survival_counts.alias("n_lasting"))
