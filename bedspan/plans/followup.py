"""Queries on stay outcomes: bed occupancy, open stays, label corrections and model accuracy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from bedspan.functions.dates import utc_period_start
from bedspan.jobs.promote import ModelRegistry
from bedspan.operators import metrics, outcomes
from bedspan.operators.cleaning import label_valid_stays
from bedspan.operators.demand import expected_beds
from bedspan.operators.reuse import materialize
from bedspan.operators.scorecards import Scorecards
from bedspan.operators.splitting import assign_splits, is_train, filter_train_rows
from bedspan.plans import inputs, scoring
from bedspan.plans import shared_sql as sql
from bedspan.schema import PATIENT_RECORD
from bedspan.sources.folders import new_work_folder_path
from bedspan.sources.tables import read_table

FORECAST_DAY = date(2025, 7, 1)


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's nightly bed occupancy from admission dates and stay lengths."""
    return outcomes.bed_census(
        outcomes.get_latest_records(read_table(spark, data_dir, "stays"))
    )


DAILY_BED_CENSUS_SQL = """
WITH spans AS (
    SELECT hospital_id, make_timestamp(epoch_us(admitted_at))::DATE AS first_day,
        first_day + stay_days AS last_day
    FROM (SELECT DISTINCT ON (id) * FROM stays ORDER BY received_at DESC, record_id DESC)
    WHERE id IS NOT NULL AND admitted_at IS NOT NULL AND stay_days BETWEEN 1 AND 300
),
calendar AS (
    SELECT hospital_id,
        unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS day
    FROM spans GROUP BY hospital_id
)
SELECT c.hospital_id, day, count(*) FILTER (day = first_day) AS n_admitted,
    count(*) FILTER (day = last_day) AS n_discharged,
    count(*) FILTER (day >= first_day AND day < last_day) AS n_occupied
FROM calendar c JOIN spans s ON c.hospital_id IS NOT DISTINCT FROM s.hospital_id GROUP BY ALL
"""


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's Kaplan-Meier length-of-stay curve, with open stays censored."""
    discharges = read_table(spark, data_dir, "discharges")
    return outcomes.stay_survival(inputs.read_admissions(spark, data_dir), discharges)


STAY_SURVIVAL_CURVE_SQL = f"""
WITH {sql.ADMISSIONS_CTES},
followed AS (
    SELECT hospital_id, notice_id IS NOT NULL AS ended,
        if(ended, stay_days,
            (SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM discharges)
            - make_timestamp(epoch_us(admitted_at))::DATE) AS days
    FROM admitted LEFT JOIN (
        SELECT DISTINCT ON (stay_id) * FROM discharges ORDER BY received_at DESC, notice_id DESC
    ) ON id = stay_id
    WHERE notice_id IS NULL OR stay_days BETWEEN 1 AND 300
),
steps AS (
    SELECT s.hospital_id, s.days::INT AS stay_days, count(*) AS n_at_risk,
        count(*) FILTER (f.ended AND f.days = s.days) AS n_discharged
    FROM (SELECT DISTINCT hospital_id, days FROM followed WHERE ended) s
    JOIN followed f ON s.hospital_id IS NOT DISTINCT FROM f.hospital_id AND f.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - n_discharged / n_at_risk) OVER (PARTITION BY hospital_id ORDER BY stay_days)
    AS share_remaining
FROM steps
"""


def label_correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label noise per hospital: how often resent records change a stay's label."""
    return outcomes.label_corrections(read_table(spark, data_dir, "stays"))


LABEL_CORRECTION_RATES_SQL = f"""
WITH versions AS (
    SELECT list(hospital_id ORDER BY received_at, record_id)[-1] AS hospital_id,
        list(if(stay_days BETWEEN 1 AND 300, {sql.LABEL_SQL}, 0) ORDER BY received_at, record_id)
            AS labels
    FROM stays WHERE id IS NOT NULL GROUP BY id
)
SELECT hospital_id, count(*) AS n_stays, count(*) FILTER (len(labels) > 1) AS n_resent,
    count(*) FILTER (labels[1] > 0 AND labels[-1] NOT IN (0, labels[1])) AS n_relabelled,
    count(*) FILTER (labels[1] > 0 AND labels[-1] = 0) AS n_withdrawn,
    count(*) FILTER (labels[1] = 0 AND labels[-1] > 0) AS n_restored
FROM versions GROUP BY hospital_id
"""


def deployed_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy by admission month, to detect when it needs retraining.

    Predictions are evaluated against the discharge notices received later.
    """
    month = utc_period_start("admitted_at", "month").alias("admitted_month")
    labelled_predictions = (
        scoring.train_and_score_admissions(spark, data_dir)
        .join(inputs.read_admissions(spark, data_dir).select("id", month), "id")
        .join(
            label_valid_stays(
                outcomes.get_latest_notices(read_table(spark, data_dir, "discharges"))
            ),
            "id",
        )
    )
    group_cols = ["admitted_month"]
    return metrics.accuracy(
        metrics.confusion_counts(labelled_predictions, group_cols), group_cols
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with discharged admissions, and promote the new model only if it performs better."""
    notices = label_valid_stays(
        outcomes.get_latest_notices(read_table(spark, data_dir, "discharges"))
    )
    split_df = assign_splits(
        inputs.read_admissions_repartitioned(spark, data_dir).join(
            notices, "id", "left"
        ),
        ["id"],
    )
    subset = when(col("label").isNotNull(), col("subset"))
    admissions = materialize(
        split_df.withColumn("subset", subset), "labelled-admissions"
    )
    history, recent = (
        df.select(*PATIENT_RECORD.names)
        for df in (
            inputs.read_all_stays_repartitioned(spark, data_dir),
            filter_train_rows(admissions),
        )
    )
    registry = ModelRegistry(spark, new_work_folder_path(spark, "model-versions"))
    old = registry.train(history)
    new = registry.train(history.unionByName(recent))
    registry.challenge(old, admissions.where(~is_train()))
    promoted = registry.challenge(new, admissions.where(~is_train()))
    layout, model = registry.load(new)
    for name, version in {
        "old_prediction": old,
        "new_prediction": new,
        "prediction": None,
    }.items():
        admissions = registry.predict(admissions, name, version)
    return admissions.select(
        "id",
        "label",
        "subset",
        lit(model.n_train).cast("long").alias("n_train"),
        lit(layout.width).alias("n_features"),
        "old_prediction",
        "new_prediction",
        lit(promoted).alias("promoted"),
        "prediction",
    )


def forecast_bed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's bed demand from current inpatients over the next 28 days."""
    tables = [
        read_table(spark, data_dir, name) for name in ("admissions", "discharges")
    ]
    scorecards = Scorecards(read_table(spark, data_dir, "scorecards"))
    return expected_beds(
        inputs.read_all_stays_repartitioned(spark, data_dir),
        *tables,
        scorecards,
        FORECAST_DAY,
    )


_CUTOFF = f"epoch_us(DATE '{FORECAST_DAY}')"
FORECAST_BED_DEMAND_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.ADMISSIONS_CTES},
history AS (
    WITH {sql.build_scoring_ctes("valid")}
    SELECT scorecard, prediction, stay_days, count(*) AS n
    FROM predicted JOIN valid USING (row_key) WHERE epoch_us(received_at) < {_CUTOFF} GROUP BY ALL
),
inpatients AS (
    WITH {sql.build_scoring_ctes("admitted")}
    SELECT id, scorecard, prediction, hospital_id,
        DATE '{FORECAST_DAY}' - make_timestamp(epoch_us(admitted_at))::DATE AS elapsed
    FROM predicted JOIN admitted USING (row_key)
    WHERE epoch_us(received_at) < {_CUTOFF} AND epoch_us(admitted_at) < {_CUTOFF}
        AND NOT EXISTS (FROM discharges WHERE stay_id = id AND epoch_us(received_at) < {_CUTOFF})
),
chances AS (
    SELECT id, scorecard, hospital_id, days_ahead::INT AS days_ahead,
        sum(n) FILTER (stay_days >= elapsed + days_ahead) / sum(n) FILTER (stay_days >= elapsed)
            AS chance
    FROM inpatients LEFT JOIN history USING (scorecard, prediction), range(1, 29) r(days_ahead)
    GROUP BY ALL
)
SELECT scorecard, hospital_id, days_ahead, count(*) AS n_inpatients,
    coalesce(sum(chance), 0) AS expected_beds
FROM chances GROUP BY ALL
"""
