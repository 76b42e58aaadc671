"""Queries that replay stored tables through incremental jobs and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.jobs.upsert import TrainingStays
from bedspan.plans import shared_sql as sql
from bedspan.plans.scoring import SCORE_ADMISSIONS_SQL
from bedspan.sources.folders import new_work_folder_path
from bedspan.sources.tables import read_table
from bedspan.streaming.admissions import AdmissionPredictions, LabelledAdmissions
from bedspan.streaming.exports import PreparedExports
from bedspan.streaming.learning import StreamingVocabulary, OnlineSvm
from bedspan.streaming.monitoring import MissingMeasures, WeeklyAccuracy
from bedspan.streaming.runner import replay_by_quarter, replay_table


def upsert_training_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all resends and corrections, then return each stay's latest version if it is valid."""
    table = TrainingStays(spark, new_work_folder_path(spark, "training-stays"))
    table.catch_up(read_table(spark, data_dir, "stays"))
    return table.current().select(
        "id", "record_id", "hospital_id", "diag_main", "diag_sec", "stay_days", "label"
    )


UPSERT_TRAINING_STAYS_SQL = f"""
SELECT id, record_id, hospital_id, diag_main, diag_sec, stay_days, {sql.LABEL_SQL} AS label
FROM (SELECT DISTINCT ON (id) * FROM stays ORDER BY received_at DESC, record_id DESC)
WHERE id IS NOT NULL AND stay_days BETWEEN 1 AND 300
"""


def stream_prepare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, filter and bucketize a stream of export lines."""
    job = PreparedExports(spark, new_work_folder_path(spark, "prepared-exports"))
    job.start(replay_table(spark, data_dir, "stay_export_lines")).awaitTermination()
    return job.read()


STREAM_PREPARE_EXPORTS_SQL = f"""
WITH {sql.EXPORTS_CTES}
SELECT row_key AS line_id, coalesce(id, -1000) AS id, label, {sql.BUCKETS_SQL} FROM valid
"""


def stream_score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of admissions with every scorecard, writing each prediction once."""
    job = AdmissionPredictions(
        spark, new_work_folder_path(spark, "admission-predictions")
    )
    scorecard_entries = read_table(spark, data_dir, "scorecards")
    job.start(
        replay_table(spark, data_dir, "admissions"), scorecard_entries
    ).awaitTermination()
    return job.read()


STREAM_SCORE_ADMISSIONS_SQL = f"""
SELECT id, scorecard, hospital_id, prediction,
    greatest(score_1, score_2, score_3, score_4) AS top_score
FROM ({SCORE_ADMISSIONS_SQL}) JOIN (SELECT DISTINCT id, hospital_id FROM admissions) USING (id)
"""


def stream_label_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows by joining admissions to discharge notices that arrive weeks later."""
    job = LabelledAdmissions(spark, new_work_folder_path(spark, "labelled-admissions"))
    streams = [
        replay_table(spark, data_dir, name) for name in ("admissions", "discharges")
    ]
    job.start(*streams).awaitTermination()
    return job.read().select("id", "notice_id", "status", "stay_days", "label")


STREAM_LABEL_ADMISSIONS_SQL = f"""
SELECT id, notice_id,
    CASE WHEN notice_id IS NULL THEN 'open' WHEN stay_days BETWEEN 1 AND 300 THEN 'labelled'
        ELSE 'rejected' END AS status,
    stay_days, if(status = 'labelled', {sql.LABEL_SQL}, NULL) AS label
FROM (SELECT DISTINCT id FROM admissions)
LEFT JOIN (
    SELECT DISTINCT ON (stay_id) * FROM discharges ORDER BY received_at DESC, notice_id DESC
) ON id = stay_id
"""


def stream_weekly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly accuracy per forecaster and stay range, updating it for late outcomes."""
    job = WeeklyAccuracy(spark, new_work_folder_path(spark, "weekly-accuracy"))
    job.start(replay_table(spark, data_dir, "forecasts")).awaitTermination()
    return job.read()


STREAM_WEEKLY_ACCURACY_SQL = f"""
WITH {sql.FORECASTS_CTES}
SELECT forecaster, date_trunc('week', make_timestamp(epoch_us(forecast_at)))::DATE AS week_start,
    label, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct,
    avg((prediction = label)::INT) AS hit_rate
FROM guessed WHERE forecast_at IS NOT NULL GROUP BY ALL
"""


def stream_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions missing each measure, per hospital, over a seven-day sliding window."""
    job = MissingMeasures(spark, new_work_folder_path(spark, "missing-measures"))
    job.start(replay_table(spark, data_dir, "admissions")).awaitTermination()
    return job.read()


_MISSING_COUNTS = ", ".join(
    f"count(*) FILTER ({sql.bucket_sql(measure)} = 0) AS missing_{measure}"
    for measure in sql.MEASURE_CUTS
)
STREAM_MISSING_MEASURES_SQL = f"""
WITH {sql.ADMISSIONS_CTES}
SELECT hospital_id, make_timestamp(epoch_us(admitted_at))::DATE - days_back::INT AS window_start,
    count(*) AS n_admissions, {_MISSING_COUNTS}
FROM admitted, range(7) r(days_back) WHERE admitted_at IS NOT NULL GROUP BY ALL
"""


def stream_code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the five code vocabularies on each micro-batch without rescanning earlier data."""
    job = StreamingVocabulary(spark, new_work_folder_path(spark, "live-vocabulary"))
    job.start(replay_table(spark, data_dir, "stays")).awaitTermination()
    return job.read()


STREAM_CODE_VOCABULARY_SQL = (
    f"WITH {sql.STAYS_CTES} SELECT * EXCLUDE (n_rows) FROM vocabulary"
)


def stream_online_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per arrival quarter for an online SVM trained on the preceding quarters."""
    job = OnlineSvm(spark, new_work_folder_path(spark, "online-svm"))
    for stays in replay_by_quarter(spark, data_dir, "stays"):
        job.start(stays).awaitTermination()
    return job.read()
