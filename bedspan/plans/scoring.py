"""Queries that predict stay ranges for admissions using a trained model, scorecards or a baseline."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.jobs import predict
from bedspan.operators.code_stats import predict_modal_range_by_diagnosis
from bedspan.operators.scorecards import Scorecards
from bedspan.plans import inputs
from bedspan.plans import shared_sql as sql
from bedspan.sources.folders import new_work_folder_path
from bedspan.sources.tables import read_table


def train_and_score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on completed stays and save the model, then load it to score new admissions."""
    model_dir = new_work_folder_path(spark, "model")
    output_dir = new_work_folder_path(spark, "predictions")
    predict.train(inputs.read_all_stays_repartitioned(spark, data_dir), model_dir)
    admissions = read_table(spark, data_dir, "admissions")
    return predict.score_with_model(admissions, model_dir, output_dir)


def score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score admissions with each scorecard and write the scores and predicted stay ranges."""
    return predict.score_with_scorecards(
        read_table(spark, data_dir, "admissions"),
        read_table(spark, data_dir, "scorecards"),
        new_work_folder_path(spark, "predictions"),
    )


SCORE_ADMISSIONS_SQL = f"""
WITH {sql.ADMISSIONS_CTES}, {sql.build_scoring_ctes("admitted")}
SELECT row_key AS id, scorecard, prediction,
    by_range[1] AS score_1, by_range[2] AS score_2, by_range[3] AS score_3, by_range[4] AS score_4
FROM predicted
"""


def explain_admission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive feature contributions to each admission's predicted range."""
    return _load_scorecards(spark, data_dir).explain(
        inputs.read_admissions_repartitioned(spark, data_dir), "id"
    )


EXPLAIN_ADMISSION_SCORES_SQL = f"""
WITH {sql.ADMISSIONS_CTES}, {sql.build_scoring_ctes("admitted")}
SELECT row_key AS id, scorecard,
    row_number() OVER (
        PARTITION BY row_key, scorecard ORDER BY contribution DESC, feature, term
    )::INT AS place,
    prediction, feature, term, contribution
FROM points JOIN predicted USING (row_key, scorecard)
WHERE k = prediction AND contribution > 0 QUALIFY place <= 3
"""


def evaluate_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correct prediction counts and hinge loss per scorecard and range on valid stays."""
    return _load_scorecards(spark, data_dir).evaluate(
        inputs.read_valid_stays_repartitioned(spark, data_dir), "record_id"
    )


EVALUATE_SCORECARDS_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.build_scoring_ctes("valid")}
SELECT scorecard, k AS stay_range, count(*) FILTER (label = k) AS n_actual,
    count(*) FILTER (prediction = k) AS n_predicted,
    count(*) FILTER (label = k AND prediction = k) AS n_correct,
    avg(greatest(0, 1 - if(label = k, 1, -1) * by_range[k])) FILTER (label IS NOT NULL)
        AS hinge_loss
FROM (SELECT DISTINCT scorecard, k FROM entries)
LEFT JOIN (predicted JOIN valid USING (row_key)) USING (scorecard)
GROUP BY ALL
"""


def diagnosis_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most frequent stay range for each admission's main diagnosis, as a baseline."""
    stays = inputs.read_valid_stays(spark, data_dir)
    admissions = inputs.read_admissions(spark, data_dir)
    return predict_modal_range_by_diagnosis(stays, admissions)


DIAGNOSIS_BASELINE_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.ADMISSIONS_CTES},
usual AS (
    SELECT diagnosis, sum(n)::BIGINT AS support, first(label ORDER BY n DESC, label) AS label
    FROM (SELECT {sql.DIAGNOSIS_SQL} AS diagnosis, label, count(*) AS n FROM valid GROUP BY ALL)
    GROUP BY diagnosis
),
overall AS (SELECT label FROM valid GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
SELECT id, diagnosis, coalesce(support, 0) AS n_support,
    coalesce(label, (SELECT label FROM overall)) AS prediction
FROM (SELECT id, {sql.DIAGNOSIS_SQL} AS diagnosis FROM admitted) LEFT JOIN usual USING (diagnosis)
"""


def _load_scorecards(spark: SparkSession, data_dir: str) -> Scorecards:
    return Scorecards(read_table(spark, data_dir, "scorecards"))
