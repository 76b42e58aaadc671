"""Queries that evaluate logged forecasts against actual lengths of stay."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators import audit, metrics, ranking
from bedspan.plans import inputs
from bedspan.plans import shared_sql as sql
from bedspan.sources.tables import read_table

_BY = ["forecaster"]

_LONG_STAY_POINTS = """
points AS (
    SELECT forecaster, score_4 AS score, count(*) AS n, count(*) FILTER (stay_days > 70) AS n_long
    FROM judged WHERE isfinite(score_4) GROUP BY ALL
)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each forecaster's confusion matrix of actual versus predicted ranges."""
    return metrics.square_matrix(_compute_confusion_counts(spark, data_dir), _BY)


CONFUSION_MATRIX_SQL = f"""
WITH {sql.FORECASTS_CTES}
SELECT forecaster, label, prediction, count(forecast_id) AS n_rows
FROM (SELECT DISTINCT forecaster, label FROM guessed)
JOIN (SELECT DISTINCT forecaster, label AS prediction FROM guessed) USING (forecaster)
LEFT JOIN guessed USING (forecaster, label, prediction)
GROUP BY ALL
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's accuracy with the majority-class baseline."""
    return metrics.accuracy(_compute_confusion_counts(spark, data_dir), _BY)


FORECAST_ACCURACY_SQL = f"""
WITH {sql.FORECASTS_CTES}
SELECT forecaster, sum(n)::BIGINT AS n_rows, sum(hits)::BIGINT AS n_correct,
    {sql.percent_sql("sum(hits) / sum(n)")} AS accuracy_pct,
    first(label ORDER BY n DESC, label) AS majority_label,
    {sql.percent_sql("max(n) / sum(n)")} AS majority_pct
FROM (
    SELECT forecaster, label, count(*) AS n, count(*) FILTER (prediction = label) AS hits
    FROM guessed GROUP BY ALL
) GROUP BY forecaster
"""


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and per-range precision, recall and F1 with 95% CIs, per forecaster."""
    return metrics.range_report(_compute_confusion_counts(spark, data_dir), _BY).drop(
        "predicted"
    )


EVALUATION_REPORT_SQL = f"""
WITH {sql.FORECASTS_CTES},
names(k, range_name) AS (
    VALUES (1, 'less than 12 days'), (2, 'between 12 and 41 days'),
        (3, 'between 42 to 70 days'), (4, 'more than 70 days')
),
counted AS (
    SELECT forecaster, k, range_name, count(*) AS n, count(*) FILTER (label = k) AS n_actual,
        count(*) FILTER (prediction = k) AS n_predicted,
        count(*) FILTER (label = k AND prediction = k) AS n_correct,
        count(*) FILTER (label = prediction) AS hits
    FROM guessed, names GROUP BY ALL
),
shares AS (
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS p,
        n_correct / nullif(n_actual, 0) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counted
)
SELECT forecaster, k AS label, range_name, n, n_actual, n_predicted, n_correct,
    {sql.percent_sql("hits / n")} AS accuracy_pct, {sql.confidence_interval_sql("precision", "p", "n")},
    {sql.confidence_interval_sql("recall", "r", "n")}, {sql.confidence_interval_sql("f1", "f", "n")}
FROM shares
"""


def ordinal_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ordinal errors, penalizing distant ranges more than near misses."""
    return metrics.ordinal_errors(_compute_confusion_counts(spark, data_dir), _BY)


ORDINAL_AGREEMENT_SQL = f"""
WITH {sql.FORECASTS_CTES},
used AS (SELECT *, prediction - label AS miss FROM judged WHERE prediction BETWEEN 1 AND 4),
chance AS (
    SELECT forecaster, sum(p.n * l.n * (prediction - label) ** 2) / sum(p.n * l.n) AS expected
    FROM (SELECT forecaster, prediction, count(*) AS n FROM used GROUP BY ALL) p
    JOIN (SELECT forecaster, label, count(*) AS n FROM used GROUP BY ALL) l USING (forecaster)
    GROUP BY forecaster
)
SELECT forecaster, count(*) AS n_rows, count(*) FILTER (abs(miss) <= 1) AS n_within_one,
    avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
    1 - avg(miss * miss) / nullif(any_value(expected), 0) AS kappa
FROM used JOIN chance USING (forecaster) GROUP BY forecaster
"""


def bootstrap_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's macro F1 with a bootstrap CI, to cross-check the analytic CIs."""
    return metrics.macro_f1_intervals(_compute_confusion_counts(spark, data_dir), _BY)


def accuracy_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's accuracy by hospital, by district and overall, with 95% CIs."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return audit.accuracy_by_location(
        inputs.read_labelled_forecasts(spark, data_dir), hospitals
    )


ACCURACY_BY_HOSPITAL_SQL = f"""
WITH {sql.FORECASTS_CTES},
counted AS (
    SELECT forecaster, scope, if(scope = 'all', NULL, coalesce(district, 'unknown')) AS district,
        if(scope = 'hospital', hospital_id, NULL) AS hospital_id,
        count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct
    FROM guessed LEFT JOIN hospitals USING (hospital_id),
        unnest(['hospital', 'district', 'all']) s(scope)
    GROUP BY 1, 2, 3, 4
)
SELECT *, {sql.confidence_interval_sql("accuracy", "(n_correct / n_rows)", "n_rows")} FROM counted
"""


def errors_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each forecaster's underestimates and overestimates by main diagnosis."""
    stays = read_table(spark, data_dir, "stays")
    return audit.misses_by_diagnosis(
        inputs.read_labelled_forecasts(spark, data_dir), stays
    )


ERRORS_BY_DIAGNOSIS_SQL = f"""
WITH {sql.FORECASTS_CTES},
diagnosed AS (
    SELECT id AS stay_id, {sql.DIAGNOSIS_SQL} AS diagnosis FROM stays
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT forecaster, diagnosis, count(*) AS n_rows,
    count(*) FILTER (prediction < label) AS n_too_short,
    count(*) FILTER (prediction = label) AS n_correct,
    count(*) FILTER (prediction > label) AS n_too_long
FROM judged JOIN diagnosed USING (stay_id) WHERE prediction BETWEEN 1 AND 4 GROUP BY ALL
"""


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of forecasters on the stays that both predicted."""
    return audit.pairwise_mcnemar_test(inputs.read_labelled_forecasts(spark, data_dir))


COMPARE_FORECASTERS_SQL = f"""
WITH {sql.FORECASTS_CTES},
last_guesses AS (
    SELECT forecaster, stay_id, prediction = label AS hit FROM guessed
    QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY forecaster, stay_id)
)
SELECT *, (n_only_a - n_only_b) ** 2 / nullif(n_only_a + n_only_b, 0) AS mcnemar
FROM (
    SELECT a.forecaster AS forecaster_a, b.forecaster AS forecaster_b, count(*) AS n_stays,
        count(*) FILTER (a.hit AND b.hit) AS n_both,
        count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a,
        count(*) FILTER (NOT a.hit AND b.hit) AS n_only_b,
        count(*) FILTER (NOT a.hit AND NOT b.hit) AS n_neither
    FROM last_guesses a JOIN last_guesses b ON a.stay_id = b.stay_id AND a.forecaster < b.forecaster
    GROUP BY ALL
)
"""


def roc_auc_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each forecaster and range."""
    return ranking.roc_auc(inputs.read_labelled_forecasts(spark, data_dir), _BY)


ROC_AUC_BY_RANGE_SQL = f"""
WITH {sql.FORECASTS_CTES},
scored AS (
    SELECT forecaster, stay_range, label = stay_range AS positive,
        [score_1, score_2, score_3, score_4][stay_range] AS score
    FROM judged, unnest([1, 2, 3, 4]) r(stay_range) WHERE isfinite(score)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecaster, stay_range ORDER BY score)
        + (count(*) OVER (PARTITION BY forecaster, stay_range, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT forecaster, stay_range, count(*) FILTER (positive) AS n_positive,
    count(*) FILTER (NOT positive) AS n_negative,
    (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY forecaster, stay_range
"""


def long_stay_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve for long stays, to help choose an alert threshold."""
    return ranking.threshold_curve(inputs.read_labelled_forecasts(spark, data_dir), _BY)


LONG_STAY_THRESHOLD_CURVE_SQL = f"""
WITH {sql.FORECASTS_CTES}, {_LONG_STAY_POINTS}
SELECT forecaster, score AS threshold, (sum(n) OVER above)::BIGINT AS n_flagged,
    (sum(n_long) OVER above)::BIGINT AS n_long_flagged,
    n_long_flagged / n_flagged AS alert_precision,
    n_long_flagged / nullif(sum(n_long) OVER (PARTITION BY forecaster), 0) AS alert_recall
FROM points WINDOW above AS (PARTITION BY forecaster ORDER BY score DESC)
"""


def calibrate_long_stay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each forecaster's long-stay scores to probabilities with isotonic regression."""
    return ranking.fit_isotonic_calibration(
        inputs.read_labelled_forecasts(spark, data_dir), _BY
    )


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        inputs.read_labelled_forecasts(spark, data_dir), _BY
    )
