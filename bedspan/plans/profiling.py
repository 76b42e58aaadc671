"""Queries that profile the stays and validate manually chosen encoding parameters against them."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators import cleaning, code_stats, drift, profiling, slot_stats
from bedspan.operators.comorbidity import frequent_diagnosis_pairs
from bedspan.operators.coverage import coverage
from bedspan.plans import inputs
from bedspan.plans import shared_sql as sql
from bedspan.schema import VOCABULARY_SIZE_GRID
from bedspan.sources.tables import read_table

_MEASURE_ROWS = " UNION ALL ".join(
    f"SELECT record_id, label, '{name}' AS measure, {name}::DOUBLE AS raw FROM valid"
    for name in sql.MEASURE_CUTS
)
_MEASURES = f"""
measured AS (SELECT *, if(isfinite(raw) AND raw >= -999, raw, NULL) AS known FROM ({_MEASURE_ROWS}))
"""


def stay_range_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's records per stay range, plus those with an invalid length of stay."""
    return profiling.length_distribution(
        read_table(spark, data_dir, "stays"), ["hospital_id"]
    )


STAY_RANGE_DISTRIBUTION_SQL = f"""
SELECT hospital_id, count(*) AS n_rows, count(*) FILTER (stay_days IS NULL) AS n_missing,
    count(*) FILTER (stay_days < 1) AS n_too_short, count(*) FILTER (stay_days > 300) AS n_too_long,
    {sql.LABEL_COUNTS_SQL}, avg(stay_days) FILTER (label IS NOT NULL) AS mean_days
FROM (SELECT *, if(stay_days BETWEEN 1 AND 300, {sql.LABEL_SQL}, NULL) AS label FROM stays)
GROUP BY hospital_id
"""


def encoding_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that the encoding cannot represent or would silently misinterpret."""
    return cleaning.find_invalid_values(
        inputs.read_valid_stays(spark, data_dir), "record_id"
    )


_RAW_LISTS = " UNION ALL ".join(
    f"SELECT record_id, '{name}' AS list_name, {name} AS codes FROM valid"
    for name in sql.LISTS
)
ENCODING_VIOLATIONS_SQL = f"""
WITH {sql.STAYS_CTES}, {_MEASURES}
SELECT record_id, 'readmission' AS column_name, 'no_category' AS reason
FROM valid WHERE readmission IS NULL OR readmission < 0
UNION ALL
SELECT record_id, name, 'outside_coding'
FROM (UNPIVOT valid ON dementia, constipation, deafness, low_vision)
WHERE if(name = 'dementia', value NOT IN (0, 1), value NOT IN (1, 2))
UNION ALL
SELECT record_id, measure, if(isfinite(raw), 'marker', 'not_finite')
FROM measured WHERE NOT isfinite(raw) OR raw <= -999
UNION ALL
SELECT record_id, list_name, 'only_commas'
FROM ({_RAW_LISTS}) WHERE regexp_full_match({sql.strip_whitespace_sql("codes")}, ',+')
"""


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value counts and summary statistics per measure and stay range."""
    return profiling.measure_summary_stats(inputs.read_valid_stays(spark, data_dir))


MEASURE_PROFILE_SQL = f"""
WITH {sql.STAYS_CTES}, {_MEASURES}
SELECT measure, label, count(known) AS n_known, count(*) - count(known) AS n_missing,
    min(known) AS min_value, max(known) AS max_value, avg(known) AS mean_value,
    median(known) AS median_value, stddev_samp(known) AS std_value
FROM measured GROUP BY ALL
"""


def category_range_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate bucket and indicator categories, including missing, against stay ranges."""
    return profiling.category_crosstab(inputs.read_valid_stays(spark, data_dir))


CATEGORY_RANGE_CROSSTAB_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT feature, category, count(*) AS n_rows, {sql.LABEL_COUNTS_SQL}, avg(stay_days) AS mean_days
FROM valid_categories GROUP BY ALL
"""


def cut_point_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted Gini impurity of every candidate cut point for each measure."""
    return profiling.split_impurities(inputs.read_valid_stays(spark, data_dir))


CUT_POINT_IMPURITY_SQL = f"""
WITH {sql.STAYS_CTES}, {_MEASURES},
points AS (
    SELECT measure, known, label, count(*) AS n FROM measured WHERE known IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT measure, cut_value, known < cut_value AS is_below, label, sum(n) AS n
    FROM (SELECT DISTINCT measure, known AS cut_value FROM points) JOIN points USING (measure)
    GROUP BY ALL
),
sides AS (
    SELECT measure, cut_value, is_below, sum(n)::BIGINT AS size,
        1 - sum(n * n) / sum(n) ** 2 AS gini
    FROM cells GROUP BY ALL
)
SELECT measure, cut_value, max(size) FILTER (is_below) AS n_below,
    max(size) FILTER (NOT is_below) AS n_from, sum(size * gini) / sum(size) AS impurity
FROM sides GROUP BY ALL HAVING count(*) = 2
"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles of the measures and length of stay, as alternatives to fixed cut points."""
    return profiling.approx_deciles(inputs.read_valid_stays(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage of each code list for vocabulary sizes from 10 to 10,000."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    return coverage(stays, VOCABULARY_SIZE_GRID)


VOCABULARY_COVERAGE_SQL = f"""
WITH {sql.STAYS_CTES},
cases AS (
    FROM unnest({list(sql.LISTS)}) l(list_name), unnest([10, 100, 1000, 10000]) s(vocab_size)
)
SELECT list_name, vocab_size, count(DISTINCT token) AS n_distinct, count(token) AS n_occurrences,
    count(*) FILTER (token_index < vocab_size) AS n_covered,
    (SELECT count(*) FROM valid) - count(DISTINCT record_id) FILTER (token_index >= vocab_size)
        AS n_rows_complete
FROM cases LEFT JOIN (valid_tokens JOIN ranked_tokens USING (list_name, token)) USING (list_name)
GROUP BY list_name, vocab_size
"""


def code_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay statistics and long-stay lift for each code."""
    return code_stats.code_profiles(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


CODE_STAY_PROFILE_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT list_name, token, count(*) AS n_rows, {sql.LABEL_COUNTS_SQL}, avg(stay_days) AS mean_days,
    avg((label = 4)::INT) / (SELECT nullif(avg((label = 4)::INT), 0) FROM valid) AS long_stay_lift
FROM (SELECT DISTINCT record_id, label, stay_days, list_name, token FROM valid_tokens)
GROUP BY list_name, token
"""


def diagnosis_pair_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring diagnoses, as candidate interactions that the SVM misses."""
    return frequent_diagnosis_pairs(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


DIAGNOSIS_PAIR_STAYS_SQL = f"""
WITH {sql.STAYS_CTES},
held AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS n, (SELECT count(*) FROM valid) AS total
    FROM (
        SELECT DISTINCT record_id, stay_days, token FROM valid_tokens
        WHERE list_name IN ('diag_main', 'diag_sec') AND token <> '0'
    )
)
SELECT a.token AS code_a, b.token AS code_b, count(*) AS n_rows, a.n AS n_a, b.n AS n_b,
    count(*) * a.total / (a.n * b.n) AS lift, avg(a.stay_days) AS mean_days
FROM held a JOIN held b ON a.record_id = b.record_id AND a.token < b.token
GROUP BY a.token, b.token, a.n, b.n, a.total HAVING count(*) >= greatest(5, a.total / 1000)
"""


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct code counts per code list and hospital, for sizing vocabularies."""
    return code_stats.sketched_distinct_codes(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent codes of each list in bounded memory, regardless of cardinality."""
    return code_stats.sketched_frequent_codes(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's mean and standard deviation, the basis for feature standardization."""
    return slot_stats.slot_mean_and_stddev(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


FEATURE_SCALING_STATS_SQL = f"""
WITH {sql.STAYS_CTES},
sums AS (
    SELECT slot, feature, term, count(amount) AS n_nonzero, coalesce(max(amount), 0) AS max_amount,
        coalesce(sum(amount), 0) AS total, coalesce(sum(amount * amount), 0) AS squares
    FROM layout LEFT JOIN valid_terms USING (feature, term) GROUP BY ALL
)
SELECT slot, feature, term, n_nonzero, max_amount, total / greatest(n, 1) AS mean_amount,
    if(n > 1, sqrt((squares - total * total / n) / (n - 1)), 0) AS std_amount
FROM sums, (SELECT count(*) AS n FROM valid)
"""


def chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square between each slot's presence and the label, for feature selection."""
    return slot_stats.chi_square_stats(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


CHI_SQUARE_FEATURES_SQL = f"""
WITH {sql.STAYS_CTES},
label_sizes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS n FROM valid GROUP BY label
),
present AS (
    SELECT feature, term, label, count(*) AS found
    FROM valid_terms JOIN valid USING (row_key) GROUP BY ALL
),
cells AS (
    SELECT *, coalesce(found, 0) AS observed,
        sum(coalesce(found, 0)) OVER (PARTITION BY slot)::BIGINT AS n_present
    FROM layout LEFT JOIN label_sizes ON true LEFT JOIN present USING (feature, term, label)
)
SELECT slot, feature, term, n_present,
    sum(if(n_present IN (0, n), 0,
        (observed - size * n_present / n) ** 2 / (size * n_present / n)
        + (size - observed - size * (n - n_present) / n) ** 2 / (size * (n - n_present) / n)
    )) AS chi_square
FROM cells GROUP BY ALL
"""


def unseen_code_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary codes in new admissions per month and code list."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    admissions = inputs.read_admissions(spark, data_dir)
    return drift.code_novelty(stays, admissions)


UNSEEN_CODE_RATES_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.ADMISSIONS_CTES}
SELECT l.admitted_month, list_name, count(token) AS n_occurrences,
    count(token) FILTER (token_index < 1000) AS n_known,
    count(token) FILTER (token_index >= 1000) AS n_rare,
    count(token) FILTER (token_index IS NULL) AS n_unseen,
    count(DISTINCT token) FILTER (token_index IS NULL) AS n_unseen_distinct
FROM admitted_lists l
LEFT JOIN admitted_tokens USING (id, list_name) LEFT JOIN ranked_tokens USING (list_name, token)
GROUP BY ALL
"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical feature's monthly drift from training stays to new admissions."""
    stays = inputs.read_valid_stays(spark, data_dir)
    admissions = inputs.read_admissions(spark, data_dir)
    return drift.category_distances(stays, admissions)


CATEGORY_DRIFT_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.ADMISSIONS_CTES},
months AS (
    SELECT admitted_month, (SELECT count(*) FROM valid) AS n_train, count(*) AS n_admissions
    FROM admitted GROUP BY admitted_month
),
both_sides AS (
    SELECT admitted_month, feature, category, sum(trained) AS trained, sum(arrived) AS arrived
    FROM (
        SELECT admitted_month, feature, category, 1 AS trained, 0 AS arrived
        FROM months, valid_categories
        UNION ALL
        SELECT admitted_month, feature, category, 0, 1 FROM admitted_categories
    ) GROUP BY ALL
)
SELECT m.admitted_month, feature, n_train, n_admissions,
    sum(if(trained = 0, arrived, 0))::BIGINT AS n_unseen,
    sum(abs(trained / nullif(n_train, 0) - arrived / n_admissions)) / 2 AS distance
FROM both_sides b JOIN months m ON b.admitted_month IS NOT DISTINCT FROM m.admitted_month
GROUP BY ALL
"""
