"""Preprocessing queries, one per step from completed stays to feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators import cleaning, encoding, splitting, vocabulary
from bedspan.operators.layout import fit_layout
from bedspan.plans import inputs
from bedspan.plans import shared_sql as sql
from bedspan.schema import CODE_LISTS, INDICATORS, PATIENT_RECORD

PREVIEW_ROWS = 100


def filter_valid_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmodified patient records for stays of 1 to 300 days."""
    return inputs.read_valid_stays(spark, data_dir).select(
        "record_id", *PATIENT_RECORD.names
    )


FILTER_VALID_STAYS_SQL = """
SELECT * EXCLUDE (hospital_id, admitted_at, received_at)
FROM stays WHERE stay_days BETWEEN 1 AND 300
"""


def preview_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred valid stays, for a check by eye."""
    return filter_valid_stays(spark, data_dir).orderBy("record_id").limit(PREVIEW_ROWS)


PREVIEW_STAYS_SQL = f"{FILTER_VALID_STAYS_SQL} ORDER BY record_id LIMIT 100"


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in valid stays with -1000 so they can form their own category."""
    return cleaning.impute(filter_valid_stays(spark, data_dir))


_IMPUTED = ", ".join(
    f"if({name} IS NULL OR isnan({name}), -1000, {name}) AS {name}"
    for name in ["id", *sql.CATEGORY_EXPRESSIONS]
)
IMPUTE_MISSING_VALUES_SQL = (
    f"SELECT * REPLACE ({_IMPUTED}) FROM ({FILTER_VALID_STAYS_SQL})"
)


def bucketize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's label and the clinical buckets of its seven measures (0 = missing)."""
    bucketed = cleaning.bucketize(inputs.read_valid_stays(spark, data_dir))
    return bucketed.select("record_id", "label", *cleaning.BUCKET_COLUMNS)


BUCKETIZE_MEASURES_SQL = (
    f"WITH {sql.STAYS_CTES} SELECT record_id, label, {sql.BUCKETS_SQL} FROM valid"
)


def indicator_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's min and max to check whether 0 can encode missing values."""
    return cleaning.indicator_min_max(inputs.read_valid_stays(spark, data_dir))


INDICATOR_RANGES_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT count(*) AS n_rows,
    min(dementia) AS dementia_min, max(dementia) AS dementia_max,
    min(constipation) AS constipation_min, max(constipation) AS constipation_max,
    min(deafness) AS deafness_min, max(deafness) AS deafness_max,
    min(low_vision) AS low_vision_min, max(low_vision) AS low_vision_max
FROM valid
WHERE dementia > -1000 AND constipation > -1000 AND deafness > -1000 AND low_vision > -1000
"""


def recode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the four indicators to a common encoding: 0 = missing, 1 = no, 2 = yes."""
    return cleaning.recode(inputs.read_valid_stays(spark, data_dir)).select(
        "record_id", *INDICATORS
    )


RECODE_INDICATORS_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT record_id, {", ".join(f"{sql.CATEGORY_EXPRESSIONS[name]} AS {name}" for name in INDICATORS)}
FROM valid
"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's active slot for the 12 one-hot features (null for the last category)."""
    return encoding.one_hot_rows(inputs.read_valid_stays(spark, data_dir), "record_id")


ONE_HOT_ENCODE_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT record_id, feature, category, width,
    if(category BETWEEN 0 AND width - 1, category, NULL) AS hot_slot
FROM valid_categories JOIN widths USING (feature)
"""


def clean_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five code lists for tokenization: no whitespace, lowercase, '0' if empty."""
    normalized = cleaning.normalize_code_lists(inputs.read_valid_stays(spark, data_dir))
    return normalized.select("record_id", *CODE_LISTS)


CLEAN_CODE_LISTS_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT record_id, {", ".join(f"{sql.normalize_codes_sql(name)} AS {name}" for name in sql.LISTS)} FROM valid
"""


def tokenize_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each code list into normalized, lowercase tokens with their positions."""
    return vocabulary.explode_tokens_with_position(
        inputs.read_valid_stays_repartitioned(spark, data_dir), "record_id"
    )


TOKENIZE_CODE_LISTS_SQL = f"""
WITH {sql.STAYS_CTES} SELECT record_id, list_name, place, token FROM valid_tokens
"""


def code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 codes per code list, ranked by frequency."""
    counts = vocabulary.count_tokens_and_rows(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )
    return vocabulary.select_top_tokens(counts).select(
        "list_name", "token", "token_index", "n_occurrences", "n_rows"
    )


CODE_VOCABULARY_SQL = f"WITH {sql.STAYS_CTES} SELECT * FROM vocabulary"


def code_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each vocabulary code per stay and code list, omitting zero counts."""
    return vocabulary.build_count_vectors(
        inputs.read_valid_stays_repartitioned(spark, data_dir), "record_id"
    )


CODE_COUNT_VECTORS_SQL = f"""
WITH {sql.STAYS_CTES}
SELECT record_id, list_name, token_index, count(*)::INT AS amount
FROM valid_tokens JOIN vocabulary USING (list_name, token) GROUP BY ALL
"""


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vector slot to its feature and term, for interpreting vectors and weights."""
    return fit_layout(inputs.read_valid_stays_repartitioned(spark, data_dir)).to_table(
        spark
    )


FEATURE_LAYOUT_SQL = f"WITH {sql.STAYS_CTES} SELECT * FROM layout"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's label and sparse feature vector, formatted as 'slot:amount' pairs."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    encoded = encoding.encode(stays, fit_layout(stays))
    return encoding.format_features_as_text(encoded).select(
        "record_id", "label", "n_features", "features"
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {sql.STAYS_CTES} SELECT record_id, label, n_features, features FROM {sql.build_vector_ctes("valid")}
"""


def encode_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode admissions with the layout fitted on stays and count their out-of-vocabulary codes."""
    layout = fit_layout(inputs.read_valid_stays_repartitioned(spark, data_dir))
    encoded = encoding.encode(
        inputs.read_admissions_repartitioned(spark, data_dir), layout
    )
    with_counts = encoded.withColumn(
        "n_unknown_tokens", encoding.unknown_token_count(layout)
    )
    return encoding.format_features_as_text(with_counts).select(
        "id", "n_features", "features", "n_unknown_tokens"
    )


ENCODE_ADMISSIONS_SQL = f"""
WITH {sql.STAYS_CTES}, {sql.ADMISSIONS_CTES},
unknown_tokens AS (
    SELECT id, count(*) AS n
    FROM admitted_tokens ANTI JOIN vocabulary USING (list_name, token) GROUP BY id
)
SELECT id, n_features, features, coalesce(n, 0)::INT AS n_unknown_tokens
FROM {sql.build_vector_ctes("admitted")} LEFT JOIN unknown_tokens USING (id)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 70/30 train/test split, keeping a stay's records in one subset."""
    with_splits = splitting.with_subset_sizes(
        splitting.assign_splits(inputs.read_valid_stays(spark, data_dir))
    )
    return with_splits.select("record_id", "id", "label", "subset", "n_subset")


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five deterministic folds, grouped by stay and independent of the train/test split."""
    with_splits = splitting.assign_splits(inputs.read_valid_stays(spark, data_dir))
    return with_splits.select("record_id", "id", "label", "fold")
