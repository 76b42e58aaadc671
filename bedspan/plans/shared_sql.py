"""Shared CTEs and expressions for the DuckDB reference queries.

Rules and constants are deliberately duplicated so that the SQL validates the library independently.
"""

LABEL_SQL = """
CASE WHEN stay_days < 12 THEN 1 WHEN stay_days < 42 THEN 2 WHEN stay_days < 71 THEN 3 ELSE 4 END"""

LABEL_COUNTS_SQL = """
count(*) FILTER (label = 1) AS n_label_1, count(*) FILTER (label = 2) AS n_label_2,
count(*) FILTER (label = 3) AS n_label_3, count(*) FILTER (label = 4) AS n_label_4"""

LISTS = ("diag_main", "diag_sec", "proc_main", "proc_sec", "ext_causes")

MEASURE_CUTS = {
    "hemoglobin": [12],
    "creatinine": [1.12],
    "albumin": [3.5, 5.1],
    "barthel": [20, 61, 91, 99],
    "pfeiffer": [2, 4, 8],
    "barthel_diff": [-20, 21],
    "pfeiffer_diff": [-2, 3],
}


def bucket_sql(measure: str) -> str:
    """Return SQL for a measure's bucket index (0 = missing)."""
    value = f"{measure}::DOUBLE"
    bucket_offset = " + ".join(
        f"({value} >= {cut}::DOUBLE)::INT" for cut in MEASURE_CUTS[measure]
    )
    return f"if({value} IS NULL OR isnan({value}) OR {value} < -999, 0, 1 + {bucket_offset})"


def strip_whitespace_sql(code_list: str) -> str:
    """Return SQL that removes all ASCII whitespace from a code list."""
    return rf"regexp_replace({code_list}, '[ \t\n\v\f\r]', '', 'g')"


def normalize_codes_sql(code_list: str) -> str:
    """Return SQL that lowercases a code list and removes whitespace, defaulting to '0' if empty."""
    return f"lower(coalesce(nullif({strip_whitespace_sql(code_list)}, ''), '0'))"


def tokenize_sql(code_list: str) -> str:
    """Return SQL that splits a code list into normalized tokens."""
    return f"regexp_extract_all({normalize_codes_sql(code_list)}, '[^,]+')"


def percent_sql(rate: str) -> str:
    """Return SQL that converts a rate to a percentage, rounded half up to two decimals."""
    return f"floor(({rate})::DOUBLE * 10000 + 0.5::DOUBLE) / 100"


def confidence_interval_sql(prefix: str, rate: str, n: str) -> str:
    """Return SQL columns for a rate and its 95% confidence bounds, as percentages."""
    half_width = f"1.967::DOUBLE * sqrt({rate} * (1 - {rate}) / {n})"
    return (
        f"{percent_sql(rate)} AS {prefix}_pct, {percent_sql(f'{rate} - {half_width}')} AS {prefix}_low,"
        f" {percent_sql(f'{rate} + {half_width}')} AS {prefix}_high"
    )


BUCKETS_SQL = ", ".join(
    f"{bucket_sql(measure)} AS {measure}_bucket" for measure in MEASURE_CUTS
)

DIAGNOSIS_SQL = f"coalesce({tokenize_sql('diag_main')}[1], '0')"

CATEGORY_EXPRESSIONS = {
    **{measure: bucket_sql(measure) for measure in MEASURE_CUTS},
    "readmission": "coalesce(readmission, -1000)",
    "dementia": "if(dementia > -1000, dementia + 1, coalesce(nullif(dementia, -1000), 0))",
    "constipation": "coalesce(nullif(constipation, -1000), 0)",
    "deafness": "coalesce(nullif(deafness, -1000), 0)",
    "low_vision": "coalesce(nullif(low_vision, -1000), 0)",
}


def _build_term_ctes(table: str) -> str:
    """Build the token, category and term count CTEs for a table with a `row_key` column."""
    lists_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS list_name, {tokenize_sql(name)} AS tokens FROM {table}"
        for name in LISTS
    )
    categories_sql = " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {expr} AS category FROM {table}"
        for name, expr in CATEGORY_EXPRESSIONS.items()
    )
    return f"""
{table}_lists AS ({lists_sql}),
{table}_tokens AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1)::INT AS place
    FROM {table}_lists
),
{table}_categories AS ({categories_sql}),
{table}_terms AS (
    SELECT row_key, feature, category::VARCHAR AS term, 1 AS amount FROM {table}_categories
    UNION ALL
    SELECT row_key, list_name, token, count(*)::INT FROM {table}_tokens GROUP BY ALL
)"""


def build_vector_ctes(table: str) -> str:
    """Build a subquery that adds `n_features` and `features` (as text) to `valid` or `admitted`."""
    return f"""(
    SELECT r.*, (SELECT count(*) FROM layout)::INT AS n_features, coalesce(text, '') AS features
    FROM {table} r LEFT JOIN (
        SELECT row_key, string_agg(slot || ':' || amount, ' ' ORDER BY slot) AS text
        FROM {table}_terms JOIN layout USING (feature, term) GROUP BY row_key
    ) USING (row_key)
)"""


def _build_training_ctes(source: str) -> str:
    """Build CTEs for `valid` stays and their terms, vocabularies, one-hot widths and layout."""
    fixed_widths = ", ".join(
        f"('{measure}', {len(cuts) + 1})" for measure, cuts in MEASURE_CUTS.items()
    )
    return f"""
valid AS (SELECT *, {LABEL_SQL} AS label FROM {source} WHERE stay_days BETWEEN 1 AND 300),
{_build_term_ctes("valid")},
ranked_tokens AS (
    SELECT list_name, token,
        (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, token) - 1)::INT
            AS token_index,
        count(*) AS n_occurrences, count(DISTINCT row_key) AS n_rows
    FROM valid_tokens GROUP BY list_name, token
),
vocabulary AS (SELECT * FROM ranked_tokens WHERE token_index < 1000),
fixed_widths(feature, width) AS (VALUES {fixed_widths}),
widths AS (
    SELECT * FROM fixed_widths
    UNION ALL
    SELECT feature, greatest(max(category), 0)
    FROM valid_categories ANTI JOIN fixed_widths USING (feature) GROUP BY feature
),
layout AS (
    SELECT (row_number() OVER (
        ORDER BY list_position({[*CATEGORY_EXPRESSIONS, *LISTS]}, feature), place
    ) - 1)::INT AS slot, feature, term
    FROM (
        SELECT feature, place, place::VARCHAR AS term FROM widths, unnest(range(width)) t(place)
        UNION ALL
        SELECT list_name, token_index, token FROM vocabulary
    )
)"""


STAYS_CTES = _build_training_ctes("(SELECT *, record_id AS row_key FROM stays)")

ADMISSIONS_CTES = f"""
admitted AS (
    SELECT DISTINCT ON (id) *, id AS row_key,
        date_trunc('month', make_timestamp(epoch_us(admitted_at)))::DATE AS admitted_month
    FROM admissions
),
{_build_term_ctes("admitted")}"""

FORECASTS_CTES = f"""
judged AS (SELECT *, {LABEL_SQL} AS label FROM forecasts WHERE stay_days BETWEEN 1 AND 300),
guessed AS (SELECT * FROM judged WHERE prediction IS NOT NULL)"""

_EXPORT_FIELDS = {
    "id": "BIGINT",
    **dict.fromkeys(["dementia", "constipation", "deafness", "low_vision"], "INT"),
    **dict.fromkeys(["barthel", "pfeiffer"], "FLOAT"),
    **dict.fromkeys(["barthel_diff", "pfeiffer_diff"], "INT"),
    **dict.fromkeys(["hemoglobin", "creatinine", "albumin"], "FLOAT"),
    **dict.fromkeys(LISTS, "VARCHAR"),
    **dict.fromkeys(["readmission", "stay_days"], "INT"),
}


def _cast_field_sql(index: int, sql_type: str) -> str:
    pattern = {"VARCHAR": ".*", "FLOAT": r"[+-]?(\d+\.?\d*|\.\d+)"}.get(
        sql_type, r"[+-]?\d+"
    )
    field = f"fields[{index}]"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {sql_type}), NULL)"


_INDEXED_FIELDS = list(enumerate(_EXPORT_FIELDS.items(), 1))
_TYPED_FIELDS_SQL = ", ".join(
    f"{_cast_field_sql(index, sql_type)} AS {name}"
    for index, (name, sql_type) in _INDEXED_FIELDS
)
_INVALID_NUMBER_SQL = " OR ".join(
    f"fields[{index}] <> '' AND {name} IS NULL" for index, (name, _) in _INDEXED_FIELDS
)

EXPORTS_CTES = f"""
split_lines AS (
    SELECT line_id AS row_key, file_name, [
        nullif(if(regexp_full_match(field, '".*"'), field[2:-2], nullif(field, '')), 'NA')
        FOR field IN regexp_extract_all(line_text || ';', '("[^"]*"|[^;]*);', 1)
    ] AS fields
    FROM stay_export_lines WHERE line_no <> 1 AND replace(line_text, ' ', '') <> ''
),
parsed AS (
    SELECT row_key, file_name, {_TYPED_FIELDS_SQL},
        len(fields) <> 19 AS wrong_width, {_INVALID_NUMBER_SQL} AS bad_number
    FROM split_lines
),
{_build_training_ctes("parsed")}"""


def build_scoring_ctes(table: str) -> str:
    """Build per-scorecard contribution, score and prediction CTEs for `valid` or `admitted`."""
    return f"""
entries AS (
    SELECT scorecard, feature, term, k, if(isfinite(raw), raw, 0) AS weight
    FROM (
        SELECT *, [weight_1, weight_2, weight_3, weight_4][k] AS raw
        FROM scorecards, unnest([1, 2, 3, 4]) r(k)
    )
),
points AS (
    SELECT row_key, scorecard, k, feature, term, sum(amount * weight) AS contribution
    FROM {table}_terms JOIN entries USING (feature, term) GROUP BY ALL
),
scores AS (
    SELECT row_key, scorecard, k, base + coalesce(earned, 0) AS score
    FROM (
        SELECT row_key, bases.* FROM {table},
            (SELECT scorecard, k, sum(if(feature = 'intercept', weight, 0)) AS base
             FROM entries GROUP BY ALL) bases
    ) LEFT JOIN (SELECT row_key, scorecard, k, sum(contribution) AS earned FROM points GROUP BY ALL)
        USING (row_key, scorecard, k)
),
predicted AS (
    SELECT row_key, scorecard, first(k ORDER BY score DESC, k) AS prediction,
        list(score ORDER BY k) AS by_range
    FROM scores GROUP BY ALL
)"""
