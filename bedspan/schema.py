"""Patient record and table schemas, plus the clinical constants used by the model."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maximum valid length of stay, and the cut points that define the four target ranges.
MAX_STAY_DAYS = 300
RANGE_CUTS = (12, 42, 71)
RANGES = (1, 2, 3, 4)
LONG_RANGE = 4
RANGE_NAMES = (
    "less than 12 days",
    "between 12 and 41 days",
    "between 42 to 70 days",
    "more than 70 days",
)

# Sentinel for missing numeric values, and the minimum value treated as a real measurement.
MISSING = -1000
MIN_KNOWN_VALUE = -999

# Clinical cut points for each measure. A value equal to a cut point falls in the upper bucket.
MEASURE_CUTS = {
    "hemoglobin": (12,),
    "creatinine": (1.12,),
    "albumin": (3.5, 5.1),
    "barthel": (20, 61, 91, 99),
    "pfeiffer": (2, 4, 8),
    "barthel_diff": (-20, 21),
    "pfeiffer_diff": (-2, 3),
}

# Placeholder token for an empty code list, and the vocabulary size per code list.
NO_CODE = "0"
VOCABULARY_SIZE = 1000
VOCABULARY_SIZE_GRID = (10, 100, 1000, 10000)

MEASURES = tuple(MEASURE_CUTS)
INDICATORS = ("dementia", "constipation", "deafness", "low_vision")
CODE_LISTS = ("diag_main", "diag_sec", "proc_main", "proc_sec", "ext_causes")
# Categorical features that arrive integer-coded, so their cardinality must be fitted from the data.
INTEGER_CODED_FEATURES = ("readmission", *INDICATORS)
CATEGORY_FEATURES = (*MEASURES, *INTEGER_CODED_FEATURES)
# All predictors, in feature vector block order.
FEATURES = (*CATEGORY_FEATURES, *CODE_LISTS)

INTERCEPT = "intercept"
SCORES = tuple(f"score_{k}" for k in RANGES)
WEIGHTS = tuple(f"weight_{k}" for k in RANGES)
LABEL_COUNTS = tuple(f"n_label_{k}" for k in RANGES)


def _make_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_PREDICTOR_FIELDS = [
    *_make_fields(IntegerType(), *INDICATORS),
    *_make_fields(FloatType(), "barthel", "pfeiffer"),
    *_make_fields(IntegerType(), "barthel_diff", "pfeiffer_diff"),
    *_make_fields(FloatType(), "hemoglobin", "creatinine", "albumin"),
    *_make_fields(StringType(), *CODE_LISTS),
    *_make_fields(IntegerType(), "readmission"),
]
# All predictors, in file and table column order.
PREDICTORS = tuple(field.name for field in _PREDICTOR_FIELDS)

# The 19 fields of a line in an export file.
PATIENT_RECORD = StructType(
    [
        *_make_fields(LongType(), "id"),
        *_PREDICTOR_FIELDS,
        *_make_fields(IntegerType(), "stay_days"),
    ]
)

# Version columns: the record with the highest values is the current record for a stay.
RECORD_VERSION = ("received_at", "record_id")

TABLE_SCHEMAS = {
    "stays": StructType(
        [
            *_make_fields(LongType(), "record_id"),
            *PATIENT_RECORD,
            *_make_fields(LongType(), "hospital_id"),
            *_make_fields(TimestampType(), "admitted_at", "received_at"),
        ]
    ),
    "stay_export_lines": StructType(
        [
            *_make_fields(LongType(), "line_id"),
            *_make_fields(StringType(), "file_name"),
            *_make_fields(IntegerType(), "line_no"),
            *_make_fields(StringType(), "line_text"),
        ]
    ),
    "admissions": StructType(
        [
            *_make_fields(LongType(), "id"),
            *_PREDICTOR_FIELDS,
            *_make_fields(LongType(), "hospital_id"),
            *_make_fields(TimestampType(), "admitted_at", "received_at"),
        ]
    ),
    "discharges": StructType(
        [
            *_make_fields(LongType(), "notice_id", "stay_id"),
            *_make_fields(IntegerType(), "stay_days"),
            *_make_fields(TimestampType(), "discharged_at", "received_at"),
        ]
    ),
    "forecasts": StructType(
        [
            *_make_fields(LongType(), "forecast_id", "stay_id", "hospital_id"),
            *_make_fields(StringType(), "forecaster"),
            *_make_fields(IntegerType(), "prediction"),
            *_make_fields(FloatType(), *SCORES),
            *_make_fields(IntegerType(), "stay_days"),
            *_make_fields(TimestampType(), "forecast_at", "received_at"),
        ]
    ),
    "scorecards": StructType(
        [
            *_make_fields(LongType(), "entry_id"),
            *_make_fields(StringType(), "scorecard", "feature", "term"),
            *_make_fields(DoubleType(), *WEIGHTS),
        ]
    ),
    "hospitals": StructType(
        [
            *_make_fields(LongType(), "hospital_id"),
            *_make_fields(StringType(), "hospital_name", "district"),
        ]
    ),
}
