"""Categorical encoding of measures and indicators. Category 0 represents missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from bedspan.schema import INDICATORS, MIN_KNOWN_VALUE, MEASURE_CUTS, MISSING


def is_finite(col_name: str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return expr(f"abs(double({col_name})) < double('inf')")


def is_known(col_name: str) -> Column:
    """Check that a value is finite and not a missing-value sentinel."""
    return expr(
        f"double({col_name}) >= {MIN_KNOWN_VALUE} AND double({col_name}) < double('inf')"
    )


def measure_bucket(measure: str) -> Column:
    """Bucketize a measure: 0 if missing, else 1 plus the number of cut points at or below it.

    Values are compared as doubles, so a float 5.1 falls just below a cut point of 5.1.
    """
    value = f"double({measure})"
    boundaries = (MIN_KNOWN_VALUE, *MEASURE_CUTS[measure])
    when_clauses = " ".join(
        f"WHEN {value} < {cut}D THEN {bucket}" for bucket, cut in enumerate(boundaries)
    )
    return expr(
        f"CASE {when_clauses} WHEN {value} <= double('inf') THEN {len(boundaries)} ELSE 0 END"
    )


def indicator_category(indicator: str) -> Column:
    """Encode an indicator as 0 (missing), 1 (no) or 2 (yes).

    Only dementia is coded as 0/1 in the source and needs shifting.
    """
    value = f"coalesce({indicator}, {MISSING})"
    shift_clause = (
        f"WHEN {value} > {MISSING} THEN {value} + 1" if indicator == "dementia" else ""
    )
    return expr(f"CASE WHEN {value} = {MISSING} THEN 0 {shift_clause} ELSE {value} END")


def feature_category(feature: str) -> Column:
    """Return the category of a measure, an indicator or readmission, before or after imputation."""
    if feature in MEASURE_CUTS:
        return measure_bucket(feature)
    if feature in INDICATORS:
        return indicator_category(feature)
    return coalesce(feature, lit(MISSING))
