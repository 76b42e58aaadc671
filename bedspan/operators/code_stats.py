"""Length-of-stay statistics by code, and sketches of code cardinality and frequency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    try_divide,
    when,
)

from bedspan.functions.codes import main_diagnosis
from bedspan.functions.ranges import argmax_range, label_counts
from bedspan.operators.skew import LookupTable
from bedspan.operators.tasks import limit_sketch_partitions
from bedspan.operators.vocabulary import (
    TOKEN_KEY,
    count_tokens_per_stay,
    explode_tokens,
)
from bedspan.schema import LONG_RANGE

# Relative standard error of the distinct counts; a 5% error is over four standard errors.
_APPROX_DISTINCT_RSD = 0.0125


def code_profiles(stays: DataFrame) -> DataFrame:
    """Compute stay counts by range, mean length of stay and long-stay lift per list and code."""
    long_stay_rate = stays.agg(avg((col("label") == LONG_RANGE).cast("int"))).scalar()
    return (
        count_tokens_per_stay(stays, ["label", "stay_days"])
        .groupBy(*TOKEN_KEY)
        .agg(
            count("*").alias("n_rows"),
            *label_counts(),
            avg("stay_days").alias("mean_days"),
        )
        .withColumn(
            "long_stay_lift",
            try_divide(expr(f"n_label_{LONG_RANGE} / n_rows"), long_stay_rate),
        )
    )


def predict_modal_range_by_diagnosis(
    stays: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Predict each admission's range as the mode among stays with the same main diagnosis.

    Unseen diagnoses fall back to the most frequent range across all stays.
    """
    modal_range = when(count("*") > 0, argmax_range(array(*label_counts())))
    diagnosis_modes = stays.groupBy(main_diagnosis().alias("diagnosis")).agg(
        count("*").alias("n_support"), modal_range.alias("prediction")
    )
    admission_diagnoses = admissions.select("id", main_diagnosis().alias("diagnosis"))
    return (
        LookupTable(diagnosis_modes, ["diagnosis"])
        .join(admission_diagnoses, "left")
        .select(
            "id",
            "diagnosis",
            coalesce("n_support", lit(0)).alias("n_support"),
            coalesce("prediction", stays.agg(modal_range).scalar()).alias("prediction"),
        )
    )


def sketched_distinct_codes(stays: DataFrame) -> DataFrame:
    """Estimate each list's distinct code count with HyperLogLog++, per hospital and overall."""
    return (
        explode_tokens(limit_sketch_partitions(stays), ["hospital_id"])
        .groupingSets(
            [["list_name", "hospital_id"], ["list_name"]], "list_name", "hospital_id"
        )
        .agg(
            expr("if(grouping(hospital_id) = 1, 'all', 'hospital') AS scope"),
            count("*").alias("n_occurrences"),
            approx_count_distinct("token", _APPROX_DISTINCT_RSD).alias(
                "approx_distinct"
            ),
        )
        .select("list_name", "scope", "hospital_id", "n_occurrences", "approx_distinct")
    )


def sketched_frequent_codes(
    stays: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find all codes with a relative frequency of at least 1 / `support_denominator` in their list.

    Runs in one pass with a fixed-size frequent-items sketch per list. The sketch error is under a
    quarter of the threshold, so filtering at three quarters of it guarantees that every qualifying
    code is returned and that none below half the threshold is.
    """
    return (
        explode_tokens(limit_sketch_partitions(stays))
        .groupBy("list_name")
        .agg(
            count("*").alias("n_total"),
            expr(
                f"approx_top_k(token, {2 * support_denominator}, {10 * support_denominator}) AS candidates"
            ),
        )
        .select("list_name", "n_total", inline("candidates"))
        .where(f"count * {4 * support_denominator} >= n_total * 3")
        .selectExpr(
            "list_name", "item AS token", "n_total", "count AS approx_occurrences"
        )
    )
