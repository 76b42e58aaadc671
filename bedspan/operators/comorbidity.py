"""Diagnoses that frequently co-occur in the same stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    count,
    explode,
    expr,
    posexplode_outer,
    sort_array,
)

from bedspan.functions.codes import tokens
from bedspan.operators.small import collect_bounded, create_local_dataframe
from bedspan.schema import NO_CODE

# Minimum support for a diagnosis pair: both an absolute stay count and 1 in N of all stays.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 1000
# This limit can only be exceeded if the average stay has over a thousand diagnoses.
MAX_FREQUENT_CODES = 1000 * MIN_SUPPORT_DENOMINATOR


def frequent_diagnosis_pairs(stays: DataFrame) -> DataFrame:
    """Return diagnosis pairs that meet minimum support, with their lift and mean length of stay.

    A pair is never more frequent than either of its codes, so infrequent codes are first pruned
    from each row without affecting the result. The number of frequent codes does not grow with the
    number of stays, which bounds the pruned list sizes and each task's shuffle output.
    """
    n_stays = stays.count()
    is_frequent = (col("n_rows") >= MIN_SUPPORT_COUNT) & (
        col("n_rows") * MIN_SUPPORT_DENOMINATOR >= n_stays
    )
    diagnoses = array_remove(
        array_union(tokens("diag_main"), tokens("diag_sec")), NO_CODE
    )
    exploded_df = stays.select(explode(diagnoses).alias("code"))
    code_counts = (
        exploded_df.groupBy("code").agg(count("*").alias("n_rows")).where(is_frequent)
    )
    frequent_codes = dict(
        collect_bounded(code_counts, MAX_FREQUENT_CODES, "frequent diagnoses")
    )
    support_df = create_local_dataframe(
        stays.sparkSession, frequent_codes.items(), "code string, n_rows long"
    )
    filtered_codes = sort_array(
        F.filter(diagnoses, lambda code: code.isin(*frequent_codes))
    )
    code_lists = stays.select("stay_days", filtered_codes.alias("codes"))
    lift = expr(f"double(n_rows) * {n_stays} / (double(n_a) * n_b)")
    return (
        _sum_by_pair(code_lists)
        .where(is_frequent)
        .join(support_df.toDF("code_a", "n_a"), "code_a")
        .join(support_df.toDF("code_b", "n_b"), "code_b")
        .withColumns({"lift": lift, "mean_days": expr("days / n_rows")})
        .select("code_a", "code_b", "n_rows", "n_a", "n_b", "lift", "mean_days")
    )


def _sum_by_pair(code_lists: DataFrame) -> DataFrame:
    """Compute the stay count and total `days` for each pair in the sorted `codes` arrays.

    Pairs are generated within each task to avoid a self-join, so only partial sums are shuffled.
    """
    return (
        code_lists.select("*", posexplode_outer("codes").alias("position", "code_a"))
        .withColumn("code_b", expr("explode(slice(codes, position + 2, size(codes)))"))
        .groupBy("code_a", "code_b")
        .agg(count("*").alias("n_rows"), F.sum("stay_days").alias("days"))
    )
