"""Per-slot feature vector statistics: scale and association with the length-of-stay range.

No vectors are assembled. Statistics are aggregated per category and code in the same pass that
builds the vocabularies, and then mapped to their slots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from bedspan.functions.ranges import label_counts
from bedspan.operators.cleaning import unpivot_categories
from bedspan.operators.layout import MAX_SLOTS, FeatureLayout, union_terms
from bedspan.operators.small import materialize
from bedspan.operators.vocabulary import (
    TOKEN_KEY,
    select_top_tokens,
    count_tokens_per_stay,
)
from bedspan.schema import LABEL_COUNTS


def slot_mean_and_stddev(stays: DataFrame) -> DataFrame:
    """Compute each slot's mean and sample standard deviation, reading only non-zero entries."""
    aggs = [
        count("*").alias("n_nonzero"),
        F.max("amount").alias("max_amount"),
        F.sum("amount").alias("total"),
        expr("sum(bigint(amount) * amount) AS squares"),
    ]
    # Use decimals to avoid catastrophic cancellation between two large, nearly equal products.
    numerator = (
        "cast(n AS decimal(19, 0)) * squares - cast(total AS decimal(19, 0)) * total"
    )
    return (
        _aggregate_per_slot(stays, aggs)
        .withColumn("n", stays.agg(count("*")).scalar())
        .withColumn("mean_amount", expr("total / greatest(n, 1)"))
        .withColumn(
            "std_amount", expr(f"if(n > 1, sqrt(double({numerator}) / n / (n - 1)), 0)")
        )
        .drop("n", "total", "squares")
    )


def chi_square_stats(stays: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for each slot's presence against the observed labels."""
    overall = stays.agg(struct(count("*").alias("n"), *label_counts())).scalar()
    presence_rate = "(n_present / overall.n)"
    # A label's present and absent cells deviate from their expected counts by the same amount.
    label_terms = [
        f"coalesce(try_divide(pow({name} - overall.{name} * {presence_rate}, 2), overall.{name}), 0)"
        for name in LABEL_COUNTS
    ]
    statistic = (
        f"({' + '.join(label_terms)}) / ({presence_rate} * (1 - {presence_rate}))"
    )
    return (
        _aggregate_per_slot(
            stays, [count("*").alias("n_present"), *label_counts()], ["label"]
        )
        .withColumn("overall", overall)
        .withColumn(
            "chi_square", expr(f"if(n_present IN (0, overall.n), 0, {statistic})")
        )
        .drop("overall", *LABEL_COUNTS)
    )


def _aggregate_per_slot(
    stays: DataFrame, aggs: Sequence[Column], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `aggs` per slot over the stays with an `amount` there, defaulting to 0."""
    category_stats = (
        unpivot_categories(stays, keep_cols)
        .where("category >= 0")
        .withColumn("amount", lit(1))
        .groupBy("feature", "category")
        .agg(*aggs)
    )
    code_stats = (
        count_tokens_per_stay(stays, keep_cols)
        .groupBy(*TOKEN_KEY)
        .agg(F.sum("amount").alias("n_occurrences"), *aggs)
    )
    terms = materialize(
        union_terms(category_stats, select_top_tokens(code_stats)), MAX_SLOTS
    )
    slots = FeatureLayout.from_terms(terms).to_table(stays.sparkSession)
    agg_cols = category_stats.drop("feature", "category").columns
    return (
        slots.join(terms, ["feature", "term"], "left")
        .select(*slots.columns, *agg_cols)
        .fillna(0)
    )
