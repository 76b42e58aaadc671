"""Data profiling of stay lengths, measures and categories before model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from bedspan.functions.categories import is_known
from bedspan.functions.ranges import is_valid_stay, label_counts, stay_range
from bedspan.functions.reshape import stack_columns
from bedspan.operators.cleaning import unpivot_categories
from bedspan.operators.skew import running_totals
from bedspan.operators.tasks import limit_sketch_partitions
from bedspan.schema import LABEL_COUNTS, MAX_STAY_DAYS, MEASURES

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 5000


def length_distribution(stays: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile unfiltered stays per group, counting invalid rows by reason and valid rows by range."""
    return (
        stays.withColumn("label", when(is_valid_stay(), stay_range()))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            expr("count_if(stay_days IS NULL) AS n_missing"),
            expr("count_if(stay_days <= 0) AS n_too_short"),
            expr(f"count_if(stay_days > {MAX_STAY_DAYS}) AS n_too_long"),
            *label_counts(),
            expr("avg(if(label IS NULL, NULL, stay_days)) AS mean_days"),
        )
    )


def category_crosstab(stays: DataFrame) -> DataFrame:
    """Compute stay counts by range and mean length of stay per feature and observed category."""
    return (
        unpivot_categories(stays, ["label", "stay_days"])
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            *label_counts(),
            avg("stay_days").alias("mean_days"),
        )
    )


def measure_summary_stats(stays: DataFrame) -> DataFrame:
    """Compute missing count, min, max, mean, exact median and stddev per measure and label.

    The median uses running totals over distinct values, which avoids collecting a whole group.
    """
    group_cols = ["measure", "label"]
    counts = (
        _unpivot_measures(stays, MEASURES, ["label"])
        .withColumn("known", coalesce(is_known("value"), lit(False)))
        .groupBy(*group_cols, "known", expr("if(known, value, 0) AS point"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("n", expr("if(known, n_rows, 0)"))
        .withColumn("mass", expr("point * n"))
    )

    def value_at_rank(rank: str) -> str:
        return f"max(if(n_below < {rank} AND {rank} <= n_below + n, point, NULL))"

    agg_exprs = [
        "max(n_total) AS n_known",
        "sum(n_rows - n) AS n_missing",
        "min(if(n > 0, point, NULL)) AS min_value",
        "max(if(n > 0, point, NULL)) AS max_value",
        "max(mean) AS mean_value",
        f"({value_at_rank('(n_total + 1) div 2')} + {value_at_rank('n_total div 2 + 1')}) / 2 AS median_value",
        "sqrt(try_divide(sum(n * pow(point - mean, 2)), max(n_total) - 1)) AS std_value",
    ]
    return (
        running_totals(counts, group_cols, "point", ["n", "mass"])
        .withColumn("mean", try_divide("mass_total", "n_total"))
        .groupBy(*group_cols)
        .agg(*map(expr, agg_exprs))
    )


def split_impurities(stays: DataFrame) -> DataFrame:
    """Compute the weighted Gini impurity of splitting each measure at each non-missing value."""
    counts = (
        _unpivot_measures(stays, MEASURES, ["label"])
        .where(is_known("value"))
        .groupBy("measure", col("value").alias("cut_value"))
        .agg(*label_counts())
    )
    left_counts = [f"{name}_below" for name in LABEL_COUNTS]
    right_counts = [f"({name}_total - {name}_below)" for name in LABEL_COUNTS]

    def weighted_purity(class_counts: list[str], n: str) -> str:
        return f"({' + '.join(f'pow({count}, 2)' for count in class_counts)}) / {n}"

    return (
        running_totals(counts, ["measure"], "cut_value", LABEL_COUNTS)
        .withColumns(
            {
                "n_below": expr(" + ".join(left_counts)),
                "n_from": expr(" + ".join(right_counts)),
            }
        )
        .where("n_below > 0")
        .selectExpr(
            "measure",
            "cut_value",
            "n_below",
            "n_from",
            f"1 - ({weighted_purity(left_counts, 'n_below')} + {weighted_purity(right_counts, 'n_from')}) / (n_below + n_from)"
            " AS impurity",
        )
    )


def approx_deciles(stays: DataFrame) -> DataFrame:
    """Estimate the nine deciles of each measure and `stay_days`, using one mergeable sketch each."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    return (
        _unpivot_measures(limit_sketch_partitions(stays), [*MEASURES, "stay_days"])
        .where(is_known("value"))
        .groupBy("measure")
        .agg(
            F.count("*").alias("n_known"),
            percentile_approx("value", probabilities, _SKETCH_ACCURACY).alias("cuts"),
        )
        .select("measure", "n_known", posexplode("cuts").alias("position", "cut_value"))
        .selectExpr("measure", "position + 1 AS decile", "n_known", "cut_value")
    )


def _unpivot_measures(
    stays: DataFrame, measures: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    double_cols = {name: col(name).cast("double") for name in measures}
    return stays.select(*keep_cols, stack_columns(double_cols, "measure", "value"))
