"""Exact metrics over raw scores: ROC AUC, alert thresholds and isotonic calibration.

Scores are never binned. Rows are counted per distinct score, and order-dependent work is then
partitioned by score band. Only a group's band totals or pooled runs are shuffled to a single task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline

from bedspan.functions.categories import is_finite
from bedspan.operators.skew import running_totals, value_band
from bedspan.schema import LONG_RANGE, RANGES

_BANDS_POOLED = (1, 16, 256, 4096)


def roc_auc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the one-vs-rest ROC AUC per group and `stay_range`."""
    range_scores = [
        expr(f"struct({k} AS stay_range, score_{k} AS score)") for k in RANGES
    ]
    curve_keys = [*group_cols, "stay_range"]
    counts = (
        scored.select(*group_cols, "label", inline(array(*range_scores)))
        .where(is_finite("score"))
        .groupBy(*curve_keys, "score")
        .agg(
            expr("count_if(label = stay_range) AS positive"),
            expr("count_if(label <> stay_range) AS negative"),
        )
    )
    return (
        running_totals(counts, curve_keys, "score", ["positive", "negative"])
        .groupBy(*curve_keys)
        .agg(
            F.max("positive_total").alias("n_positive"),
            F.max("negative_total").alias("n_negative"),
            expr("sum(positive * (negative_below + negative / 2)) AS wins"),
        )
        .withColumn("auc", expr("try_divide(wins, double(n_positive) * n_negative)"))
        .drop("wins")
    )


def threshold_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall of flagging long-stay scores at or above each `threshold`."""
    totals = running_totals(
        _long_stay_counts(scored, group_cols), group_cols, "score", ["n_rows", "n_long"]
    )
    flagged = totals.withColumns(
        {
            "n_flagged": expr("n_rows_total - n_rows_below"),
            "n_long_flagged": expr("n_long_total - n_long_below"),
        }
    )
    return flagged.selectExpr(
        *group_cols,
        "score AS threshold",
        "n_flagged",
        "n_long_flagged",
        "n_long_flagged / n_flagged AS alert_precision",
        "try_divide(n_long_flagged, n_long_total) AS alert_recall",
    )


def fit_isotonic_calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an isotonic regression on the long-stay score, returning runs of constant probability.

    Adjacent violators can be pooled in any order. Each score band is pooled separately, then
    16 adjacent bands at a time, and so on, until at most 17 partitions remain to be merged. Runs in
    a partition have distinct fractions as long-stay rates, so n rows yield at most ~n^(2/3) runs.
    """
    runs = _long_stay_counts(scored, group_cols).selectExpr(
        *group_cols, "score AS score_from", "score AS score_to", "n_rows", "n_long"
    )
    for n_bands in _BANDS_POOLED:
        partition_key = (value_band("score_from") / n_bands).cast("int")
        runs = runs.groupBy(*group_cols, partition_key).applyInArrow(_pool, runs.schema)
    runs = runs.groupBy(*group_cols).applyInArrow(_pool, runs.schema)
    return runs.withColumn("probability", expr("n_long / n_rows"))


def _long_stay_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    score_col = f"score_{LONG_RANGE}"
    return (
        scored.where(is_finite(score_col))
        .groupBy(*group_cols, col(score_col).alias("score"))
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if(label = {LONG_RANGE}) AS n_long"),
        )
    )


def _pool(runs: pa.Table) -> pa.Table:
    """Pool adjacent violators (PAVA) until the runs' long-stay rates are strictly increasing.

    Each pass merges all adjacent runs whose rate does not increase, roughly halving their number.
    """
    runs = runs.sort_by("score_from")
    first_indices = np.arange(len(runs))
    n_rows = runs["n_rows"].to_numpy()
    n_long = runs["n_long"].to_numpy()
    if n_rows.sum() >= 1 << 31:
        # Rates are compared exactly by cross-multiplication, which could overflow int64 here.
        n_rows = n_rows.astype(object)
        n_long = n_long.astype(object)
    while not (
        is_increasing := n_long[:-1] * n_rows[1:] < n_long[1:] * n_rows[:-1]
    ).all():
        starts = np.flatnonzero(np.append(True, is_increasing))
        first_indices = first_indices[starts]
        n_rows = np.add.reduceat(n_rows, starts)
        n_long = np.add.reduceat(n_long, starts)
    pooled = dict(zip(runs.column_names, runs.take(first_indices).columns))
    end_scores = runs["score_to"].take(np.append(first_indices[1:], len(runs)) - 1)
    return pa.table(
        {**pooled, "score_to": end_scores, "n_rows": n_rows, "n_long": n_long}
    )
