"""Backtest quarterly retraining using only the data available before each quarter.

Each quarter has its own training set, feature widths and vocabularies, but codes are counted only
once for all quarters.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bedspan.functions.dates import utc_period_start
from bedspan.models.studies import MAX_COHORTS, Variant, compare
from bedspan.operators.layout import fit_cumulative_layouts
from bedspan.operators.small import collect_bounded

MIN_TRAIN_ROWS = 100


def across_quarters(
    stays: DataFrame, min_train_rows: int = MIN_TRAIN_ROWS
) -> DataFrame:
    """Evaluate accuracy on each quarter's admissions, training only on earlier records."""
    admitted_quarter = utc_period_start("admitted_at", "quarter")
    recorded_quarter = utc_period_start("greatest(admitted_at, received_at)", "quarter")
    dated_stays = stays.where("admitted_at IS NOT NULL")
    counts = dated_stays.groupBy(
        admitted_quarter.alias("began"), recorded_quarter.alias("recorded")
    ).count()
    counts = collect_bounded(counts, MAX_COHORTS, "pairs of quarters")
    quarters = [
        start
        for start in sorted({start for start, _, _ in counts})
        if sum(n_rows for _, recorded, n_rows in counts if recorded < start)
        >= min_train_rows
    ]
    first_layout_index = sum(
        ((recorded_quarter >= start).cast("int") for start in quarters), lit(0)
    )
    layouts = fit_cumulative_layouts(
        dated_stays.withColumn("since", first_layout_index), "since", len(quarters)
    )
    variants = [
        Variant((start,), recorded_quarter < start, admitted_quarter == start, layout)
        for start, layout in zip(quarters, layouts)
    ]
    return compare(dated_stays, variants, "quarter_start date").select(
        "quarter_start", "n_train", "n_test", "n_features", "n_correct", "accuracy"
    )
