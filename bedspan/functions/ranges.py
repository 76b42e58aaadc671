"""Validate stay lengths, bucket them into four ranges and select a range from scores."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
)

from bedspan.schema import LABEL_COUNTS, MAX_STAY_DAYS, RANGE_CUTS, RANGE_NAMES, RANGES


def is_valid_stay() -> Column:
    """Check that `stay_days` is within bounds. Null gives null, which a filter treats as false."""
    return expr(f"stay_days > 0 AND stay_days <= {MAX_STAY_DAYS}")


def stay_range(days_col: str = "stay_days") -> Column:
    """Map a number of days to its range label, 1 to 4."""
    when_clauses = " ".join(
        f"WHEN {days_col} < {cut} THEN {k}" for k, cut in zip(RANGES, RANGE_CUTS)
    )
    return expr(
        f"CASE {when_clauses} WHEN {days_col} IS NOT NULL THEN {RANGES[-1]} END"
    )


def range_name(label_col: str = "label") -> Column:
    """Return the display name of a range for reports."""
    return element_at(lit(list(RANGE_NAMES)), col(label_col))


def label_counts() -> list[Column]:
    """Return the per-label count aggregates `n_label_1` to `n_label_4`."""
    return [
        expr(f"count_if(label = {k}) AS {name}")
        for k, name in zip(RANGES, LABEL_COUNTS)
    ]


def argmax_range(scores: Column) -> Column:
    """Return the highest-scoring range from an array of four scores.

    Null scores are ignored. Ties and all-null arrays resolve to the lowest range.
    """
    return coalesce(
        array_position(scores, array_max(scores)).cast("int"), lit(RANGES[0])
    )
