"""Unpivot columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, stack


def stack_columns(
    columns: Mapping[str, Column], key_col: str, value_col: str
) -> Column:
    """Generate one row per column, with its key in `key_col` and its value in `value_col`.

    Unlike `DataFrame.unpivot`, this lets Spark preserve the partitioning and reuse the shuffle
    in a self-join.
    """
    stack_args = [arg for key, column in columns.items() for arg in (lit(key), column)]
    return stack(lit(len(columns)), *stack_args).alias(key_col, value_col)
