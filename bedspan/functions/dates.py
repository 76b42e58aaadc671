"""Calendar periods in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_period_start(timestamp_col: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC 'week' (Monday), 'month' or 'quarter'."""
    return trunc(utc_date(timestamp_col), period)
