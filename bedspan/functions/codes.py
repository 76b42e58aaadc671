"""Normalize and tokenize comma-separated lists of diagnosis, procedure and cause codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    collate,
    expr,
    get,
    lit,
    lower,
    nullif,
    split,
)

from bedspan.schema import NO_CODE

# Only ASCII whitespace is removed from code lists, so non-breaking spaces are preserved.
WHITESPACE = " \t\n\v\f\r"


def remove_whitespace(code_list: str) -> Column:
    """Remove whitespace from a code list, including within codes."""
    # Six literal replacements are much cheaper than one regular expression.
    sql_expr = code_list
    for char in WHITESPACE:
        sql_expr = f"replace({sql_expr}, chr({ord(char)}))"
    return expr(sql_expr)


def normalize_code_list(code_list: str) -> Column:
    """Lowercase a code list and remove whitespace. A null or empty list becomes '0'."""
    filled = coalesce(nullif(remove_whitespace(code_list), lit("")), lit(NO_CODE))
    # The UNICODE collation makes case mapping independent of the executor locale.
    return collate(lower(collate(filled, "UNICODE")), "UTF8_BINARY")


def pieces(code_list: str) -> Column:
    """Split the normalized list on commas. Unlike `tokens`, this keeps empty strings."""
    return split(normalize_code_list(code_list), ",")


def tokens(code_list: str) -> Column:
    """Return the codes in order, including duplicates. A list of only commas has no tokens."""
    return array_remove(pieces(code_list), "")


def main_diagnosis() -> Column:
    """Return the first code of `diag_main`, or '0' if it has none."""
    return coalesce(get(tokens("diag_main"), 0), lit(NO_CODE))
