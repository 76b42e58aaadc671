"""Token counting and vocabulary selection for the five code lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    posexplode,
    posexplode_outer,
    sort_array,
    split,
    when,
    zeroifnull,
)

from bedspan.functions.codes import (
    normalize_code_list,
    pieces,
    tokens,
    remove_whitespace,
)
from bedspan.operators.skew import LookupTable, top_k_per_group
from bedspan.schema import CODE_LISTS, VOCABULARY_SIZE

TOKEN_KEY = ["list_name", "token"]


def unpivot_code_lists(stays: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each stay into five rows of `keep_cols`, `list_name` and the raw `codes` text."""
    return stays.unpivot(list(keep_cols), list(CODE_LISTS), "list_name", "codes")


def explode_tokens(stays: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per occurrence of a `token` in a code list."""
    token = explode(pieces("codes")).alias("token")
    return (
        unpivot_code_lists(stays, keep_cols)
        .select(*keep_cols, "list_name", token)
        .where("token <> ''")
    )


def count_tokens_per_stay(stays: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per stay, list and distinct `token`, with its term frequency in `amount`.

    Duplicates are adjacent in the sorted list, so run lengths give the counts without a shuffle.
    """
    lists = unpivot_code_lists(stays, keep_cols).withColumn(
        "ordered", sort_array(pieces("codes"))
    )
    # A non-outer explode would make Spark normalize each list again just to check it is non-empty.
    exploded = lists.select("*", posexplode_outer("ordered").alias("position", "token"))
    run_ends = exploded.where(
        "token <> '' AND NOT token <=> get(ordered, position + 1)"
    )
    run_length = "int(position + 2 - array_position(ordered, token))"
    amount_sql = f"if(token <=> get(ordered, position - 1), {run_length}, 1) AS amount"
    return run_ends.select(*keep_cols, *TOKEN_KEY, expr(amount_sql))


def explode_tokens_with_position(stays: DataFrame, key: str) -> DataFrame:
    """Return one row per token, with its 1-based list position in `place`."""
    token_with_position = posexplode(tokens("codes")).alias("place", "token")
    exploded = unpivot_code_lists(stays, [key]).select(
        key, "list_name", token_with_position
    )
    return exploded.withColumn("place", col("place") + 1)


def count_tokens(stays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count `n_occurrences` per list and token. Partial aggregation avoids skew from hot codes.

    Raw tokens are counted first so that each distinct spelling is normalized only once. Streaming
    queries do not allow a second aggregation, so they normalize every list instead.
    """
    if stays.isStreaming:
        exploded = explode_tokens(stays, group_cols)
        return exploded.groupBy(*group_cols, *TOKEN_KEY).agg(
            count("*").alias("n_occurrences")
        )
    lists = unpivot_code_lists(stays, group_cols).withColumn(
        "has_comma", col("codes").contains(",")
    )
    raw_tokens = lists.withColumn("piece", explode_outer(split("codes", ",")))
    counts = raw_tokens.groupBy(*group_cols, "list_name", "has_comma", "piece").count()
    # A blank list maps to the token '0', but a blank entry next to a comma produces no token.
    is_blank = col("has_comma") & (remove_whitespace("piece") == "")
    cleaned = counts.withColumn(
        "token", when(is_blank, "").otherwise(normalize_code_list("piece"))
    )
    # A filter on the token would be pushed below the aggregation and normalize every occurrence.
    total = zeroifnull(F.sum(when(col("token") != "", col("count"))))
    token_counts = cleaned.groupBy(*group_cols, *TOKEN_KEY).agg(
        total.alias("n_occurrences")
    )
    return token_counts.where("n_occurrences > 0")


def count_tokens_and_rows(stays: DataFrame) -> DataFrame:
    """Count tokens like `count_tokens`, adding the number of stays containing each as `n_rows`."""
    return (
        count_tokens_per_stay(stays)
        .groupBy(*TOKEN_KEY)
        .agg(F.sum("amount").alias("n_occurrences"), count("*").alias("n_rows"))
    )


def select_top_tokens(
    counts: DataFrame, size: int = VOCABULARY_SIZE, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each list's `size` most frequent tokens with their `token_index`.

    Ties are broken by code point order.
    """
    ranked = top_k_per_group(
        counts, [*group_cols, "list_name"], [desc("n_occurrences"), "token"], size
    )
    return ranked.withColumn("token_index", col("place") - 1).drop("place")


def build_count_vectors(
    stays: DataFrame, key: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the `token_index` and `amount` of each vocabulary token present, per stay and list."""
    vocabulary = select_top_tokens(count_tokens(stays), size).drop("n_occurrences")
    token_counts = LookupTable(vocabulary, TOKEN_KEY).join(
        count_tokens_per_stay(stays, [key])
    )
    return token_counts.select(key, "list_name", "token_index", "amount")
