"""Vocabulary coverage of each code list at different vocabulary sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    when,
)

from bedspan.functions.vectors import nonzero_entries
from bedspan.operators.encoding import count_terms, tagged_terms, remove_bare_tags
from bedspan.operators.layout import MAX_SLOTS
from bedspan.operators.reuse import materialize
from bedspan.operators.small import collect_bounded, create_local_dataframe
from bedspan.operators.vocabulary import TOKEN_KEY, count_tokens, select_top_tokens
from bedspan.schema import CODE_LISTS


def coverage(stays: DataFrame, vocab_sizes: Sequence[int]) -> DataFrame:
    """Count covered token occurrences and fully covered stays per list and vocabulary size."""
    token_counts = materialize(count_tokens(stays), "token-counts")
    top_tokens = select_top_tokens(token_counts, max(vocab_sizes)).select(
        "token_index", *TOKEN_KEY, "n_occurrences"
    )
    vocabulary = sorted(collect_bounded(top_tokens, MAX_SLOTS, "vocabulary tokens"))
    vocab_stats = [
        (
            name,
            size,
            sum(
                n
                for index, list_name, _, n in vocabulary
                if list_name == name and index < size
            ),
            sum(index < size for index, *_ in vocabulary),
        )
        for name in CODE_LISTS
        for size in vocab_sizes
    ]
    schema = "list_name string, vocab_size int, n_covered long, n_slots int"
    vocab_stats = create_local_dataframe(stays.sparkSession, vocab_stats, schema)
    totals = token_counts.groupBy("list_name").agg(
        count("*").alias("n_distinct"), F.sum("n_occurrences").alias("n_occurrences")
    )
    fully_covered_counts = (
        _count_by_required_vocab_size(
            stays, [(name, token) for _, name, token, _ in vocabulary]
        )
        .join(broadcast(vocab_stats), "list_name")
        .where("n_needed <= n_slots")
        .groupBy("list_name", "vocab_size")
        .agg(F.sum("count").alias("n_rows_complete"))
    )
    joined_df = vocab_stats.join(totals, "list_name", "left")
    joined_df = joined_df.join(
        fully_covered_counts, ["list_name", "vocab_size"], "left"
    )
    return joined_df.fillna(0).select(
        "list_name",
        "vocab_size",
        "n_distinct",
        "n_occurrences",
        "n_covered",
        "n_rows_complete",
    )


def _count_by_required_vocab_size(
    stays: DataFrame, terms: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count stays per list by `n_needed`, the number of leading terms that cover all their tokens.

    Tokens are looked up within each row, so only the aggregated counts are shuffled.
    """
    code_lists = stays.select(
        *[tagged_terms([name]).alias(name) for name in CODE_LISTS]
    )
    term_counts = count_terms(code_lists.unpivot([], None, "list_name", "terms"), terms)
    n_in_vocab = aggregate(nonzero_entries()["amount"], lit(0), lambda acc, x: acc + x)
    n_needed = coalesce(array_max(nonzero_entries()["slot"]) + 1, lit(0))
    n_tokens = F.size(remove_bare_tags(col("terms")))
    required_size = when(n_in_vocab == n_tokens, n_needed).alias("n_needed")
    return term_counts.groupBy("list_name", required_size).count()
