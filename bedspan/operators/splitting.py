"""Train/test splitting and cross-validation fold assignment for stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from bedspan.functions import draws

_COPIES_PER_TASK = 100_000


def assign_splits(
    stays: DataFrame,
    fallback_keys: Sequence[str] = ("record_id",),
    test_fraction: float = draws.TEST_FRACTION,
    seed: int = draws.SEED,
) -> DataFrame:
    """Add `subset`, `fold` and their sampling key, `unit`; see `bedspan.functions.draws`.

    Rows without an `id` are identified by `fallback_keys`, so assign splits before imputing ids.
    """
    unit = col("unit")
    return stays.withColumn("unit", draws.sampling_key(*fallback_keys)).withColumns(
        {
            "subset": draws.subset(unit, test_fraction, seed),
            "fold": draws.fold(unit, seed=seed),
        }
    )


def assign_splits_without_record_id(
    stays: DataFrame, seed: int = draws.SEED
) -> DataFrame:
    """Apply `assign_splits` to rows with no `record_id`, such as those from export files.

    Duplicate rows without an `id` are still sampled independently: they are counted, then
    regenerated with a `copy` number in chunks that are distributed across tasks.
    """
    start = explode(sequence(lit(1), "count", lit(_COPIES_PER_TASK)))
    end = least(col("first") + _COPIES_PER_TASK - 1, "count")
    chunks = (
        stays.where("id IS NULL")
        .groupBy(stays.columns)
        .count()
        .withColumn("first", start)
    )
    copies = chunks.repartition(*chunks.columns).select(
        *stays.columns, explode(sequence("first", end)).alias("copy")
    )
    numbered = stays.where("id IS NOT NULL").unionByName(
        copies, allowMissingColumns=True
    )
    return assign_splits(numbered, numbered.columns, seed=seed).drop("copy")


def is_train() -> Column:
    """Return a predicate that matches rows in the training subset."""
    return col("subset") == "train"


def filter_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training subset."""
    return split_df.where(is_train())


def with_subset_sizes(split_df: DataFrame) -> DataFrame:
    """Add `n_subset`, the size of each row's subset, without shuffling the rows."""
    sizes = (
        "map('train', count_if(subset = 'train'), 'test', count_if(subset = 'test'))"
    )
    return split_df.withColumn(
        "n_subset", split_df.agg(expr(sizes)).scalar()[col("subset")]
    )
