"""Skew-resistant joins, rankings and running totals that stay parallel on hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

_HOT_KEYS = 10_000
_RANK_SHARDS = 256
_BANDS_PER_DOUBLING = 16


class LookupTable:
    """A lookup table for joining to large DataFrames whose join keys may be skewed.

    A table within the row and byte limits is broadcast to avoid a shuffle. Otherwise both sides
    are shuffled, with each hot key salted in proportion to its share of the rows.
    `in_memory` holds the Arrow table if it is within the limits, and is None otherwise.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        head = table.limit(BROADCAST_ROWS + 1).toArrow()
        is_small = head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES
        self.in_memory = head if is_small else None
        self._table = (
            table.sparkSession.createDataFrame(head, table.schema)
            if is_small
            else table
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table. `how` must be 'inner' or 'left'."""
        if self.in_memory is not None:
            return df.join(broadcast(self._table), self._keys, how)
        hot_keys = broadcast(self._hot_keys(df))
        n_salts = coalesce("n_salts", lit(1))
        salted = df.join(hot_keys, self._keys, "left").select(
            *df.columns, pmod(xxhash64(*df.columns), n_salts).alias("salt")
        )
        replicated = self._table.join(hot_keys, self._keys, "left").select(
            *self._table.columns, explode(sequence(lit(0), n_salts - 1)).alias("salt")
        )
        return salted.join(replicated, [*self._keys, "salt"], how).drop("salt")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the most frequent keys and the number of shuffle partitions each would fill."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = df.groupBy(*self._keys).count()
        fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
        top_keys = counts.orderBy(desc("count"), *self._keys).limit(_HOT_KEYS)
        return top_keys.select(
            *self._keys, ceil(fraction * n_partitions).alias("n_salts")
        )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Each task keeps only its local top `k` rows per group before the final shuffle. Spark does this
    automatically up to `windowGroupLimitThreshold`; for a larger `k`, shards are ranked first.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(F.col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard = pmod(xxhash64(*df.columns), lit(_RANK_SHARDS))
        df = take_top_k(df, *group_cols, shard).drop("place")
    return take_top_k(df, *group_cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row according to `version_cols`."""
    return top_k_per_group(df, keys, [desc(name) for name in version_cols], 1).drop(
        "place"
    )


def value_band(value_col: str) -> Column:
    """Return a band number that is non-decreasing over the finite values of `value_col`.

    Bands are log-scale buckets, so they need no scan of the data: floats fall into fewer than
    9,000 bands, each with at most 720,000 distinct values.
    """
    min_exponent = -1075
    return expr(
        f"CASE WHEN {value_col} = 0 THEN 0 ELSE int(signum({value_col})"
        f" * floor((log2(abs({value_col})) - ({min_exponent})) * {_BANDS_PER_DOUBLING})) END"
    )


def running_totals(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add `<col>_below`, the sum over a group's smaller values, and the group's `<col>_total`.

    `counts` must have one row per group and finite value. To avoid sorting a whole group in one
    task, running totals are computed within each band and offset by the sum of the lower bands.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding), lit(0))

    keys = [*group_cols, "band"]
    in_group = Window.partitionBy(*group_cols)
    across_bands = in_group.orderBy("band")
    in_band = Window.partitionBy(*keys).orderBy(value_col)
    aliases = {name: f"{name}_below" for name in sum_cols}

    banded = counts.withColumn("band", value_band(value_col))
    band_offsets = (
        banded.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *[F.col(key).alias(f"of_{key}") for key in keys],
            *[
                sum_preceding(name, across_bands).alias(aliases[name])
                for name in sum_cols
            ],
            *[F.sum(name).over(in_group).alias(f"{name}_total") for name in sum_cols],
        )
    )
    # A null-safe join adds no filters to its inputs, so both sides reuse one shuffle of `counts`.
    join_condition = [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in keys]
    totals = {
        aliases[col]: F.col(aliases[col]) + sum_preceding(col, in_band)
        for col in sum_cols
    }
    joined = banded.join(band_offsets, join_condition).withColumns(totals)
    return joined.drop("band", *[f"of_{key}" for key in keys])
