"""Partitioning and concurrency helpers for the few cases where Spark would leave cores idle."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

SMALL_INPUT_BYTES = 256 << 20

_LEAST_TASK_BYTES = 256 << 10
# With fewer rows than this, a task of an iterative fit takes longer to start than to run.
_LEAST_TASK_ROWS = 25_000
_MOST_TASK_ROWS = 250_000
# A fit caches about 220 bytes per row, so this is about 450 MB.
_HELD_ROWS_PER_CORE = 2_000_000
# Below this core utilization, one shuffle costs less than the idle time over all passes of a fit.
_LEAST_BUSY_SHARE = 0.7
_MOST_SKETCHES = 8192


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input evenly across the cores before expensive per-row work.

    Its few row groups or uneven files would otherwise leave most cores waiting for one task. A
    large input has enough splits to balance the load and is returned without a shuffle. A unique
    `key` avoids the sort that Spark needs for round-robin partitioning.
    """
    n_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // _LEAST_TASK_BYTES
    )
    return (
        df.repartition(n_tasks, *key)
        if n_bytes <= SMALL_INPUT_BYTES and n_tasks > 1
        else df
    )


def get_fit_partition_count(n_rows: int) -> int:
    """Return the number of partitions that an iterative fit on `n_rows` can use efficiently."""
    return max(1, math.ceil(n_rows / _LEAST_TASK_ROWS))


def coalesce_for_fit(df: DataFrame, n_rows: int, n_fits: int = 1) -> DataFrame:
    """Coalesce a small input that `n_fits` concurrent fits will scan dozens of times.

    A multi-partition fit shuffles partial sums in every iteration, so each fit is limited to its
    share of the cores unless that would make its partitions too large.
    """
    cores_per_fit = math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / max(n_fits, 1)
    )
    max_partitions = max(cores_per_fit, math.ceil(n_rows / _MOST_TASK_ROWS))
    return df.coalesce(min(get_fit_partition_count(n_rows), max_partitions))


def coalesce_preserving_locality(
    df: DataFrame, sizes: Sequence[int], n_fits: int
) -> DataFrame:
    """Apply `coalesce_for_fit` to cached partitions with row counts `sizes`, unless any is large.

    `coalesce` loses data locality even when it merges nothing. Every fit would then fetch most of
    its rows from a remote executor, and do so twice.
    """
    if 2 * max(sizes, default=0) > _MOST_TASK_ROWS:
        return df
    return coalesce_for_fit(df, sum(sizes), n_fits)


def partition_with_bounded_size(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition a large input to cap the rows per task; use `coalesce_for_fit` on a small one.

    Stored vectors are so compact that one file split holds millions of them.
    """
    n_tasks = math.ceil(n_rows / _MOST_TASK_ROWS)
    if n_tasks > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(n_tasks)
    return coalesce_for_fit(df, n_rows)


def underutilizes_cores(spark: SparkSession, sizes: Sequence[int], n_fits: int) -> bool:
    """Return whether `n_fits` concurrent fits on partitions of `sizes` would wait on stragglers.

    This happens when a filter empties most partitions, or when partitions slightly outnumber cores.
    """
    if max(sizes, default=0) <= _MOST_TASK_ROWS:
        return False
    n_cores = spark.sparkContext.defaultParallelism
    max_size_per_wave = sorted(list(sizes) * n_fits, reverse=True)[::n_cores]
    return n_fits * sum(sizes) < _LEAST_BUSY_SHARE * n_cores * sum(max_size_per_wave)


def repartition_evenly(df: DataFrame, n_rows: int) -> DataFrame:
    """Shuffle `df` into equal partitions of bounded size, with the same number for every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores * math.ceil(n_rows / (n_cores * _HELD_ROWS_PER_CORE)))


def get_max_concurrent_fits(spark: SparkSession, n_rows: int, at_most: int) -> int:
    """Return how many fits can run concurrently when each caches its own copy of `n_rows` rows.

    Copies that exceed executor memory would spill to disk and be read back in every iteration, and
    a single fit on that many rows already saturates the cores.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _HELD_ROWS_PER_CORE
    return max(1, min(at_most, row_capacity // max(int(n_rows), 1)))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before sketching, since one task merges all of a group's sketches."""
    return df.coalesce(_MOST_SKETCHES)


def add_codegen_barrier(df: DataFrame, name: str) -> DataFrame:
    """Insert a whole-stage codegen boundary after `df`, leaving its rows unchanged.

    Spark fuses operators into one method, and the JVM does not JIT-compile methods over 8,000
    bytes. Observing a count ends the method without a shuffle. `name` must be unique in the query.
    """
    return df.observe(name, count("*"))


def side_by_side[Item, Result](
    spark: SparkSession,
    run: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Call `run` on each item using `at_once` threads, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each wrapper holds one copy of Spark's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
