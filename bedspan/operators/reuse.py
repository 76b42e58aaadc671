"""Cache or materialize reused DataFrames in ways that tolerate executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from bedspan.sources.folders import ScratchFolder, escape_glob, new_work_folder_path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist to disk only, leaving executor memory for downstream tasks.

    A DataFrame that is already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write `rows` to Parquet in the shared folder and reload it for downstream jobs."""
    return write_and_reload(rows, new_work_folder_path(rows.sparkSession, purpose))


@contextmanager
def stored_meanwhile(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits."""
    with ScratchFolder(rows.sparkSession, "scratch") as scratch:
        yield write_and_reload(rows, scratch.new_path(), partition_by)


def write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` as Parquet to a new path and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
