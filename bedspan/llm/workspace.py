"""Truncate lineage with Parquet tables on shared storage, which survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators.reuse import write_and_reload
from bedspan.sources.folders import ScratchFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchFolder):
    """Scratch space for one operator's intermediate tables, deleted when the `with` block exits."""

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize `df`. The result is readable until the `with` block exits."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return write_and_reload(df, self.new_path())


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup; the files are not read again after a write."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
