"""A keyed table with upsert support, backed by plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from bedspan.operators.skew import latest_per_key
from bedspan.sources.store import BatchTable

COMPACT_AFTER = 16


class KeyedTable:
    """Merge-on-read table that writes only changed rows and compacts periodically for fast reads.

    The current row for a key is the one with the highest `version` values, with ties going to the
    latest batch. Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = StructType([*row_schema, StructField("batch_id", LongType())])
        self._changes = BatchTable(spark, f"{folder}/changes", storage_schema)
        self._snapshots = BatchTable(spark, f"{folder}/snapshots", storage_schema)
        self._columns = row_schema.names
        self._keys = list(keys)
        self._version = [*version, "batch_id"]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Batch IDs must increase; replaying a batch is a no-op."""
        batch_df = df.select(
            *self._columns, lit(batch_id).cast("long").alias("batch_id")
        )
        self._changes.commit(batch_df, batch_id)
        pending_batch_ids = self._since_snapshot()
        if len(pending_batch_ids) >= COMPACT_AFTER:
            self._snapshots.commit(
                self._current(pending_batch_ids), max(pending_batch_ids)
            )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no batches."""
        return max(self._changes.batches(), default=None)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._since_snapshot()).select(*self._columns)

    def _since_snapshot(self) -> list[int]:
        snapshot_id = max(self._snapshots.batches(), default=None)
        return [
            batch
            for batch in self._changes.batches()
            if snapshot_id is None or batch > snapshot_id
        ]

    def _current(self, pending_batch_ids: list[int]) -> DataFrame:
        changes = latest_per_key(
            self._changes.read(pending_batch_ids), self._keys, self._version
        )
        if not self._snapshots.batches():
            return changes
        # Snapshot rows for unchanged keys skip the sort and version comparison.
        snapshot = self._snapshots.read_latest()
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self._keys]
        candidates = snapshot.join(changes, join_condition, "left_semi").unionByName(
            changes
        )
        unchanged = snapshot.join(changes, join_condition, "left_anti")
        return unchanged.unionByName(
            latest_per_key(candidates, self._keys, self._version)
        )
