"""Maintain the latest version of each stay by upserting new and resent records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from bedspan.operators.cleaning import label_valid_stays
from bedspan.operators.outcomes import get_latest_records
from bedspan.operators.reuse import stored_meanwhile
from bedspan.schema import RECORD_VERSION, TABLE_SCHEMAS
from bedspan.sources.keyed import KeyedTable
from bedspan.sources.store import BatchTable

N_BATCHES = 3


class TrainingStays:
    """The most recently received record per stay `id`. Records with a null `id` are quarantined.

    A latest record with an invalid stay length is kept as a tombstone. It excludes the stay from
    `current` and prevents a redelivered older version from restoring it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = TABLE_SCHEMAS["stays"]
        self._stays = KeyedTable(spark, f"{path}/stays", schema, ["id"], RECORD_VERSION)
        self._quarantine = KeyedTable(
            spark, f"{path}/quarantine", schema, ["record_id"]
        )
        self._applied = BatchTable(spark, f"{path}/applied", "record_id long")

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Apply a batch of records as inserts, updates and soft deletes.

        Record IDs are committed last, so they count as applied only after all other writes succeed.
        """
        self._quarantine.upsert(records.where("id IS NULL"), batch_id)
        self._stays.upsert(get_latest_records(records), batch_id)
        self._applied.commit(records.select("record_id"), batch_id)

    def catch_up(self, records: DataFrame, n_batches: int = N_BATCHES) -> None:
        """Apply unprocessed records in roughly equal batches, ordered by arrival time.

        Progress is tracked by `record_id`, so a record is applied however old its `received_at` is.
        """
        unprocessed = records.join(self._applied.read_all(), "record_id", "left_anti")
        arrival_micros = unix_micros("received_at")
        quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
        with stored_meanwhile(unprocessed) as pending:
            cutoffs, max_arrival = pending.agg(
                percentile_approx(arrival_micros, quantiles), F.max(arrival_micros)
            ).first()
            for cutoff in sorted({*cutoffs[:-1], max_arrival}) if cutoffs else []:
                in_batch = col("received_at") <= timestamp_micros(lit(cutoff))
                # The quarantine is written first, so its last batch ID covers partial batches too.
                self.apply(
                    pending.where(in_batch), (self._quarantine.last_batch() or 0) + 1
                )
                pending = pending.where(~in_batch)

    def current(self) -> DataFrame:
        """Return the current valid stays with all their columns and their `label`."""
        return label_valid_stays(self._stays.read())

    def quarantine(self) -> DataFrame:
        """Return the records with a null `id`."""
        return self._quarantine.read()
