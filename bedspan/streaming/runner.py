"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, time
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from bedspan.functions.dates import utc_period_start
from bedspan.operators.small import collect_bounded
from bedspan.schema import TABLE_SCHEMAS
from bedspan.sources import folders
from bedspan.sources.tables import read_table, table_path

REPLAY_BATCHES = 3
# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 16 << 30
MAX_QUARTERS = 1000

_LEAST_FILE_ROWS = 8000
# Cap rows per file: each file is read by one task, and a quarter may come from one source file.
_MOST_FILE_ROWS = 50_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def follow_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of table `name`."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in `n_batches` or more micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first copied into more files,
    preserving its rows and their order.
    """
    folder = table_path(data_dir, name)
    n_files, n_bytes = folders.measure(spark, folder)
    n_batches = max(n_batches, min(math.ceil(n_bytes / BATCH_BYTES), n_files // 2))
    if n_files < 2 * n_batches:
        folder = folders.new_work_folder_path(spark, f"replay-{name}")
        n_files = _write_replay_files(
            read_table(spark, data_dir, name), folder, n_batches
        )
    return follow_table(spark, folder, name, math.ceil(n_files / n_batches))


def replay_by_quarter(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DataFrame]:
    """Copy a stored table to a staging directory, one UTC quarter of `received_at` at a time.

    Yields a stream over the directory after each append. A job that catches up each time gets the
    same batches regardless of the source table's file layout.
    """
    df = read_table(spark, data_dir, name)
    folder = folders.new_work_folder_path(spark, name)
    quarters = df.select(utc_period_start("received_at", "quarter")).distinct()
    start_dates = sorted(collect_bounded(quarters, MAX_QUARTERS, "quarters"))
    start_times = [
        datetime.combine(start_date, time(), UTC) for (start_date,) in start_dates
    ]
    for start_time, end_time in zip_longest(start_times, start_times[1:]):
        quarter_df = df.where(col("received_at") >= start_time)
        quarter_df = (
            quarter_df.where(col("received_at") < end_time) if end_time else quarter_df
        )
        quarter_df.write.option("maxRecordsPerFile", _MOST_FILE_ROWS).mode(
            "append"
        ).parquet(folder)
        yield follow_table(spark, folder, name, folders.measure(spark, folder)[0])


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by `id`, no matter how late duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows with the same ID to one task. Deduplicating within
    each Arrow batch first reduces the skew caused by heavily duplicated IDs.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(["id"])


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `folder`.

    With a `trigger_interval` such as '5 minutes', the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to `write_batch(df, batch_id)`.

    A failed batch is retried with the same ID, so `write_batch` must be idempotent.
    """
    return start(
        updates.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        trigger_interval,
    )


def _write_replay_files(df: DataFrame, folder: str, n_batches: int) -> int:
    """Write `df` as enough files to give each batch several tasks, and return the file count."""
    spark = df.sparkSession
    rows_per_batch = math.ceil(df.count() / n_batches)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, 1 + rows_per_batch // _LEAST_FILE_ROWS
    )
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
    ).parquet(folder)
    files = sorted(folders.find_paths(spark, folder, "*.parquet"))
    folders.set_increasing_mtimes(spark, files)
    return len(files)
