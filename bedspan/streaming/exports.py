"""Streaming job that parses, filters and bucketizes export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bedspan.operators.cleaning import (
    BUCKET_COLUMNS,
    bucketize,
    impute,
    label_valid_stays,
)
from bedspan.sources import exports
from bedspan.streaming.runner import start

_OUTPUT_SCHEMA = ", ".join(
    [
        "line_id long",
        "id long",
        "label int",
        *(f"{name} int" for name in BUCKET_COLUMNS),
    ]
)


class PreparedExports:
    """Appends each valid line's label and buckets to a table. Stateless and shuffle-free."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = f"{folder}/prepared"

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start processing a stream of `stay_export_lines`."""
        stays = impute(
            label_valid_stays(exports.parse_lines(exports.data_lines(lines)))
        )
        prepared = bucketize(stays).select("line_id", "id", "label", *BUCKET_COLUMNS)
        writer = prepared.writeStream.format("parquet").option("path", self._table)
        return start(writer, self._folder, trigger_interval)

    def read(self) -> DataFrame:
        """Return the prepared rows from all committed batches."""
        return self._spark.read.schema(_OUTPUT_SCHEMA).parquet(self._table)
