"""Ingest export files into a typed table and quarantine every rejected line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from bedspan.functions.ranges import is_valid_stay
from bedspan.operators.reuse import cached
from bedspan.schema import PATIENT_RECORD
from bedspan.sources import exports
from bedspan.sources.store import BatchTable
from bedspan.streaming.runner import create_file_stream_reader, start_foreach_batch

VALIDATION_STATUSES = ("wrong_width", "bad_number", "bad_stay", "loaded")

_LOADED_SCHEMA = StructType([StructField("file_name", StringType()), *PATIENT_RECORD])
_QUARANTINE_SCHEMA = "file_name string, line_text string, verdict string"


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines and tag each with the first matching status in `VALIDATION_STATUSES`."""
    status = (
        when(col("wrong_width"), "wrong_width")
        .when(col("bad_number"), "bad_number")
        .when(is_valid_stay(), "loaded")
        .otherwise("bad_stay")
    )
    return exports.parse_lines(lines).withColumn("verdict", status)


class Ingestion:
    """Incremental ingestion of an export directory into a stays table and a quarantine table."""

    def __init__(self, spark: SparkSession, export_dir: str, output_dir: str):
        self._spark = spark
        self._export_dir = export_dir
        self._output_dir = output_dir
        self._stays = BatchTable(spark, f"{output_dir}/stays", _LOADED_SCHEMA)
        self._quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )

    def load_new_files(self) -> None:
        """Load files that have not been ingested yet. Spark's file source tracks processed files."""
        lines = exports.read_lines(
            self._spark, self._export_dir, create_file_stream_reader(self._spark)
        )
        start_foreach_batch(lines, self._store, self._output_dir).awaitTermination()

    def stays(self) -> DataFrame:
        """Return the loaded stays with their source file name."""
        return self._stays.read_all()

    def quarantine(self) -> DataFrame:
        """Return the rejected lines: `file_name`, raw `line_text` and `verdict`."""
        return self._quarantine.read_all()

    def account(self) -> DataFrame:
        """Summarize the stored data per file: data line counts by status and total loaded days."""
        files = exports.list_files(self._spark, self._export_dir)
        lines = (
            self.stays()
            .select("file_name", "stay_days", lit("loaded").alias("verdict"))
            .unionByName(self.quarantine().drop("line_text"), allowMissingColumns=True)
            .unionByName(files, allowMissingColumns=True)
        )
        return lines.groupBy("file_name").agg(
            count("verdict").alias("n_lines"),
            *[
                expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in VALIDATION_STATUSES
            ],
            expr("coalesce(sum(stay_days), 0) AS loaded_days"),
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        with cached(parse_and_validate_lines(lines)) as validated:
            self._stays.commit(
                validated.where("verdict = 'loaded'").select(*_LOADED_SCHEMA.names),
                batch_id,
            )
            rejected = validated.where("verdict <> 'loaded'")
            self._quarantine.commit(
                rejected.select("file_name", "line_text", "verdict"), batch_id
            )
