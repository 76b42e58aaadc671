"""Streaming aggregations for monitoring forecast accuracy and missing clinical measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr, window
from pyspark.sql.streaming import StreamingQuery

from bedspan.functions.categories import measure_bucket
from bedspan.functions.dates import utc_date, utc_period_start
from bedspan.operators.cleaning import label_valid_stays
from bedspan.schema import MEASURES
from bedspan.sources.keyed import KeyedTable
from bedspan.streaming.runner import deduplicate_stream, start_foreach_batch

_MISSING_COUNTS = {measure: f"missing_{measure}" for measure in MEASURES}


class WeeklyAccuracy:
    """Tracks accuracy by forecaster, UTC week and range. Late outcomes update the forecast's week."""

    _KEY = ("forecaster", "week_start", "label")

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "forecaster string, week_start date, label int,"
            " n_rows long, n_correct long, hit_rate double"
        )
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/weeks", schema, self._KEY)

    def start(
        self, forecasts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating the `forecasts` stream."""
        updates = (
            label_valid_stays(forecasts)
            .where("prediction IS NOT NULL AND forecast_at IS NOT NULL")
            .withColumn("week_start", utc_period_start("forecast_at", "week"))
            .groupBy(*self._KEY)
            .agg(
                count("*").alias("n_rows"),
                expr("count_if(prediction = label) AS n_correct"),
            )
            .withColumn("hit_rate", expr("n_correct / n_rows"))
        )
        return start_foreach_batch(
            updates, self._table.upsert, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per forecaster, week and label."""
        return self._table.read()


class MissingMeasures:
    """Counts admissions missing each measure, by hospital and seven-day sliding window."""

    _KEY = ("hospital_id", "window_start")

    def __init__(self, spark: SparkSession, folder: str):
        count_fields = ", ".join(
            f"{name} long" for name in ["n_admissions", *_MISSING_COUNTS.values()]
        )
        schema = f"hospital_id long, window_start date, {count_fields}"
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/windows", schema, self._KEY)

    def start(
        self, admissions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start aggregating the `admissions` stream, deduplicated by `id`."""
        missing_flags = [
            (measure_bucket(measure) == 0).alias(measure) for measure in MEASURES
        ]
        dated_admissions = admissions.where("admitted_at IS NOT NULL")
        updates = (
            deduplicate_stream(
                dated_admissions.select(
                    "id", "hospital_id", "admitted_at", *missing_flags
                )
            )
            .groupBy("hospital_id", window("admitted_at", "7 days", "1 day"))
            .agg(
                count("*").alias("n_admissions"),
                *[
                    count_if(measure).alias(name)
                    for measure, name in _MISSING_COUNTS.items()
                ],
            )
            .withColumn("window_start", utc_date("window.start"))
        )
        return start_foreach_batch(
            updates, self._table.upsert, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per hospital and window with at least one admission."""
        return self._table.read()
