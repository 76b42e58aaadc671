"""Streaming jobs that predict each admission's stay range and label it after discharge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bedspan.functions.ranges import is_valid_stay, stay_range
from bedspan.operators.reuse import cached
from bedspan.operators.scorecards import Scorecards
from bedspan.schema import PREDICTORS, SCORES, TABLE_SCHEMAS
from bedspan.sources.keyed import KeyedTable
from bedspan.sources.store import BatchTable
from bedspan.streaming.runner import deduplicate_stream, start_foreach_batch


class AdmissionPredictions:
    """Deduplicates admissions and scores each one once per scorecard."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "id long, scorecard string, hospital_id long, prediction int, top_score double"
        self._folder = folder
        self._table = BatchTable(spark, f"{folder}/predictions", schema)

    def start(
        self,
        admissions: DataFrame,
        entries: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start scoring the `admissions` stream against a static table of scorecard `entries`."""
        scorecards = Scorecards(entries)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Force evaluation to update the dedup state; a join with no entries would skip it.
                batch_df.count()
                scored = scorecards.score(batch_df, ["id", "hospital_id"])
                top_score = greatest(*SCORES).alias("top_score")
                columns = "id", "scorecard", "hospital_id", "prediction", top_score
                self._table.commit(scored.select(*columns), batch_id)

        deduplicated = deduplicate_stream(
            admissions.select("id", "hospital_id", *PREDICTORS)
        )
        return start_foreach_batch(
            deduplicated, process_batch, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one prediction per admission and scorecard."""
        return self._table.read_all()


class LabelledAdmissions:
    """Matches each admission to its latest discharge notice, regardless of arrival order.

    The streams are unioned and aggregated by stay, keeping one admission and one notice. Unlike a
    stream-stream join, this does not accumulate state for duplicate or corrected messages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        outcome_schema = StructType.fromDDL(
            "notice_id long, status string, stay_days int, label int"
        )
        schema = StructType([*TABLE_SCHEMAS["admissions"], *outcome_schema])
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/admissions", schema, ["id"])

    def start(
        self,
        admissions: DataFrame,
        discharges: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start labelling the `admissions` stream from the `discharges` stream."""
        notices = discharges.where("stay_id IS NOT NULL").selectExpr(
            "stay_id AS id", "struct(received_at, notice_id, stay_days) AS notice"
        )
        status = (
            when(col("notice_id").isNull(), "open")
            .when(is_valid_stay(), "labelled")
            .otherwise("rejected")
        )
        updates = (
            admissions.selectExpr("id", "struct(*) AS admission")
            .unionByName(notices, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.min("admission").alias("admission"), F.max("notice").alias("notice"))
            .where("admission IS NOT NULL")
            .select("admission.*", "notice.notice_id", "notice.stay_days")
            .withColumns(
                {"status": status, "label": when(is_valid_stay(), stay_range())}
            )
        )
        return start_foreach_batch(
            updates, self._table.upsert, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return each admission with its predictors, `status` and `label` (null if unlabelled)."""
        return self._table.read()
