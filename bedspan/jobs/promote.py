"""Retrain on newly labelled admissions and promote the challenger if it beats the champion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bedspan.jobs.predict import fit_classifier
from bedspan.models.linear import RangeModel, model_to_table, model_from_table, score
from bedspan.models.validation import validate
from bedspan.operators.encoding import encode
from bedspan.operators.layout import FeatureLayout
from bedspan.operators.small import create_local_dataframe
from bedspan.sources.store import BatchTable

_DECISION_SCHEMA = (
    "old_version int, new_version int, n_test long, old_accuracy double, new_accuracy double,"
    " promoted boolean"
)


class ModelRegistry:
    """Versioned models and layouts, with a promotion log identifying the champion (serving) model.

    A version is committed before any decision references it, and a decision takes effect only once
    committed. A failure at any point therefore leaves a fully written version as the champion.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._models = BatchTable(spark, f"{path}/versions")
        self._decisions = BatchTable(spark, f"{path}/decisions", _DECISION_SCHEMA)

    def train(self, stays: DataFrame) -> int:
        """Train and register a model on the valid stays, and return its version number."""
        version = max(self._models.batches(), default=0) + 1
        self._models.commit(
            model_to_table(self._spark, *fit_classifier(stays)), version
        )
        return version

    def challenge(self, version: int, test_df: DataFrame) -> bool:
        """Promote a version if it beats the champion's test accuracy or there is no champion."""

        def evaluate(model_version: int):
            layout, model = self.load(model_version)
            return validate(encode(test_df, layout), [model])[0]

        champion_version = self.in_service()
        champion = champion_version and evaluate(champion_version)
        challenger = evaluate(version)
        promoted = champion is None or challenger.n_correct > champion.n_correct
        decision = (
            champion_version,
            version,
            challenger.n_rows,
            champion and champion.accuracy,
            challenger.accuracy,
            promoted,
        )
        self._decisions.replace(
            create_local_dataframe(self._spark, [decision], _DECISION_SCHEMA)
        )
        return promoted

    def in_service(self) -> int | None:
        """Return the champion version as of the latest promotion decision, if any."""
        latest = self._decisions.read_latest().first()
        return latest and (
            latest.new_version if latest.promoted else latest.old_version
        )

    def decisions(self) -> DataFrame:
        """Return all promotion decisions, with the test accuracies of both versions."""
        return self._decisions.read_all()

    def load(self, version: int) -> tuple[FeatureLayout, RangeModel]:
        """Load the feature layout and classifier of a registered version."""
        return model_from_table(self._models.read([version]))

    def predict(
        self, df: DataFrame, output_col: str, version: int | None = None
    ) -> DataFrame:
        """Add the predicted range as `output_col`, using the champion version by default."""
        layout, model = self.load(version or self.in_service())
        scored = score(encode(df, layout), model)
        return scored.select(*df.columns, col("prediction").alias(output_col))
