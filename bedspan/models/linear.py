"""Scoring and serialization for a fitted linear classifier of stay ranges."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, unwrap_udt

from bedspan.functions.ranges import argmax_range
from bedspan.functions.vectors import MAX_WEIGHTS, linear_scores
from bedspan.operators.encoding import vector_width
from bedspan.operators.layout import LAYOUT_SCHEMA, MAX_SLOTS, FeatureLayout
from bedspan.operators.small import collect_bounded, create_local_dataframe
from bedspan.schema import INTERCEPT, RANGES, SCORES, WEIGHTS

INTERCEPT_SLOT = -1
MODEL_SCHEMA = ", ".join(
    [LAYOUT_SCHEMA, *(f"{name} double" for name in WEIGHTS), "label_counts array<long>"]
)


@dataclass(frozen=True, eq=False)
class RangeModel:
    """Linear model with one row of `weights` (intercept last) and a training row count per range.

    A range with no training rows gets a null score and is never predicted.
    """

    weights: np.ndarray
    label_counts: np.ndarray

    @property
    def n_train(self) -> int:
        """The total number of training rows."""
        return int(self.label_counts.sum())

    def scoring_weights(self) -> np.ndarray:
        """Return a copy of `weights` with a -inf intercept for ranges unseen in training."""
        weights = self.weights.copy()
        weights[self.label_counts == 0, -1] = -np.inf
        return weights


def model_width(df: DataFrame) -> int:
    """Return the feature vector width. Raises above `MAX_SLOTS`, as each slot needs a weight."""
    width = vector_width(df)
    if width > MAX_SLOTS:
        raise ValueError(
            f"cannot fit {width} slots; look for categories outside their coding"
        )
    return width


def max_models_per_batch(width: int) -> int:
    """Return how many classifiers with `width` slots fit within `MAX_WEIGHTS` (at least one)."""
    return max(1, MAX_WEIGHTS // (len(RANGES) * (width + 1)))


def score(df: DataFrame, model: RangeModel) -> DataFrame:
    """Add `prediction` and `score_1` to `score_4` to a DataFrame with a `features` column."""
    weights = model.scoring_weights()

    # Spark SQL has no sparse dot product, and higher-order functions are interpreted per element.
    @arrow_udf(", ".join(f"{name} double" for name in SCORES))
    def range_scores(vectors: pa.Array) -> pa.Array:
        scores_by_range = linear_scores(vectors, weights).T
        columns = [
            pa.array(scores, mask=np.isinf(scores)) for scores in scores_by_range
        ]
        return pa.StructArray.from_arrays(columns, SCORES)

    scored_df = df.withColumn("scores", range_scores(unwrap_udt("features")))
    prediction = argmax_range(array(*[f"scores.{name}" for name in SCORES]))
    return scored_df.select(*df.columns, prediction.alias("prediction"), "scores.*")


def model_to_table(
    spark: SparkSession, layout: FeatureLayout, model: RangeModel
) -> DataFrame:
    """Serialize the model as one row per slot with its feature, term and four weights.

    The intercept row has slot -1 and holds `label_counts`. Add a `scorecard` name column to use
    the table as a scorecard.
    """
    *slot_weights, intercepts = model.weights.T.tolist()
    rows = [
        (slot, *layout.slots[slot], *weights, None)
        for slot, weights in enumerate(slot_weights)
    ]
    rows.append(
        (INTERCEPT_SLOT, INTERCEPT, None, *intercepts, model.label_counts.tolist())
    )
    return create_local_dataframe(spark, rows, MODEL_SCHEMA)


def model_from_table(model_df: DataFrame) -> tuple[FeatureLayout, RangeModel]:
    """Deserialize the feature layout and classifier from the output of `model_to_table`."""
    weights_df = model_df.select(
        "slot", "feature", "term", array(*WEIGHTS), "label_counts"
    )
    intercept, *slots = sorted(collect_bounded(weights_df, MAX_SLOTS + 1, "slots"))
    _, features, terms, weights, label_counts = zip(*slots, intercept)
    layout = FeatureLayout.from_slots(zip(features[:-1], terms[:-1]))
    return layout, RangeModel(np.array(weights).T.copy(), np.array(label_counts[-1]))
