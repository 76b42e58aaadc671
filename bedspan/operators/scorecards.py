"""Apply stored linear scorecards, which weight each category and code for every stay range."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    element_at,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    unwrap_udt,
    when,
)

from bedspan.functions.categories import feature_category, is_finite
from bedspan.functions.codes import pieces
from bedspan.functions.ranges import argmax_range
from bedspan.functions.reshape import stack_columns
from bedspan.functions.vectors import (
    MAX_WEIGHTS,
    matrix_to_list_array,
    to_coo_arrays,
    linear_scores,
)
from bedspan.operators.encoding import count_terms, tagged_terms
from bedspan.operators.skew import LookupTable, top_k_per_group
from bedspan.schema import (
    CATEGORY_FEATURES,
    CODE_LISTS,
    FEATURES,
    INTERCEPT,
    RANGES,
    SCORES,
    WEIGHTS,
)


class Scorecards:
    """Linear models built from (`scorecard`, `feature`, `term`, `weight_1` to `weight_4`) entries.

    Entries for the same term are summed, and null or non-finite weights are treated as 0.
    """

    def __init__(self, entries: DataFrame):
        # Add a default intercept of 0 so that every row joins to every scorecard.
        intercepts = entries.select("scorecard", lit(INTERCEPT).alias("feature"))
        weights = (
            entries.unionByName(intercepts, allowMissingColumns=True)
            .withColumn("term", expr(f"if(feature = '{INTERCEPT}', feature, term)"))
            .groupBy("scorecard", "feature", "term")
            .agg(
                *[
                    F.sum(when(is_finite(w), col(w)).otherwise(0.0)).alias(w)
                    for w in WEIGHTS
                ]
            )
        )
        self._weights = LookupTable(weights, ["feature", "term"])
        self._matrix = _WeightMatrix.of(self._weights.in_memory)
        self._names = entries.select("scorecard").distinct()

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return the `prediction` and four scores per row and scorecard.

        `keep_cols` must uniquely identify a row. Rows are scored without a shuffle, falling back
        to a join only when the scorecards are too large to send to every task.
        """
        if self._matrix:
            scored = self._matrix.score(df, keep_cols)
        else:
            agg_exprs = [
                F.sum(weight).alias(score) for weight, score in zip(WEIGHTS, SCORES)
            ]
            scored = (
                self._applying(df, keep_cols)
                .groupBy(*keep_cols, "scorecard")
                .agg(*agg_exprs)
            )
        prediction = argmax_range(array(*SCORES)).alias("prediction")
        return scored.select(*keep_cols, "scorecard", prediction, *SCORES)

    def explain(self, df: DataFrame, key_col: str, top_k: int = 3) -> DataFrame:
        """Return the terms contributing most to the predicted range's score, per row and scorecard.

        As in `score`, `key_col` must be unique, and only very large scorecards require a join.
        """
        if self._matrix:
            return self._matrix.explain(df, key_col, top_k)
        group_cols = [key_col, "scorecard"]
        term_weights = (
            self._applying(df, [key_col])
            .groupBy(*group_cols, "feature", "term")
            .agg(*[F.sum(weight).alias(weight) for weight in WEIGHTS])
        )
        scores = array(
            *[F.sum(weight).over(Window.partitionBy(*group_cols)) for weight in WEIGHTS]
        )
        contributions = (
            term_weights.withColumn("scores", scores)
            .withColumn("prediction", argmax_range(col("scores")))
            .withColumn("contribution", element_at(array(*WEIGHTS), col("prediction")))
            .where(f"contribution > 0 AND feature <> '{INTERCEPT}'")
        )
        order_by = [desc("contribution"), "feature", "term"]
        ranked = top_k_per_group(contributions, group_cols, order_by, top_k)
        return ranked.select(
            *group_cols, "place", "prediction", "feature", "term", "contribution"
        )

    def evaluate(self, stays: DataFrame, key_col: str) -> DataFrame:
        """Compute prediction counts and mean hinge loss on labelled stays per scorecard and range."""
        range_metrics = [
            f"struct({k} AS stay_range, count_if(label = {k}) AS n_actual,"
            f" count_if(prediction = {k}) AS n_predicted,"
            f" count_if(label = {k} AND prediction = {k}) AS n_correct,"
            f" try_divide(sum(greatest(0, 1 - if(label = {k}, score_{k}, -score_{k}))),"
            " count(label)) AS hinge_loss)"
            for k in RANGES
        ]
        return (
            self.score(stays, [key_col, "label"])
            .unionByName(self._names, allowMissingColumns=True)
            .groupBy("scorecard")
            .agg(array(*map(expr, range_metrics)).alias("ranges"))
            .select("scorecard", inline("ranges"))
        )

    def _applying(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Explode each row into term occurrences and join them to their weights."""
        text_cols = {INTERCEPT: lit(INTERCEPT)}
        text_cols |= {
            name: feature_category(name).cast("string") for name in CATEGORY_FEATURES
        }
        text_cols |= {name: col(name) for name in CODE_LISTS}
        is_code_list = col("feature").isin(*CODE_LISTS)
        terms = when(is_code_list, pieces("text")).otherwise(array("text"))
        occurrences = (
            df.select(*keep_cols, stack_columns(text_cols, "feature", "text"))
            .select(*keep_cols, "feature", explode(terms).alias("term"))
            .where("term <> ''")
        )
        return self._weights.join(occurrences)


class _WeightMatrix(NamedTuple):
    """Dense weights: a row per scorecard and range, a column per slot, and the intercept last."""

    names: list[str]
    slots: list[tuple[str, str]]
    weights: np.ndarray

    @classmethod
    def of(cls, weight_table: pa.Table | None) -> Self | None:
        """Build the matrix from entries a row could match; return None if empty or too large."""
        entries = weight_table.to_pylist() if weight_table else []
        names = sorted({entry["scorecard"] for entry in entries})
        terms = {(entry["feature"], entry["term"]) for entry in entries}
        slots = sorted(
            (f, term) for f, term in terms if f in FEATURES and term and "," not in term
        )
        if not 0 < len(names) * len(RANGES) * (len(slots) + 1) <= MAX_WEIGHTS:
            return None
        weights = np.zeros((len(names), len(RANGES), len(slots) + 1))
        scorecard_weights = dict(zip(names, weights))
        column_by_slot = {
            slot: index for index, slot in enumerate([*slots, (INTERCEPT, INTERCEPT)])
        }
        for entry in entries:
            if (
                column := column_by_slot.get((entry["feature"], entry["term"]))
            ) is not None:
                scorecard_weights[entry["scorecard"]][:, column] = [
                    entry[name] for name in WEIGHTS
                ]
        return cls(names, slots, np.vstack(weights))

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        weights = self.weights

        @arrow_udf("array<double>")
        def compute_scores(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(linear_scores(vectors, weights))

        encoded = count_terms(
            df.select(*keep_cols, tagged_terms().alias("terms")), self.slots
        )
        scored = encoded.select(
            *keep_cols, compute_scores(unwrap_udt("features")).alias("scores")
        )
        per_scorecard = scored.select(
            "*", posexplode(lit(self.names)).alias("card", "scorecard")
        )
        score_exprs = [
            f"scores[{len(RANGES)} * card + {n}] AS {name}"
            for n, name in enumerate(SCORES)
        ]
        return per_scorecard.selectExpr(*keep_cols, "scorecard", *score_exprs)

    def explain(self, df: DataFrame, key_col: str, top_k: int) -> DataFrame:
        names = self.names
        scorecard_weights = np.split(self.weights, len(self.names))
        features, terms = (
            pa.array([slot[n] for slot in self.slots], "string") for n in (0, 1)
        )
        column_types = {"scorecard": "string", "place": "int", "prediction": "int"}
        column_types |= {
            "feature": "string",
            "term": "string",
            "contribution": "double",
        }

        def explain_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, vectors = batch.columns
                row_ids, slots, values = to_coo_arrays(vectors)
                for name, weights in zip(names, scorecard_weights):
                    predicted = linear_scores(vectors, weights).argmax(axis=1)[row_ids]
                    contributions = values * weights[predicted, slots]
                    indices = np.flatnonzero(contributions > 0)
                    # Slots are sorted by feature and term; the stable sort keeps that order for ties.
                    indices = indices[
                        np.lexsort((-contributions[indices], row_ids[indices]))
                    ]
                    ranks = (
                        np.arange(len(indices))
                        - row_ids[indices].searchsorted(row_ids[indices])
                        + 1
                    )
                    indices = indices[ranks <= top_k]
                    ranks = ranks[ranks <= top_k]
                    columns = [
                        keys.take(row_ids[indices]),
                        pa.repeat(pa.scalar(name, "string"), len(indices)),
                        ranks.astype(np.int32),
                        (predicted[indices] + RANGES[0]).astype(np.int32),
                        features.take(slots[indices]),
                        terms.take(slots[indices]),
                        contributions[indices],
                    ]
                    yield pa.record_batch(columns, [key_col, *column_types])

        encoded = count_terms(
            df.select(key_col, tagged_terms().alias("terms")), self.slots
        )
        schema = ", ".join(
            [df.select(key_col).schema.toDDL(), *map(" ".join, column_types.items())]
        )
        return encoded.select(key_col, unwrap_udt("features").alias("v")).mapInArrow(
            explain_batches, schema
        )
