"""A semi-supervised quality classifier, co-trained on few labels and many documents.

One logistic regression is trained on each document's text view and another on its page view. In
each round, both models pseudo-label the unlabelled documents they are most confident about, and
each is retrained with the other's pseudo-labels. Held-out labels are then used to calibrate and
combine the two. The method is from Blum and Mitchell, "Combining Labeled and Unlabeled Data with
Co-Training" (1998).

Feature extraction, feature selection and per-round scoring of all documents run in Spark. Only the
selected features of the bounded training sample are collected to the driver to fit the weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    tanh,
    xxhash64,
)

from bedspan.llm.batches import list_array, lengths_to_offsets
from bedspan.llm.columns import unique_column_name
from bedspan.llm.logistic import ALL_ROWS, fit_logistic, fit_wide_logistic
from bedspan.llm.quality_views import VIEWS, extract_views
from bedspan.llm.workspace import Workspace
from bedspan.operators.skew import latest_per_key
from bedspan.operators.small import collect_bounded

_CALIBRATION_FOLDS = 5
_PSEUDO_LABEL_WEIGHT = 0.5
# Minimum number of documents needed to estimate a feature's weight or calibrate a class.
_MIN_DOCS = 3
# Penalty per unit of absolute weight, relative to the summed (not mean) log loss.
_L1_PENALTY = 0.3
_MAX_RANKING_TASKS = 256


@dataclass(frozen=True)
class ViewModel:
    """A linear model for one view.

    The log-odds that a document is good are `bias` plus the weights of the `features` it contains.
    """

    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = 0.0

    def log_odds(self, feature_sets: pa.Array) -> pa.Array:
        """Return the log-odds for each feature set. Runs on executors."""
        row_indices, feature_indices = _lookup_features(feature_sets, self.features)
        return pa.array(
            np.bincount(
                row_indices, np.take(self.weights, feature_indices), len(feature_sets)
            )
            + self.bias
        )


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from the log-odds of one or more views to calibrated log-odds."""

    slopes: dict[str, float]
    intercept: float = 0.0

    def chance(self, logits: Column) -> Column:
        """Return the probability that a document is good, given a struct of per-view log-odds."""
        logit = (
            sum(slope * logits[view] for view, slope in self.slopes.items())
            + self.intercept
        )
        return (1 + tanh(logit / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with one model per view and one calibration per score column.

    `exchanged` holds the number of pseudo-labels each view received in each co-training round.
    """

    views: dict[str, ViewModel]
    calibrations: dict[str, Calibration]
    metadata: tuple[str, ...]
    exchanged: tuple[dict[str, int], ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `text_score`, `page_score`, combined `score` and `keep` columns.

        Each score is the probability that the document is good, and `keep` is true when `score` is
        at least 0.5. The full text is used, with null treated as empty. All rows are scored,
        including duplicates and rows with a null doc_id.
        """
        logits_col = unique_column_name(docs, "odds")
        models = self.views
        logits = extract_views(
            self.metadata,
            lambda view, feature_sets: models[view].log_odds(feature_sets),
            "double",
        )
        scores = {
            name: calibration.chance(col(logits_col))
            for name, calibration in self.calibrations.items()
        }
        with_logits = docs.withColumn(logits_col, logits)
        return with_logits.withColumns(scores | {"keep": scores["score"] >= 0.5}).drop(
            logits_col
        )


@dataclass(frozen=True)
class CoTraining:
    """Co-training configuration. The page view uses the `metadata` columns and the page structure.

    At most `max_labelled` labelled documents are sampled by doc_id hash, and a fifth of them are
    held out for calibration. In each of `n_exchanges` rounds, both views score all other documents.
    Among predictions with a probability of at least `confidence`, the most confident become
    pseudo-labels for the other view. The per-class quota is `growth` times the class's labelled
    count times the round number. A quality problem may be visible in only one view, so a view never
    receives a positive pseudo-label for a document it classifies as bad.

    Each view's model is fitted on all features that occur in at least three of its examples, so
    pseudo-labels can only add candidate features. An L1 penalty selects which get a nonzero weight.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 20_000
    n_exchanges: int = 2
    growth: float = 0.25
    confidence: float = 0.85

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on `docs`, using `labels` with columns `doc_id` and boolean `is_good`.

        Null labels and labels for unknown documents are ignored, and conflicting labels resolve to
        bad. Examples are deduplicated by doc_id. If either class has no examples, the model cannot
        discriminate: every document's score is the smoothed fraction of good labels, or 0.5 if
        there are no labels.
        """
        doc_hash = xxhash64("doc_id")
        doc_labels = labels.dropna(subset=["doc_id", "is_good"]).groupBy("doc_id")
        doc_labels = doc_labels.agg(F.min("is_good").cast("double").alias("label"))
        with Workspace(docs.sparkSession, "co-training") as workspace:
            features = docs.select(
                "doc_id", extract_views(self.metadata).alias("views")
            )
            features = workspace.store(features.select("doc_id", "views.*"))
            matched_labels = doc_labels.join(
                features.select("doc_id"), "doc_id", "left_semi"
            )
            seed_labels = broadcast(
                workspace.store(
                    _take_ordered(matched_labels, doc_hash, self.max_labelled)
                )
            )
            training_cols = {
                "weight": lit(1.0),
                "is_held_out": doc_hash % _CALIBRATION_FOLDS == 0,
            }
            labelled = latest_per_key(
                features.join(seed_labels, "doc_id"), ["doc_id"], VIEWS
            )
            labelled = workspace.store(labelled.withColumns(training_cols))
            unlabelled = features.join(seed_labels, "doc_id", "left_anti")
            return self._co_train(labelled, unlabelled, workspace)

    def _co_train(
        self, labelled: DataFrame, unlabelled: DataFrame, workspace: Workspace
    ) -> QualityModel:
        class_counts = dict(
            collect_bounded(labelled.groupBy("label").count(), 2, "classes")
        )
        prior = math.log((class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1))
        train = labelled.where("NOT is_held_out")
        held_out = labelled.where("is_held_out")

        def train_view(view: str, pseudo_labelled: DataFrame | None) -> ViewModel:
            examples = train.select("doc_id", "label", "weight", view)
            if pseudo_labelled is not None:
                pseudo_examples = pseudo_labelled.where(col("learner") == view)
                examples = examples.unionByName(
                    pseudo_examples.select(examples.columns)
                )
            return _fit_view(examples, view) or ViewModel(bias=prior)

        def train_all_views(
            pseudo_labelled: DataFrame | None = None,
        ) -> dict[str, ViewModel]:
            return {view: train_view(view, pseudo_labelled) for view in VIEWS}

        models, counts_per_round = train_all_views(), []
        for round_no in range(1, self.n_exchanges + 1):
            quotas = {
                label: math.ceil(round_no * self.growth * n)
                for label, n in class_counts.items()
            }
            pseudo_labels = self._pseudo_labels(models, unlabelled, quotas, workspace)
            counts_by_view = dict(
                collect_bounded(
                    pseudo_labels.groupBy("learner").count(), len(VIEWS), "views"
                )
            )
            if not counts_by_view:
                break
            counts_per_round.append(counts_by_view)
            models = train_all_views(pseudo_labels)
        logits = _sort_sample(held_out.select("doc_id", "label", *_log_odds(models)))
        views_by_score = {f"{view}_score": [view] for view in VIEWS} | {"score": VIEWS}
        calibrations = {
            name: _calibrate(logits, views) for name, views in views_by_score.items()
        }
        return QualityModel(
            models, calibrations, self.metadata, tuple(counts_per_round)
        )

    def _pseudo_labels(
        self,
        models: dict[str, ViewModel],
        unlabelled: DataFrame,
        quotas: dict,
        workspace: Workspace,
    ) -> DataFrame:
        """Return each view's most confident predictions as `label`, with the other as `learner`."""
        scored = workspace.store(unlabelled.select("doc_id", *_log_odds(models)))

        def select_most_confident(
            teacher: str, learner: str, label: float
        ) -> DataFrame:
            margin = col(teacher) * (2 * label - 1)
            eligible = scored.where(col(learner) >= 0) if label else scored
            confident = eligible.where(
                margin >= math.log(self.confidence / (1 - self.confidence))
            )
            return _take_ordered(confident, margin.desc(), quotas.get(label, 0)).select(
                "doc_id", lit(label).alias("label"), lit(learner).alias("learner")
            )

        selections = [
            select_most_confident(*view_pair, label)
            for view_pair in (VIEWS, VIEWS[::-1])
            for label in (0.0, 1.0)
        ]
        pseudo_labelled = unlabelled.join(
            broadcast(reduce(DataFrame.unionByName, selections)), "doc_id"
        )
        pseudo_labelled = latest_per_key(
            pseudo_labelled, ["doc_id", "learner"], [*VIEWS, "label"]
        )
        return workspace.store(
            pseudo_labelled.withColumn("weight", lit(_PSEUDO_LABEL_WEIGHT))
        )


def _take_ordered(df: DataFrame, order_by: Column, limit: int) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`.

    A single task merges the top rows of every partition, so the partition count is capped first.
    """
    return (
        df.coalesce(_MAX_RANKING_TASKS)
        .orderBy(order_by, xxhash64("doc_id"))
        .limit(limit)
    )


def _sort_sample(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver, sorted by doc_id so that fitting is deterministic."""
    return sample.toArrow().sort_by("doc_id").combine_chunks()


def _log_odds(models: dict[str, ViewModel]) -> list[Column]:
    def score_view(view: str) -> Column:
        return arrow_udf(
            lambda feature_sets: models[view].log_odds(feature_sets), "double"
        )(view).alias(view)

    return list(map(score_view, models))


def _lookup_features(
    feature_sets: pa.Array, features: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, indices into `features`) for the set elements found in `features`."""
    feature_indices = pc.index_in(
        feature_sets.flatten(), pa.array(features, pa.int32())
    )
    row_indices = pc.list_parent_indices(feature_sets).filter(
        feature_indices.is_valid()
    )
    return row_indices.to_numpy(), feature_indices.drop_null().to_numpy()


def _fit_view(examples: DataFrame, view: str) -> ViewModel | None:
    """Fit a sparse logistic regression on the non-constant features with enough support.

    Return None if either class has no examples or no feature qualifies.
    """
    n, n_good = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_good in (0, n):
        return None
    doc_freqs = (
        examples.select(explode(view).alias("feature")).groupBy("feature").count()
    )
    supported = doc_freqs.where(col("count").between(_MIN_DOCS, n - 1)).select(
        "feature"
    )
    features = np.sort(supported.toArrow()["feature"].to_numpy())
    if not len(features):
        return None

    def index_features(feature_sets: pa.Array) -> pa.Array:
        row_indices, feature_indices = _lookup_features(feature_sets, features)
        return list_array(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(feature_sets))),
            feature_indices,
        )

    sample = _sort_sample(
        examples.withColumn(view, arrow_udf(index_features, "array<int>")(view))
    )
    columns = _build_inverted_index(sample[view].chunk(0), len(features))
    labels = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    weights, bias = fit_wide_logistic(
        *columns, labels, sample_weights, _L1_PENALTY, tolerance=3e-4
    )
    is_nonzero = weights != 0
    return ViewModel(
        tuple(features[is_nonzero].tolist()), tuple(weights[is_nonzero].tolist()), bias
    )


def _build_inverted_index(
    feature_sets: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by feature index, and each feature's offset (CSC layout)."""
    pairs = feature_sets.flatten().to_numpy().astype(np.int64)
    pairs <<= 32
    pairs |= np.arange(len(feature_sets), dtype=np.int32).repeat(
        feature_sets.value_lengths().to_numpy()
    )
    pairs.sort()
    return pairs.astype(np.int32), np.searchsorted(
        pairs, np.arange(n_features + 1) << 32
    )


def _calibrate(logits: pa.Table, views: Sequence[str]) -> Calibration:
    """Fit Platt scaling. Smoothed targets keep the slopes finite when the classes are separable.

    Falls back to averaging the views' raw log-odds if either class has too few held-out documents.
    """
    is_good = logits["label"].to_numpy() == 1
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    if min(n_good, n_bad) < _MIN_DOCS:
        return Calibration(dict.fromkeys(views, 1 / len(views)))
    targets = np.where(is_good, 1 - 1 / (n_good + 2), 1 / (n_bad + 2))
    columns = [(ALL_ROWS, logits[view].to_numpy()) for view in views]
    slopes, intercept = fit_logistic(columns, targets, np.ones(len(targets)))
    return Calibration(dict(zip(views, slopes)), intercept)
