"""One-vs-rest linear SVMs, trained with `pyspark.ml`."""

from collections.abc import Collection, Sequence
from contextlib import ExitStack
from itertools import batched, product
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, element_at, expr, lit, spark_partition_id

from bedspan.functions.ranges import label_counts
from bedspan.models.linear import RangeModel, model_width
from bedspan.operators.encoding import vector_width, with_width_metadata
from bedspan.operators.reuse import cached_on_disk
from bedspan.operators.tasks import (
    get_max_concurrent_fits,
    repartition_evenly,
    coalesce_preserving_locality,
    underutilizes_cores,
    side_by_side,
)
from bedspan.operators.thinning import (
    should_sparsify,
    sparsify_features,
    find_majority_slots,
)
from bedspan.schema import RANGES

# Regularization strength that performs well in the grid search.
REG_PARAM = 0.1
MAX_ITERATIONS = 20
# Maximum number of concurrent binary fits. Each caches its own copy of the data on the executors.
PARALLELISM = 8

_SHARPNESS = 150.0


class SvmParams(NamedTuple):
    """Regularization strength, and whether it applies to features scaled to unit variance."""

    reg_param: float
    standardized: bool


# Skipping standardization penalizes rare codes more, which suits small samples and single hospitals.
SMALL_SAMPLE_SETTING = SvmParams(0.001, standardized=False)


def fit_svm(
    rows: DataFrame, reg_param: float = REG_PARAM, standardized: bool = True, **options
) -> RangeModel:
    """Fit a model for a single hyperparameter setting. See `fit_svms`."""
    return fit_svms(rows, [SvmParams(reg_param, standardized)], **options)[0]


def fit_svms(
    rows: DataFrame,
    settings: Sequence[SvmParams],
    max_iterations: int = MAX_ITERATIONS,
    must_converge: bool = False,
    balanced: bool = False,
    ranges: Collection[int] = RANGES,
    parallelism: int = PARALLELISM,
) -> list[RangeModel]:
    """Fit one model per setting, with a one-vs-rest SVM on `features` for each of `ranges`.

    With `balanced`, rows are weighted by `class_weight`. With `must_converge`, the objective is
    minimized to within 0.005, and reaching `max_iterations` raises an error. A range that is not
    requested, or has no positive or no negative examples, gets a constant score; `OneVsRest` would
    fail on an empty class. `rows` is computed once and reused across all fits.
    """
    spark = rows.sparkSession
    zero_weights = np.zeros(model_width(rows))
    fit = _fit_to_convergence if must_converge else _fit_with_iteration_limit

    def fit_one_vs_rest(fit_spec: tuple[SvmParams, tuple[int, int]]) -> np.ndarray:
        setting, (label, n_positive) = fit_spec
        if label not in binary_dfs:
            return np.append(zero_weights, 1.0 if 2 * n_positive > n_rows else -1.0)
        coefficients = fit(
            coalesce_preserving_locality(
                binary_dfs[label], partition_sizes, concurrency
            ),
            setting,
            max_iterations,
        )
        if must_converge and len(settings) == 1:
            binary_dfs[label].unpersist()
        return np.append(
            coefficients[:-1], coefficients[-1] - coefficients[majority_slots].sum()
        )

    with ExitStack() as stack:
        train_df = stack.enter_context(cached_on_disk(rows.select("label", "features")))
        partition_counts = _label_counts_by_partition(train_df)
        class_counts = partition_counts.sum(axis=0)
        n_rows = partition_counts.sum()
        n_fits = len(settings) * len(ranges)
        concurrency = get_max_concurrent_fits(spark, n_rows, min(parallelism, n_fits))
        partition_sizes = partition_counts.sum(axis=1).tolist()
        if underutilizes_cores(spark, partition_sizes, concurrency):
            train_df = stack.enter_context(
                cached_on_disk(repartition_evenly(train_df, n_rows))
            )
            # Materialize the cache before fitting so it is distributed across all executors.
            train_df.count()
        can_sparsify = not must_converge and should_sparsify(n_rows, n_fits)
        majority_slots = find_majority_slots(train_df, n_rows) if can_sparsify else []
        if majority_slots:
            train_df = stack.enter_context(
                cached_on_disk(sparsify_features(train_df, majority_slots))
            )
            train_df.count()
        train_df = train_df.withColumn(
            "weight", class_weight(class_counts) if balanced else lit(1.0)
        )
        binary_dfs = {
            label: train_df.withColumn("label", expr(f"double(label = {label})"))
            for label, n_positive in zip(RANGES, class_counts)
            if label in ranges and 0 < n_positive < n_rows
        }
        if must_converge:
            binary_dfs = {
                label: stack.enter_context(cached_on_disk(_signed(binary_dfs[label])))
                for label in binary_dfs
            }
        weights = side_by_side(
            spark,
            fit_one_vs_rest,
            product(settings, zip(RANGES, class_counts)),
            concurrency,
        )
    return [
        RangeModel(np.array(model_weights), class_counts)
        for model_weights in batched(weights, len(RANGES))
    ]


def class_weight(class_counts: np.ndarray) -> Column:
    """Return each row's balanced class weight, given the row count of each range."""
    weights = class_counts.sum() / (len(RANGES) * np.maximum(class_counts, 1))
    return element_at(lit(weights.tolist()), col("label"))


def _label_counts_by_partition(rows: DataFrame) -> np.ndarray:
    """Return a count matrix with one row per non-empty partition and one column per range."""
    counts_df = rows.groupBy(spark_partition_id().alias("partition")).agg(
        *label_counts()
    )
    return np.array(counts_df.drop("partition").collect(), int).reshape(-1, len(RANGES))


def _fit_with_iteration_limit(
    rows: DataFrame, setting: SvmParams, max_iterations: int
) -> np.ndarray:
    model = LinearSVC(
        regParam=setting.reg_param,
        standardization=setting.standardized,
        maxIter=max_iterations,
        weightCol="weight",
    ).fit(rows)
    return np.append(model.coefficients.toArray(), model.intercept)


def _signed(rows: DataFrame) -> DataFrame:
    """Append the binary `label`, mapped from 0/1 to -1/+1, as the last slot of `features`."""
    assembler = VectorAssembler(inputCols=["features", "sign"], outputCol="signed")
    signed_df = assembler.transform(rows.withColumn("sign", 2 * col("label") - 1))
    signed_df = signed_df.select("label", "weight", col("signed").alias("features"))
    return with_width_metadata(signed_df, vector_width(rows) + 1)


def _fit_to_convergence(
    rows: DataFrame, setting: SvmParams, max_iterations: int
) -> np.ndarray:
    """Fit an SVM to convergence using a smoothed hinge loss.

    Under weak regularization, `LinearSVC` stalls where the hinge loss is non-differentiable.
    With sharpness s and label sign y, log(1 + exp(s - s * y * score)) / s is within log(2) / s of
    the hinge loss. This equals the logistic loss of s * score when y is an extra feature with its
    coefficient fixed at -s. `rows` must have y in its last slot; that coefficient is not returned.
    """
    width = vector_width(rows) - 1
    # Infinite bounds would become NaN for zero-variance features.
    bounds = [[limit] * width + [-_SHARPNESS] for limit in (-1e9, 1e9)]
    lower, upper = (Matrices.dense(1, width + 1, values) for values in bounds)
    model = LogisticRegression(
        regParam=setting.reg_param / _SHARPNESS,
        standardization=setting.standardized,
        maxIter=max_iterations,
        weightCol="weight",
        lowerBoundsOnCoefficients=lower,
        upperBoundsOnCoefficients=upper,
    ).fit(rows)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"an SVM did not converge in {max_iterations} steps at {setting}"
        )
    return np.append(model.coefficients.toArray()[:width], model.intercept) / _SHARPNESS
