"""Tests for SVM fitting and tuning against the built-in one-vs-rest classifier and an exact solver."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, spark_partition_id

from bedspan.models import svm
from bedspan.models.svm import SvmParams, fit_svm, fit_svms
from bedspan.operators.encoding import with_width_metadata
from bedspan.operators.tasks import underutilizes_cores, side_by_side
from bedspan.operators.thinning import sparsify_features, find_majority_slots
from bedspan.plans import inputs
from tests.brute_force import svm_minimum, svm_objective
from tests.support import (
    to_pandas_by_record_id,
    with_row_counter,
    to_dense_matrix,
    get_physical_plan,
)


def build_one_vs_rest_problem(learnable, stay_range: int, reg_param: float) -> tuple:
    """Return the feature matrix, +1/-1 labels and standardised penalties for one range vs. the rest."""
    signed_labels = np.where(learnable.table.label == stay_range, 1, -1)
    return (
        learnable.matrix,
        signed_labels,
        reg_param * learnable.matrix.var(axis=0, ddof=1),
    )


@pytest.fixture(scope="module")
def halves(learnable):
    return learnable.vectors.withColumn("fold", col("fold") % 2)


def test_weights_minimize_objective_on_nearly_separable_data(spark, small_dir):
    vectors = inputs.materialize_vectors(spark, small_dir)
    model = fit_svm(vectors, 0.1, max_iterations=1000, must_converge=True, ranges=[2])
    matrix = to_dense_matrix(vectors)
    signed_labels = np.where(
        to_pandas_by_record_id(vectors.drop("features")).label == 2, 1, -1
    )
    problem = matrix, signed_labels, 0.1 * matrix.var(axis=0, ddof=1)
    assert (
        svm_objective(*problem, model.weights[1])
        <= 1.02 * svm_minimum(*problem) + 0.005
    )


def test_must_converge_raises_on_non_convergence(learnable):
    with pytest.raises(RuntimeError, match="did not converge in 2 steps"):
        fit_svm(learnable.vectors, max_iterations=2, must_converge=True)


def test_converged_fits_evaluate_input_once(learnable):
    df, row_counter = with_row_counter(learnable.vectors)
    param_grid = [SvmParams(100.0, True), SvmParams(10.0, True)]
    fit_svms(df, param_grid, 1000, must_converge=True, ranges=[2])
    assert row_counter.value == len(learnable.table)


def test_fit_parallelism_is_capped_by_memory_budget(spark, learnable, monkeypatch):
    rows_per_core = 2.5 * len(learnable.table) / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "bedspan.operators.tasks._HELD_ROWS_PER_CORE", round(rows_per_core)
    )
    parallelism_levels = []

    def record_parallelism(*args):
        parallelism_levels.append(args[-1])
        return side_by_side(*args)

    monkeypatch.setattr("bedspan.models.svm.side_by_side", record_parallelism)
    fit_svm(learnable.vectors, max_iterations=1)
    assert parallelism_levels == [2]


def test_fit_preserves_input_cache_state(learnable):
    df = learnable.vectors.where("label = 3").select("label", "features")
    fit_svm(df)
    assert not df.storageLevel.useDisk
    fit_svm(df.persist())
    assert df.storageLevel.useMemory
    df.unpersist()


def test_single_partition_input_is_repartitioned_across_all_cores(
    spark, learnable, monkeypatch
):
    df = learnable.vectors.coalesce(1)
    n_cores = spark.sparkContext.defaultParallelism
    expected = fit_svm(df, max_iterations=2, ranges=[2])
    original_fit, partition_sizes = LinearSVC.fit, []

    def record_partition_sizes(classifier, train_df):
        partition_sizes.extend(
            n for _, n in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(classifier, train_df)

    monkeypatch.setattr(LinearSVC, "fit", record_partition_sizes)
    monkeypatch.setattr("bedspan.operators.tasks._LEAST_TASK_ROWS", 1)
    monkeypatch.setattr("bedspan.operators.tasks._MOST_TASK_ROWS", 10)
    actual = fit_svm(df, max_iterations=2, ranges=[2])
    assert (
        len(partition_sizes) == n_cores
        and max(partition_sizes) - min(partition_sizes) <= 1
    )
    assert sum(partition_sizes) == actual.n_train == len(learnable.table)
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-9)


@pytest.mark.parametrize(
    "n_extra, n_fits, is_idle", [(0, 1, False), (1, 1, True), (1, 64, False)]
)
def test_cores_are_underutilized_only_when_waiting_on_straggler_task(
    spark, n_extra, n_fits, is_idle
):
    n_cores = spark.sparkContext.defaultParallelism
    partition_sizes = [1_000_000] * (n_cores + n_extra)
    assert underutilizes_cores(spark, partition_sizes, n_fits) == (
        is_idle and n_cores > 2
    )
    assert not underutilizes_cores(spark, [1000], n_fits)


def test_fit_coalesces_only_small_cached_partitions(learnable, monkeypatch):
    df = learnable.vectors.repartition(2)
    original_fit = LinearSVC.fit
    coalesced = []

    def record_coalesce(classifier, train_df):
        coalesced.append(
            "Coalesce" in get_physical_plan(train_df).partition("InMemoryTableScan")[0]
        )
        return original_fit(classifier, train_df)

    monkeypatch.setattr(LinearSVC, "fit", record_coalesce)
    expected = fit_svm(df, max_iterations=1, ranges=[2])
    monkeypatch.setattr(
        "bedspan.operators.tasks._MOST_TASK_ROWS", len(learnable.table) - 1
    )
    actual = fit_svm(df, max_iterations=1, ranges=[2])
    assert coalesced == [True, False]
    np.testing.assert_allclose(actual.weights, expected.weights, atol=1e-9)


def test_multiple_fits_sparsify_features_without_changing_weights(
    learnable, monkeypatch
):
    param_grid = [SvmParams(0.1, True), SvmParams(0.01, False)]
    original_fit = LinearSVC.fit
    entry_counts = []

    def record_entry_count(classifier, train_df):
        entry_counts.append(
            sum(len(row.features.indices) for row in train_df.collect())
        )
        return original_fit(classifier, train_df)

    expected = fit_svms(learnable.vectors, param_grid, ranges=[2])
    monkeypatch.setattr(LinearSVC, "fit", record_entry_count)
    monkeypatch.setattr("bedspan.operators.thinning._LEAST_ROWS", 1)
    monkeypatch.setattr("bedspan.operators.thinning._LEAST_FITS", 2)
    actual = fit_svms(learnable.vectors, param_grid, ranges=[2])
    assert max(entry_counts) < np.count_nonzero(learnable.matrix)
    for model, baseline in zip(actual, expected, strict=True):
        np.testing.assert_allclose(model.weights, baseline.weights, atol=1e-6)


def test_sparsification_shifts_absent_and_repeated_terms_and_skips_dense_vectors(spark):
    term_counts = [{1: 1}, {0: 1, 1: 1, 2: 3}, {1: 1}, {1: 2}, {}]
    vectors = [
        (record_id, Vectors.sparse(3, counts))
        for record_id, counts in enumerate(term_counts)
    ]
    df = with_width_metadata(
        spark.createDataFrame(vectors, ["record_id", "features"]).coalesce(1), 3
    )
    assert find_majority_slots(df, 5) == [1]
    np.testing.assert_array_equal(
        to_dense_matrix(sparsify_features(df, [1])), to_dense_matrix(df) - [0, 1, 0]
    )
    dense_df = spark.createDataFrame([(5, Vectors.dense(0, 1, 0))], df.columns)
    assert find_majority_slots(df.union(dense_df), 6) == []


def test_converged_range_is_unpersisted_before_next_fit(learnable, monkeypatch):
    original_signed = svm._signed
    original_fit = svm._fit_to_convergence
    signed_dfs = []
    cached_counts = []

    def record_signed_df(df):
        signed_dfs.append(original_signed(df))
        return signed_dfs[-1]

    def record_cached_count(*args):
        cached_counts.append(sum(df.storageLevel.useDisk for df in signed_dfs))
        return original_fit(*args)

    monkeypatch.setattr(svm, "_signed", record_signed_df)
    monkeypatch.setattr(svm, "_fit_to_convergence", record_cached_count)
    options = {"must_converge": True, "ranges": [1, 2], "parallelism": 1}
    fit_svms(learnable.vectors, [SvmParams(100.0, True)], 1000, **options)
    assert cached_counts == [2, 1]
