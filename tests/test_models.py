"""Tests for model edge cases and data leakage."""

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from bedspan.models.components import principal_components
from bedspan.models.embeddings import fit_code_embeddings
from bedspan.models.linear import score
from bedspan.models.svm import fit_svm
from bedspan.operators.splitting import filter_train_rows
from bedspan.plans import training
from tests.support import (
    to_pandas_by_record_id,
    make_df,
    to_sorted_tuples,
    write_tables,
)


def with_svm_prediction(df: DataFrame) -> DataFrame:
    return score(df, fit_svm(filter_train_rows(df), balanced=True))


def test_class_unseen_in_training_has_no_score(learnable):
    model = fit_svm(learnable.vectors.where("label IN (2, 4)"))
    scored_pdf = (
        score(learnable.vectors, model)
        .select("prediction", "score_1", "score_2")
        .toPandas()
    )
    assert scored_pdf.score_1.isna().all() and np.isfinite(scored_pdf.score_2).all()
    assert set(scored_pdf.prediction) == {2, 4}


def test_pca_matches_covariance_eigendecomposition(spark, learnable_dir, learnable):
    result_pdf = training.feature_principal_components(spark, learnable_dir).toPandas()
    loadings = result_pdf.pivot(
        index="slot", columns="component", values="loading"
    ).to_numpy()
    variances = result_pdf.groupby("component").explained_variance.first()
    assert np.allclose(loadings.T @ loadings, np.eye(10))
    assert np.allclose(variances, (learnable.matrix @ loadings).var(axis=0, ddof=1))
    eigenvalues = np.linalg.eigvalsh(np.cov(learnable.matrix.T))[::-1]
    assert np.allclose(variances, eigenvalues[:10], rtol=0.01)


@pytest.mark.parametrize("n_stays", [2, 30])
def test_pca_returns_ten_components_for_wide_rank_one_data(spark, tmp_path, n_stays):
    codes = ",".join(f"C{i}" for i in range(144))
    stays = [
        {"stay_days": 5, "diag_sec": codes if i % 2 else ","} for i in range(n_stays)
    ]
    result_df = training.feature_principal_components(
        spark, write_tables(tmp_path, stays=stays)
    )
    result_pdf = result_df.toPandas()
    loadings = result_pdf.pivot(
        index="slot", columns="component", values="loading"
    ).to_numpy()
    variances = dict(
        to_sorted_tuples(result_df.select("component", "explained_variance"))
    )
    assert np.allclose(loadings.T @ loadings, np.eye(10))
    assert np.allclose(
        [*variances.values()], [36 * n_stays / (n_stays - 1)] + [0] * 9, atol=1e-3
    )


def test_embedding_vocabulary_is_not_capped_at_1000_codes(spark):
    stays = [{"diag_sec": f"C{i % 1200},C{(i + 1) % 1200}"} for i in range(1200)]
    assert (
        fit_code_embeddings(make_df(spark, "stays", stays)).getVectors().count() == 1200
    )


def test_stays_with_cooccurring_codes_have_similar_embeddings(spark, tmp_path):
    stays = [
        {
            "stay_days": 5,
            "diag_main": f"{'AB'[i % 2]}{i % 3}",
            "proc_sec": f"{'AB'[i % 2]}{i % 5}",
        }
        for i in range(120)
    ]
    data_dir = write_tables(
        tmp_path, stays=[*stays, {"stay_days": 5, "diag_main": ",,"}]
    )
    result_pdf = to_pandas_by_record_id(
        training.code_embedding_features(spark, data_dir)
    )
    *vectors, no_codes_vector = result_pdf.filter(like="embedding_").to_numpy()
    similarities = np.array(vectors) @ vectors[0]
    assert similarities[::2].min() > similarities[1::2].max()
    assert result_pdf.n_codes.tolist() == [2] * 120 + [0] and not no_codes_vector.any()


def test_pca_limits_rows_per_partition(spark, learnable, monkeypatch):
    max_rows = len(learnable.table) // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr("bedspan.operators.tasks._MOST_TASK_ROWS", max_rows)
    partition_sizes = []

    def spy_row_matrix(df, *shape):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return RowMatrix(df.coalesce(1), *shape)

    monkeypatch.setattr("bedspan.models.components.RowMatrix", spy_row_matrix)
    principal_components(learnable.stays, learnable.layout, 1)
    assert (
        sum(partition_sizes) == len(learnable.table)
        and max(partition_sizes) <= max_rows
    )
