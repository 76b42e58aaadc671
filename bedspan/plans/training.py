"""Queries that train, tune and analyze models on completed stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from bedspan.jobs import predict
from bedspan.models import (
    backtest,
    challengers,
    embeddings,
    inspection,
    studies,
    tuning,
)
from bedspan.models.components import principal_components
from bedspan.models.hospitals import predict_by_hospital
from bedspan.models.linear import score
from bedspan.models.svm import class_weight, fit_svm
from bedspan.operators.layout import fit_layout
from bedspan.operators.splitting import filter_train_rows
from bedspan.plans import inputs
from bedspan.schema import LONG_RANGE, SCORES, VOCABULARY_SIZE_GRID
from bedspan.sources.folders import new_work_folder_path
from bedspan.sources.tables import read_table

EXPORTED_REG_PARAM = 0.1


def tune_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5-fold CV accuracy for ten parameter sets; refit the best on all stays and save it."""
    search_result = predict.tune(
        inputs.read_all_stays_repartitioned(spark, data_dir),
        new_work_folder_path(spark, "model"),
    )
    return search_result.to_table(spark)


def svm_predict_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-vs-rest SVM on the training set, then score every stay and predict its range."""
    vectors = inputs.materialize_vectors(spark, data_dir)
    model = fit_svm(filter_train_rows(vectors))
    return score(vectors, model).select(
        "record_id", "label", "subset", "prediction", *SCORES
    )


def long_stay_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary SVM for stays longer than 70 days and return each stay's margin."""
    vectors = inputs.materialize_vectors(spark, data_dir)
    model = fit_svm(filter_train_rows(vectors), ranges=[LONG_RANGE])
    # If the training set has no long stays, a constant margin of -1 is optimal.
    margin = coalesce(f"score_{LONG_RANGE}", lit(-1.0))
    return score(vectors, model).select(
        "record_id",
        (col("label") == LONG_RANGE).alias("is_long"),
        "subset",
        margin.alias("margin"),
        (margin > 0).alias("flagged"),
    )


def svm_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay ranges using an SVM with balanced class weights to offset class imbalance."""
    vectors = inputs.materialize_vectors(spark, data_dir)
    model = fit_svm(filter_train_rows(vectors), balanced=True)
    weight = when(col("subset") == "train", class_weight(model.label_counts))
    return score(vectors, model).select(
        "record_id", "label", "subset", weight.alias("class_weight"), "prediction"
    )


def per_hospital_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with one SVM per hospital; those with too few stays fall back to a shared model."""
    return predict_by_hospital(inputs.vectors(spark, data_dir), ["record_id"])


def svm_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four SVMs' converged weights by feature and term, for inspection or deployment."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    return inspection.converged_weights(stays, fit_layout(stays), EXPORTED_REG_PARAM)


def svm_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loss and weight magnitude across the regularization strengths in the tuning grid."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    return inspection.regularization_path(stays, fit_layout(stays), tuning.REG_PARAMS)


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly drop the least important slots while accuracy holds, and return the rest."""
    stays = inputs.read_stays_with_splits(spark, data_dir)
    return inspection.eliminate_features(stays, fit_layout(stays))


def vocabulary_size_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy by vocabulary size to check that 1,000 codes per list are enough."""
    stays = inputs.read_stays_with_splits(spark, data_dir)
    return studies.across_vocabulary_sizes(stays, VOCABULARY_SIZE_GRID)


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy with each feature group removed to see which the classifier needs."""
    return studies.without_groups(inputs.read_stays_with_splits(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy by training set size to see whether more data would help."""
    return studies.across_sample_sizes(
        inputs.read_stays_with_splits(spark, data_dir), "record_id"
    )


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the accuracy of quarterly retraining, using only the data available at the time."""
    return backtest.across_quarters(
        inputs.read_valid_stays_repartitioned(spark, data_dir)
    )


def validate_across_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-district-out accuracy to check that the classifier generalizes."""
    hospitals = read_table(spark, data_dir, "hospitals")
    return studies.across_districts(
        inputs.read_valid_stays_repartitioned(spark, data_dir), hospitals
    )


def stay_days_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict length of stay in days by regression, for comparison with range classification."""
    predictions = challengers.with_predicted_days(
        inputs.materialize_vectors(spark, data_dir)
    )
    return predictions.select(
        "record_id", "stay_days", "label", "subset", "predicted_days", "prediction"
    )


def range_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each stay, which SVM scores do not provide."""
    predictions = challengers.with_range_probabilities(
        inputs.materialize_vectors(spark, data_dir)
    )
    return predictions.select(
        "record_id", "label", "subset", "prediction", *challengers.PROBABILITIES
    )


def tree_ensemble_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay ranges with a random forest, the non-linear challenger to the SVM."""
    predictions = challengers.with_forest_prediction(
        inputs.materialize_vectors(spark, data_dir)
    )
    return predictions.select("record_id", "label", "subset", "prediction")


def feature_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten principal components of the feature vectors."""
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    return principal_components(stays, fit_layout(stays))


def code_embedding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's mean code embedding, a dense alternative to count vectors.

    The embedding is flattened into columns `embedding_1` to `embedding_16`.
    """
    stays = inputs.read_valid_stays_repartitioned(spark, data_dir)
    embedded = embeddings.with_mean_code_embedding(
        stays, embeddings.fit_code_embeddings(stays)
    )
    embedding_exprs = [
        f"embedding[{i}] AS embedding_{i + 1}" for i in range(embeddings.EMBEDDING_SIZE)
    ]
    return embedded.selectExpr("record_id", "label", "n_codes", *embedding_exprs)
