"""Input DataFrames shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators.cleaning import label_valid_stays, deduplicate_admissions
from bedspan.operators.encoding import encode
from bedspan.operators.layout import fit_layout
from bedspan.operators.reuse import materialize
from bedspan.operators.splitting import assign_splits
from bedspan.operators.tasks import repartition_across_cores
from bedspan.sources.tables import read_table


def read_valid_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label stays of 1 to 300 days. Resent records are not deduplicated."""
    return label_valid_stays(read_table(spark, data_dir, "stays"))


def read_all_stays_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw stays, repartitioned across cores for expensive per-row processing."""
    return repartition_across_cores(read_table(spark, data_dir, "stays"), "record_id")


def read_valid_stays_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as `read_valid_stays`, repartitioned across cores."""
    return label_valid_stays(read_all_stays_repartitioned(spark, data_dir))


def read_stays_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid stays and assign each a train/test `subset` and a cross-validation `fold`."""
    return assign_splits(read_valid_stays_repartitioned(spark, data_dir))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid stays with their train/test `subset` and predictors encoded as `features`."""
    stays = read_stays_with_splits(spark, data_dir)
    columns = "record_id", "hospital_id", "stay_days", "label", "subset", "features"
    return encode(stays, fit_layout(stays)).select(*columns)


def materialize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `vectors` so that fitting and prediction do not recompute it."""
    return materialize(vectors(spark, data_dir), "vectors")


def read_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate admissions."""
    return deduplicate_admissions(read_table(spark, data_dir, "admissions"))


def read_admissions_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as `read_admissions`, repartitioned across cores."""
    return repartition_across_cores(read_admissions(spark, data_dir), "id")


def read_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecasts for stays that lasted 1 to 300 days, with the actual stay range as `label`."""
    return label_valid_stays(read_table(spark, data_dir, "forecasts"))
