"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bedspan.operators.tasks import repartition_across_cores
from bedspan.sources.tables import table_path

CORPUS_TABLES = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding"],
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in `CORPUS_TABLES`."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        CORPUS_TABLES[table_name]
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across cores if it is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        repartition_across_cores(docs, "doc_id")
        if len(docs.inputFiles()) == 1
        else docs
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `is_good` (high quality and not toxic) per labelled document, or null if unknown."""
    is_good = (col("quality") == 1) & (col("toxic") == 0)
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_good.alias("is_good")
    )
