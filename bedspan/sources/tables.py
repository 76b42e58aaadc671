"""Read Parquet tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.schema import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in `data_dir`, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in `bedspan.schema.TABLE_SCHEMAS` from `data_dir`."""
    return read_as(spark, table_path(data_dir, table_name), table_name)


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at `path` using the declared schema of `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
