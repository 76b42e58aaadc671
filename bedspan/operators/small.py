"""Helpers for moving small tables, such as layouts and settings, between the driver and Spark."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows; Spark knows its size and needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[tuple]:
    """Collect all rows to the driver, raising ValueError above `max_rows` instead of truncating."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return list(zip(*(column.to_pylist() for column in table.columns)))


def materialize(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly compute a small result so that it no longer depends on its cached inputs."""
    return create_local_dataframe(
        df.sparkSession, collect_bounded(df, max_rows, "result rows"), df.schema.toDDL()
    )
