"""Helpers for building test tables and comparing results with each other or with reference SQL."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema

from bedspan.operators.layout import FeatureLayout
from bedspan.schema import TABLE_SCHEMAS


class LearnableDataset(NamedTuple):
    """Split-assigned `stays` and their `vectors` in Spark, plus local `table` and `matrix` copies."""

    stays: DataFrame
    layout: FeatureLayout
    vectors: DataFrame
    table: pd.DataFrame
    matrix: np.ndarray


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    The first column defaults to the 1-based row number, `received_at` to 2023-01-01,
    and all other columns to null.
    """
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    defaults = {"received_at": parse_utc_timestamp("2023-01-01")}
    records = [
        {schema.names[0]: row_num, **defaults, **row}
        for row_num, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the same schema and defaults as `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return pa.table(conn.sql(sql).arrow())


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples sorted by all columns, nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    left = actual.toArrow()
    right = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    for left_row, right_row in zip(to_sorted_tuples(left), to_sorted_tuples(right)):
        assert left_row == right_row or all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} is not {right_row}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def to_dense_matrix(encoded_df: DataFrame) -> np.ndarray:
    """Collect the `features` column into a dense matrix, with rows sorted by `record_id`."""
    rows = encoded_df.select("record_id", "features").collect()
    return np.array(
        [row.features.toArray() for row in sorted(rows, key=lambda row: row[0])]
    )


def to_pandas_by_record_id(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by `record_id`."""
    return df.toArrow().to_pandas().sort_values("record_id", ignore_index=True)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that increments each time a row is computed."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def count_rows(keys: pa.Array) -> pa.Array:
        counter.add(len(keys))
        return pa.repeat(True, len(keys))

    return df.where(count_rows.asNondeterministic()("record_id")), counter


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
