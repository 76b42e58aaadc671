"""Column helpers that avoid name collisions with the caller's columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, asc_nulls_last, col, row_number, transform


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    new_columns = {field: col(struct_col)[field] for field in fields}
    return df.withColumn(struct_col, struct).withColumns(new_columns).drop(struct_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), body)[0]


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null doc_id, which cannot be referenced in results or ordered by age."""
    return docs.where(col("doc_id").isNotNull())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by doc_id, keeping the row whose text sorts first (nulls last)."""
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    return (
        docs.withColumn(rank_col, row_number().over(window))
        .where(f"{rank_col} = 1")
        .drop(rank_col)
    )
