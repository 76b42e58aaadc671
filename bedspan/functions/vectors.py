"""Read sparse `pyspark.ml` vectors without densifying them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    concat,
    lit,
    unwrap_udt,
    zip_with,
)

# Maximum number of weights sent to tasks at once (16 MB).
MAX_WEIGHTS = 2_000_000


def nonzero_entries(vector_col: str = "features") -> Column:
    """Return the non-zero entries of a sparse count vector as an array of (slot, amount)."""
    vector = unwrap_udt(vector_col)
    return arrays_zip(vector["indices"], vector["values"]).cast(
        "array<struct<slot: int, amount: int>>"
    )


def format_sparse_vector(vector_col: str = "features") -> Column:
    """Format a sparse count vector as text such as '1:1 40:2', in ascending index order."""
    vector = unwrap_udt(vector_col)
    indices = vector["indices"].cast("array<string>")
    values = vector["values"].cast("array<int>").cast("array<string>")
    pairs = zip_with(
        indices, values, lambda index, value: concat(index, lit(":"), value)
    )
    return array_join(pairs, " ")


def to_coo_arrays(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO arrays: (row indices, column indices, values).

    Runs on executors. Expects the struct representation returned by `F.unwrap_udt`.
    """
    col_indices, values = (
        vectors.field(name).flatten().to_numpy() for name in ("indices", "values")
    )
    row_indices = np.repeat(
        np.arange(len(vectors)), vectors.field("indices").value_lengths().to_numpy()
    )
    return row_indices, col_indices, values


def linear_scores(vectors: pa.StructArray, weights: np.ndarray) -> np.ndarray:
    """Compute one column of scores per row of `weights`.

    Runs on executors. The last element of each weight row is the intercept.
    """
    row_indices, col_indices, values = to_coo_arrays(vectors)
    dot_products = [
        np.bincount(row_indices, w.take(col_indices) * values, len(vectors))
        for w in weights
    ]
    return np.column_stack(dot_products) + weights[:, -1]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert each row of a matrix to an Arrow list. Runs on executors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
