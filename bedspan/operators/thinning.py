"""Storing a slot's usual amount as zero, so that a fit has fewer entries to read in every pass.

`LinearSVC` centres each slot, so lowering one by a constant changes nothing but the intercept,
apart from rounding.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, unwrap_udt

from bedspan.functions.vectors import to_coo_arrays
from bedspan.operators.encoding import vector_width
from bedspan.operators.small import collect_bounded

# Thinning takes three jobs and as long as it saves in a few fits.
_LEAST_FITS = 16
_LEAST_ROWS = 200_000


def should_sparsify(n_rows: int, n_fits: int) -> bool:
    """Whether `n_fits` fits on the same `n_rows` save more time than thinning takes."""
    return n_rows >= _LEAST_ROWS and n_fits >= _LEAST_FITS


def find_majority_slots(rows: DataFrame, n_rows: int) -> list[int]:
    """The slots whose amount is 1 in most of the `n_rows`; none if any vector is dense."""
    parts = unwrap_udt("features")
    if not rows.where(parts["indices"].isNull()).isEmpty():
        return []
    found = rows.select(inline(arrays_zip(parts["indices"], parts["values"])))
    ones = found.toDF("slot", "amount").where("amount = 1").groupBy("slot").count()
    usual = ones.where(2 * col("count") > int(n_rows)).select("slot")
    return sorted(
        slot for (slot,) in collect_bounded(usual, vector_width(rows), "slots")
    )


def sparsify_features(rows: DataFrame, usual: list[int]) -> DataFrame:
    """The rows with the `usual` slots of their sparse `features` lowered by 1.

    Within a batch, rows with equally many entries are put side by side, which makes the loops over
    their entries predictable for the processor.
    """
    width = vector_width(rows)
    position = rows.columns.index("features")
    lowered_slots = np.array(usual, np.int32)

    def thin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.full(width, -1)
        places[lowered_slots] = np.arange(len(lowered_slots))
        for batch in batches:
            vectors = batch["features"]
            owners, slots, amounts = to_coo_arrays(vectors)
            is_usual = places[slots] >= 0
            lowered = np.full((len(batch), len(lowered_slots)), -1.0)
            lowered[owners[is_usual], places[slots[is_usual]]] += amounts[is_usual]
            down, across = lowered.nonzero()
            owners = np.append(owners[~is_usual], down)
            slots = np.append(slots[~is_usual], lowered_slots[across])
            amounts = np.append(amounts[~is_usual], lowered[down, across])
            order = np.argsort(owners * width + slots, kind="stable")
            starts = (
                owners[order].searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
            )
            lists = [
                pa.ListArray.from_arrays(starts, part[order])
                for part in (slots, amounts)
            ]
            parts = [vectors.field("type"), vectors.field("size"), *lists]
            vectors = pa.StructArray.from_arrays(parts, vectors.type.names)
            by_length = np.argsort(np.diff(starts), kind="stable")
            yield batch.set_column(position, "features", vectors).take(by_length)

    return rows.withColumn("features", unwrap_udt("features")).mapInArrow(
        thin, rows.schema
    )
