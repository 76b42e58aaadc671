"""Pack tokenized documents into training sequences, using best-two-fit to reduce padding.

The heuristic is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991).
"""

import math
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from bedspan.llm.batches import list_array, lengths_to_offsets, concat_ranges, text_udf
from bedspan.llm.columns import drop_null_doc_ids, unique_column_name
from bedspan.llm.tokenizer import distribute_tokenizer
from bedspan.operators.reuse import materialize

ID_TYPE = np.dtype("<u4")

# Maximum ratio of actual to target pool size before falling back to partitioning by row id.
_MAX_POOL_SKEW = 4


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and return (doc_id, piece, start, length, ids) rows.

    Only documents longer than `capacity` tokens are split, into full-size pieces and a remainder.
    `start` is the piece's token offset in the document, and `ids` holds its token ids as
    little-endian uint32. Null text is treated as empty and yields one piece of length 1. Rows with
    a null doc_id are dropped, and duplicate rows yield duplicate pieces. Other columns are ignored.
    """
    load_encoder = distribute_tokenizer(docs.sparkSession, tokenizer_path)

    def build_chunker():
        encoder = load_encoder()

        def chunk_texts(texts: pa.Array) -> pa.Array:
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE)
            offsets = offsets + np.arange(len(offsets))
            n_pieces = -(-np.diff(offsets) // capacity)
            starts = offsets[:-1].repeat(n_pieces) + capacity * concat_ranges(
                0, n_pieces
            )
            byte_offsets = (np.append(starts, len(ids)) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            pieces = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            return list_array(lengths_to_offsets(n_pieces), pieces)

        return chunk_texts

    chunked = drop_null_doc_ids(docs).select(
        "doc_id", text_udf(build_chunker, "array<binary>")("text").alias("all")
    )
    return chunked.select("doc_id", posexplode("all").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int, pool_pieces: int = 8192) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, replacing any such columns.

    Pieces are hash-partitioned by (doc_id, piece) into pools of about `pool_pieces`, and each pool
    is packed independently. Every pool has the corpus's length distribution, so the overhead is
    about one partially filled sequence per pool. Length ties are broken by (doc_id, piece), which
    makes the result deterministic. If duplicate doc_ids would skew a pool, pieces are partitioned
    by a generated row id instead, and the result depends on the input partitioning.

    Other columns pass through. A `length` that is null or outside 1 to `capacity` raises an error,
    and an empty input returns no rows.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "place")
    pieces = materialize(
        input_df.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        doc_ids, piece_indices, lengths = (
            pc.struct_field(pool["row"], name).to_numpy()
            for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort((piece_indices, doc_ids))
        bins, offsets = assignments = np.empty((2, len(pool)), np.int64)
        assignments[:, order] = best_two_fit(lengths[order], capacity)
        sequence_ids = bins * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pool_id = pmod(xxhash64("doc_id", "piece"), lit(n_pools))
    if (
        pieces.groupBy(pool_id)
        .count()
        .where(col("count") > _MAX_POOL_SKEW * pool_pieces)
        .count()
    ):
        pool_id = pmod(xxhash64(row_id_col), lit(n_pools))
    pooled = pieces.select(
        pool_id.alias("pool"), struct("*").dropFields(row_id_col).alias("row")
    )
    schema = (
        pooled.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, concatenated `ids` and source `pieces`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    length = F.sum("length").alias("length")
    sequences = packed.groupBy("sequence_id").agg(length, sorted_pieces.alias("parts"))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    piece_metadata = transform("parts", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", token_ids.alias("ids"), piece_metadata.alias("pieces")
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's bin id and offset within the bin.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped
    for two unpacked items if that leaves less free space.
    """
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every length must be 1 to {capacity}")
    unpacked = _UnpackedItems(lengths)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bin_id = 0
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        shortest = int(lengths[items[-1]])
        pair = unpacked.best_pair(shortest + free_space) if free_space else ()
        if sum(pair) > shortest:
            unpacked.put_back(items.pop(), shortest)
            items += map(unpacked.take, pair)
        bins[items], offsets[items] = bin_id, lengths_to_offsets(lengths[items])[:-1]
        bin_id += 1
    return bins, offsets


class _UnpackedItems:
    """Unpacked items indexed by length. `lengths` holds the distinct remaining lengths, sorted."""

    def __init__(self, lengths: np.ndarray):
        self._items = {}
        for item, length in reversed(list(enumerate(lengths.tolist()))):
            self._items.setdefault(length, []).append(item)
        self._counts = np.bincount(lengths)
        self.lengths = sorted(self._items)

    def longest_within(self, free_space: int) -> int | None:
        idx = bisect_right(self.lengths, free_space)
        return self.lengths[idx - 1] if idx else None

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits in `free_space`, or () if none do.

        Ties go to the most balanced pair.
        """
        available = np.flatnonzero(self._counts[:free_space])
        shorter = available[available <= free_space // 2][::-1]
        longer = available[
            np.searchsorted(available, free_space - shorter, side="right") - 1
        ]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1
        self._items[length].append(item)
