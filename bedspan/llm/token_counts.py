"""Incremental token counts that are updated after edits without re-encoding the whole text.

Each document stores a segment tree alongside its text. A leaf covers a range of pre-token segments,
and each node holds the character and token counts of its subtree. The character counts locate the
leaves an edit affects; only those are re-encoded, and only their ancestors are updated. The tree is
a regular column, so it can be persisted with the corpus and reused across any number of edits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from bedspan.llm.batches import list_array, lengths_to_offsets, slice_by_bytes, text_udf
from bedspan.llm.columns import unique_column_name, with_struct_fields
from bedspan.llm.tokenizer import SegmentEncoder, distribute_tokenizer, split_segments

LEAF_SEGMENTS = 16

_COUNT_FIELDS = ["n_tokens", "token_tree"]
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
# An edit can invalidate a segment boundary up to this many characters before it, or at its end.
_CONTEXT_CHARS = 2


class SegmentTree:
    """(character, token) sums in heap order: the root is 1 and node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._assign(0, leaves)
        return tree

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing the character at `position`."""
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self._width, start, start + int(self.sums[node, 0])

    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Replace leaves `first` to `last` with new segments, rebuilding the tree on overflow."""
        n_leaves = last - first + 1
        if len(segments) <= 2 * LEAF_SEGMENTS * n_leaves:
            self._assign(first, _leaf_sums(segments, n_leaves))
        else:
            leaves = self.sums[self._width :]
            self.sums = self.over(
                np.vstack([leaves[:first], _leaf_sums(segments), leaves[last + 1 :]])
            ).sums

    @property
    def _width(self) -> int:
        return len(self.sums) // 2

    def _assign(self, first: int, leaves: np.ndarray) -> None:
        low = self._width + first
        high = self._width + first + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            self.sums[low:high] = children[::2] + children[1::2]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or overwrite `n_tokens` and `token_tree`, computed from the full `text`.

    No special tokens are added. A null or empty text has 0 tokens. No rows are dropped.
    """
    count_struct = token_count(docs.sparkSession, "text", tokenizer_path)
    return with_struct_fields(docs, count_struct, _COUNT_FIELDS)


def token_count(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the fields added by `count_tokens` as a single struct column."""
    load_encoder = distribute_tokenizer(spark, tokenizer_path)

    def make_tree_builder():
        encoder = load_encoder()

        def build_trees(texts: pa.Array) -> pa.Array:
            segments, offsets = _measure_segments(texts, encoder)
            trees = [
                SegmentTree.over(_leaf_sums(sizes))
                for sizes in np.split(segments, offsets[1:-1])
            ]
            return pa.StructArray.from_arrays(_tree_columns(trees), _COUNT_FIELDS)

        return build_trees

    return text_udf(make_tree_builder, f"n_tokens long, token_tree {_TREE_SCHEMA}")(
        text
    )


def apply_edits(
    docs: DataFrame, tokenizer_path: str, edits_col: str = "edits"
) -> DataFrame:
    """Apply edits to `text` in the output of `count_tokens`, updating `n_tokens` and `token_tree`.

    `edits_col` holds an array of (start, end, replacement) structs. Bounds are code point offsets
    into the original text, with `end` exclusive, and are clipped to the text. A null replacement
    deletes the span. Edits are applied in (start, end) order, with ties in array order; overlapping
    text is removed only once. Edits with a null bound are skipped. Rows with no edits or a null
    text are left unchanged and are not sent to Python. Also adds `n_reencoded`, the number of
    characters that were re-encoded.
    """
    load_encoder = distribute_tokenizer(docs.sparkSession, tokenizer_path)
    updated_fields = ["text", *_COUNT_FIELDS]

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for batch in batches:
            for rows in slice_by_bytes(pc.struct_field(batch, "text")):
                inputs = batch[rows]
                results = [
                    _apply_text_edits(encoder, **row)
                    for row in inputs.drop_null().to_pylist()
                ]
                texts, trees, n_reencoded = zip(*results) if results else ((), (), ())
                columns = pa.array(texts, pa.string()), *_tree_columns(trees)
                columns += (pa.array(n_reencoded, pa.int64()),)
                outputs = pa.StructArray.from_arrays(
                    columns, [*updated_fields, "n_reencoded"]
                )
                is_null = inputs.is_null().to_numpy(zero_copy_only=False)
                yield outputs.take(
                    pa.array(lengths_to_offsets(~is_null)[:-1], mask=is_null)
                )

    schema = f"text string, n_tokens long, token_tree {_TREE_SCHEMA}, n_reencoded long"
    needs_edit = col("text").isNotNull() & (array_size(edits_col) > 0)
    udf_input = when(
        needs_edit, struct("text", "token_tree", col(edits_col).alias("edits"))
    )
    temp_col = unique_column_name(docs, "edited")
    edited = docs.withColumn(
        temp_col, arrow_udf(edit_batches, schema).asNondeterministic()(udf_input)
    )
    updates = {field: coalesce(col(temp_col)[field], field) for field in updated_fields}
    updates["n_reencoded"] = coalesce(col(temp_col)["n_reencoded"], lit(0))
    return edited.withColumns(updates).drop(temp_col)


def _apply_text_edits(
    encoder: SegmentEncoder, text: str, token_tree: dict, edits: list[dict | None]
) -> tuple[str, SegmentTree, int]:
    """Apply edits from right to left so the offsets of the remaining edits stay valid."""
    tree = SegmentTree(
        np.array([token_tree["chars"], token_tree["tokens"]], np.int32).T
    )
    pending = _make_edits_disjoint(edits, len(text))
    parts = []
    suffix_start = len(text)
    n_reencoded = 0
    while pending:
        last, start, end = tree.locate(min(pending[-1][1], max(len(text) - 1, 0)))
        region, cursor = [], end
        while pending and (not region or pending[-1][1] >= start):
            edit_start, edit_end, replacement = pending.pop()
            region += [text[edit_end:cursor], replacement]
            cursor = edit_start
            first, start, _ = tree.locate(max(edit_start - _CONTEXT_CHARS, 0))
        rewritten = text[start:cursor] + "".join(reversed(region))
        tree.replace(first, last, _measure_segments(pa.array([rewritten]), encoder)[0])
        parts += [text[end:suffix_start], rewritten]
        suffix_start = start
        n_reencoded = n_reencoded + len(rewritten)
    return text[:suffix_start] + "".join(reversed(parts)), tree, n_reencoded


def _make_edits_disjoint(
    edits: list[dict | None], text_length: int
) -> list[tuple[int, int, str]]:
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    disjoint_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        disjoint_edits.append((start, end, edit["replacement"] or ""))
    return disjoint_edits


def _measure_segments(
    texts: pa.Array, encoder: SegmentEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return character and token counts per segment, and each text's offset into the segments."""
    segments = split_segments(texts)
    sizes = pc.utf8_length(segments.strings).to_numpy(), encoder.count(segments.strings)
    return np.column_stack(sizes), segments.offsets


def _leaf_sums(segments: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Split segments evenly into `n_leaves` leaves (default: as many as needed) and sum each."""
    n_leaves = n_leaves or max(1, -(-len(segments) // LEAF_SEGMENTS))
    prefix_sums = np.zeros((len(segments) + 1, 2), np.int64)
    np.cumsum(segments, axis=0, out=prefix_sums[1:])
    boundary_sums = prefix_sums[np.arange(n_leaves + 1) * len(segments) // n_leaves]
    return boundary_sums[1:] - boundary_sums[:-1]


def _tree_columns(trees: list[SegmentTree]) -> list[pa.Array]:
    offsets = lengths_to_offsets([len(tree.sums) for tree in trees])
    sums = np.vstack([np.zeros((0, 2), np.int32), *(tree.sums for tree in trees)])
    arrays = [list_array(offsets, np.ascontiguousarray(column)) for column in sums.T]
    n_tokens = pa.array([tree.n_tokens for tree in trees], pa.int64())
    return [n_tokens, pa.StructArray.from_arrays(arrays, ["chars", "tokens"])]
