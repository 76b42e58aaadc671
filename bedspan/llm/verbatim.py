"""Task-local exact-match search between a shard of documents and a block of items."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bedspan.llm.batches import (
    distinct,
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
)
from bedspan.llm.suffix_array import SENTINEL, SuffixArray
from bedspan.llm.words import NOT_ALPHANUMERIC, Words, split_words

MATCH_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
)

# Marks the end of an item, or a word missing from the shard's vocabulary. Never matches.
_ABSENT = -1


class _ConcatenatedTexts(NamedTuple):
    """Texts concatenated into `symbols`, with their `offsets` and each symbol's text index."""

    symbols: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, words: Words, word_to_symbol: np.ndarray, terminator: int) -> Self:
        offsets = words.offsets + np.arange(len(words.offsets))
        symbols = np.insert(word_to_symbol[words.codes], words.offsets[1:], terminator)
        return cls(symbols, offsets, offsets_to_parent_indices(offsets))

    def within_text(self, positions: np.ndarray) -> np.ndarray:
        return positions - self.offsets[self.owners[positions]]


class _SuffixRanges(NamedTuple):
    """Item suffixes, each with the suffix array range that shares its prefix."""

    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        return self._make(column[mask] for column in self)


def search_shard(
    texts: pa.Array, items: Words, item_ids: pa.Array, min_words: int
) -> pa.Array:
    """Return one `MATCH_RESULT_SCHEMA` struct per text.

    A match spans at least `min_words` words, or the entire item if the item is shorter.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    shard = _ConcatenatedTexts.of(
        words, np.arange(len(words.vocabulary), dtype=np.int32) + 1, SENTINEL
    )
    word_to_symbol = pc.add(
        pc.index_in(items.vocabulary, words.vocabulary), 1
    ).fill_null(_ABSENT)
    queries = _ConcatenatedTexts.of(items, word_to_symbol.to_numpy(), _ABSENT)
    item_lengths = np.diff(items.offsets)
    min_lengths = item_lengths.clip(1, min_words)[queries.owners]
    index = SuffixArray(shard.symbols, int(item_lengths.max(initial=0)) + 1)

    # Track the longest match starting at each shard position, and the item suffix it matches.
    lengths, item_positions = np.zeros((2, len(shard.symbols)), np.int64)
    pairs = [np.zeros(0, np.int64)]
    for length, matches in _matching_ranges(index, queries.symbols, min_lengths):
        # Suffixes with the same prefix share a range; deduplicate to scan each range only once.
        low, first, inverse = np.unique(
            matches.low, return_index=True, return_inverse=True
        )
        sizes = matches.high[first] - low
        positions = index.positions[concat_ranges(low, sizes)]
        lengths[positions], item_positions[positions] = length, matches.suffixes[
            first
        ].repeat(sizes)
        if (is_new := min_lengths[matches.suffixes] == length).any():
            doc_pairs = _pack_pairs(
                np.arange(len(low)).repeat(sizes), shard.owners[positions]
            )
            pairs.append(
                _join_on_range(
                    doc_pairs,
                    _pack_pairs(
                        inverse[is_new], queries.owners[matches.suffixes[is_new]]
                    ),
                )
            )

    columns = {
        "n_words": np.diff(words.offsets),
        "item_ids": _item_lists(distinct(np.concatenate(pairs)), item_ids, len(texts)),
        "matches": _maximal_matches(lengths, item_positions, shard, queries, item_ids),
    }
    return pa.record_batch(columns).to_struct_array()


def _matching_ranges(
    index: SuffixArray, patterns: np.ndarray, min_lengths: np.ndarray
) -> Iterator[tuple[int, _SuffixRanges]]:
    """Match every suffix of `patterns` against the shard, extending one word at a time.

    Yields each match length with the suffixes that match to that length and meet their minimum in
    `min_lengths`.
    """
    suffixes = np.flatnonzero(patterns != _ABSENT)
    active = _SuffixRanges(
        suffixes, np.zeros_like(suffixes), np.full_like(suffixes, len(index.positions))
    )
    length = 0
    while len(active.suffixes):
        prev_sizes = active.high - active.low
        low, high = index.narrow(
            active.low, active.high, length, patterns[active.suffixes + length]
        )
        # Prune a suffix if all of its occurrences are contained in the preceding suffix's matches.
        is_redundant = np.diff(active.suffixes, prepend=-2) == 1
        is_redundant &= (prev_sizes == np.roll(high - low, 1)) & (
            min_lengths[active.suffixes] <= length
        )
        active = _SuffixRanges(active.suffixes, low, high).where(
            (low < high) & ~is_redundant
        )
        length += 1
        matches = active.where(min_lengths[active.suffixes] <= length)
        if len(matches.suffixes):
            yield length, matches


def _maximal_matches(
    lengths: np.ndarray,
    item_positions: np.ndarray,
    shard: _ConcatenatedTexts,
    queries: _ConcatenatedTexts,
    item_ids: pa.Array,
) -> pa.Array:
    starts = np.flatnonzero(lengths)
    ends = starts + lengths[starts]
    starts = starts[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
    fields = {
        "start": shard.within_text(starts),
        "length": lengths[starts],
        "item_id": item_ids.take(queries.owners[item_positions[starts]]),
        "item_start": queries.within_text(item_positions[starts]),
    }
    matches = pa.record_batch(fields).to_struct_array()
    return list_array(np.searchsorted(starts, shard.offsets), matches)


def _item_lists(pairs: np.ndarray, item_ids: pa.Array, n_docs: int) -> pa.Array:
    docs, items = _unpack_pairs(pairs)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)[items]
    offsets = np.searchsorted(docs[has_id], np.arange(n_docs + 1))
    return list_array(offsets, item_ids.take(items[has_id]))


def _join_on_range(doc_pairs: np.ndarray, item_pairs: np.ndarray) -> np.ndarray:
    """Join packed (range, document) and (range, item) pairs into packed (document, item) pairs."""
    doc_ranges, doc_indices = _unpack_pairs(distinct(doc_pairs))
    item_ranges, item_indices = _unpack_pairs(distinct(item_pairs))
    starts, ends = (
        np.searchsorted(doc_ranges, item_ranges, side) for side in ("left", "right")
    )
    return _pack_pairs(
        doc_indices[concat_ranges(starts, ends - starts)],
        item_indices.repeat(ends - starts),
    )


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pairs(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF
