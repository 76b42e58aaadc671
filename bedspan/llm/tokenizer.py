"""Tokenization cached by pre-token segment, so a worker encodes each distinct word only once.

A segment starts at whitespace before a visible character, or at punctuation after a letter.
Tokenizers that split on words never merge across these boundaries, so a text's token ids are the
concatenation of its segments' ids. Other tokenizers are rejected.
"""

import os
import string
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bedspan.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffers,
    utf8_bytes,
)
from bedspan.llm.words import WHITESPACE

MAX_TOKENIZER_BYTES = 64 << 20

_REMEMBERED_SEGMENTS = 1 << 20
_SEGMENTS_AT_ONCE = 512
# Leading bytes of special tokens and of non-ASCII whitespace characters in UTF-8.
_DOUBTFUL_BYTES = [ord("<"), ord("["), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_SPACE, _IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (WHITESPACE, string.ascii_letters, '!"#$%&()*+,.:;=?')
)
_IS_SURELY_VISIBLE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), _DOUBTFUL_BYTES
)
_AWKWARD_TEXT = (
    "It's  a test.\n\nOf 12 345\t words ,\r\n  \xe9 ́x \xa0y!?\n- 語 'll e.g. \n"
)


class Segments(NamedTuple):
    """Flattened segments, where text `i` consists of `strings[offsets[i] : offsets[i + 1]]`."""

    strings: pa.Array
    offsets: np.ndarray


def split_segments(texts: pa.Array) -> Segments:
    """Split texts into segments. A boundary depends on one character before it and two after it."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] < ord("A"))
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_word_start = _IS_SPACE[curr_byte] & _IS_SURELY_VISIBLE[next_byte]
    is_boundary[candidates] = is_word_start | (
        _IS_LETTER[prev_byte] & _IS_PUNCTUATION[curr_byte]
    )
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Segments(
        strings_from_buffers(data, bounds), np.searchsorted(bounds, text_offsets)
    )


class SegmentEncoder:
    """A tokenizer with a bounded cache of token ids by segment."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            tok.content for tok in self._tokenizer.get_added_tokens_decoder().values()
        ]
        sample = "\n\n".join([_AWKWARD_TEXT, *added_tokens])
        # Segments are batched into one encode call, separated by a token that occurs in no text.
        self._divider = "\0" + uuid.uuid4().hex[:12]
        self._tokenizer.add_special_tokens([self._divider])
        self._forget()
        if (
            self.encode(pa.array([sample]))[0].tolist()
            != self._encode_whole(sample).tolist()
        ):
            raise ValueError("this tokenizer forms tokens across the borders of words")

    def count(self, segments: pa.Array) -> np.ndarray:
        """Return the number of tokens in each segment."""
        entries = self._entries(segments)
        return self._offsets[entries + 1] - self._offsets[entries]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        segments = split_segments(texts)
        entries = self._entries(segments.strings)
        starts = self._offsets[entries]
        counts = self._offsets[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[segments.offsets],
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _entries(self, segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, encoding and caching any misses."""
        if len(self._known) > _REMEMBERED_SEGMENTS:
            self._forget()
        dict_array = segments.dictionary_encode()
        cached_codes = (
            pc.index_in(self._known, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(cached_codes >= 0)
        entries = np.full(len(dict_array.dictionary), -1)
        entries[cached_codes[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        entries[misses] = len(self._known) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))
        return entries[dict_array.indices.to_numpy()]

    def _learn(self, segments: pa.Array) -> None:
        ids = [self._ids]
        counts = [np.diff(self._offsets)]
        for start in range(0, len(segments), _SEGMENTS_AT_ONCE):
            batch = segments.slice(start, _SEGMENTS_AT_ONCE).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_whole(self._divider.join([*batch, ""]))
            is_separator = encoded == self._tokenizer.token_to_id(self._divider)
            ids.append(encoded[~is_separator])
            counts.append(np.diff(np.flatnonzero(is_separator), prepend=-1) - 1)
        self._known = pa.concat_arrays([self._known, segments])
        self._ids, self._offsets = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(counts)
        )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def distribute_tokenizer(
    spark: SparkSession, path: str
) -> Callable[[], SegmentEncoder]:
    """Broadcast a `tokenizers` JSON file and return a loader, so tasks need no access to `path`."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def load_encoder() -> SegmentEncoder:
        # Workers keep broadcast values between tasks, so the encoder and its cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = SegmentEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return load_encoder
