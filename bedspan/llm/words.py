"""Tokenize and dictionary-encode a batch of texts, so each distinct word is processed once."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bedspan.llm.batches import lengths_to_offsets, strings_from_buffers, utf8_bytes

WHITESPACE = string.whitespace
NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Tokenized texts. Text `i` is `codes[offsets[i] : offsets[i + 1]]`, indexing `vocabulary`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, separators: str) -> Words:
    """Split texts on the given ASCII separators and lowercase A-Z. Null texts yield no words."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data, offsets = utf8_bytes(texts)
    parts = pc.ascii_split_whitespace(
        strings_from_buffers(data.tobytes().translate(translation_table), offsets)
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    word_offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(words.indices.to_numpy(), word_offsets, words.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one element to each sequence."""
    mixed = (hashes + next_values) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed * _HASH_MULTIPLIER
