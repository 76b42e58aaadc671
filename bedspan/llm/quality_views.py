"""Two independent feature views of a document, each a set of hashed features.

The text view covers content: words, punctuation sequences and repetition ratios. The page view
covers only metadata and structure: source, language, size, layout and the distribution of
character classes.
"""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit

from bedspan.llm.batches import (
    distinct,
    list_array,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
    slice_by_bytes,
    utf8_bytes,
)
from bedspan.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    Words,
    hash_strings,
    split_words,
)

VIEWS = ("text", "page")

_CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "blank": " \t",
    "line end": "\n",
    "full stop": ".",
    "comma": ",",
    "outcry": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
# A metric emits one feature per threshold it exceeds, so a linear model can learn cutoffs.
_RATIO_THRESHOLDS = np.array(
    [0.001, 0.003, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8]
)
_SIZE_THRESHOLDS = 4.0 ** np.arange(1, 13)


def extract_views(
    metadata_cols: Sequence[str],
    transform: Callable[
        [str, pa.Array], pa.Array
    ] = lambda view, feature_sets: feature_sets,
    return_type: str = "array<int>",
) -> Column:
    """Return a struct of both views. Null `text` is treated as empty, null metadata as a category.

    `transform` converts a view's feature sets to `return_type` inside the Python worker.
    """

    def extract_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, metadata in batches:
            for rows in slice_by_bytes(texts):
                views = _text_features(texts[rows]), _page_features(
                    texts[rows], metadata[rows]
                )
                yield pa.StructArray.from_arrays(
                    list(map(transform, VIEWS, views)), VIEWS
                )
        pa.default_memory_pool().release_unused()

    hashes = array(*[F.hash(lit(name), name) for name in metadata_cols]).cast(
        "array<long>"
    )
    schema = ", ".join(f"{view} {return_type}" for view in VIEWS)
    return arrow_udf(extract_features, schema).asNondeterministic()("text", hashes)


def _text_features(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    text_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    word_keys = text_indices * len(words.vocabulary) + words.codes
    prev_codes = np.where(run_start_mask(text_indices), 0, np.roll(words.codes, 1))
    bigrams = distinct(word_keys * len(words.vocabulary) + prev_codes)
    n_bigrams = np.bincount(
        bigrams // max(1, len(words.vocabulary)) ** 2, minlength=len(texts)
    )
    repeats = [
        n_words - segment_sums(run_start_mask(word_keys), words.offsets),
        n_words - n_bigrams,
    ]
    bins = [
        np.searchsorted(_RATIO_THRESHOLDS, count / np.maximum(n_words, 1))
        for count in repeats
    ]
    punctuation = split_words(texts, WHITESPACE + string.ascii_letters + string.digits)
    return _feature_sets(
        len(texts),
        [
            _hashed_word_features(words),
            _hashed_word_features(punctuation),
            *_threshold_features(bins),
        ],
    )


def _hashed_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, feature) pairs, one per word in each text."""
    features = (hash_strings(words.vocabulary) >> np.uint64(33)).view(np.int64)
    return offsets_to_parent_indices(words.offsets), features[words.codes]


def _page_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    bytes_by_text = np.split(data, offsets[1:-1])
    histograms = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in bytes_by_text]
    )
    counts = {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    size = np.diff(offsets)
    avg_line_size = size / (counts["line end"] + 1)
    bins = [
        np.searchsorted(_RATIO_THRESHOLDS, n / np.maximum(size, 1))
        for n in counts.values()
    ]
    bins += [
        np.searchsorted(_SIZE_THRESHOLDS, value) for value in (size, avg_line_size)
    ]
    metadata_features = offsets_to_parent_indices(
        metadata.offsets.to_numpy()
    ), metadata.flatten().to_numpy() % (1 << 31)
    return _feature_sets(len(texts), [metadata_features, *_threshold_features(bins)])


def _threshold_features(
    metric_bins: list[np.ndarray],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text index, feature) pairs, one per threshold exceeded by each metric of a text."""
    return [
        (
            np.arange(len(bins)).repeat(bins),
            concat_ranges(i * len(_RATIO_THRESHOLDS), bins),
        )
        for i, bins in enumerate(metric_bins)
    ]


def _feature_sets(n_texts: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    packed = distinct(
        np.concatenate([indices << 32 | features for indices, features in pairs])
    )
    offsets = np.searchsorted(packed, np.arange(n_texts + 1) << 32)
    return list_array(offsets, packed.astype(np.int32))
