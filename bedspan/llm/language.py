"""Language identification using a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored transposed,
with one bit per language in each slot. ANDing an n-gram's slots gives a bitmask of all languages
that contain it, so a single lookup covers any number of languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, shiftright

from bedspan.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
    slice_batches,
    text_udf,
    utf8_bytes,
)
from bedspan.llm.columns import with_struct_fields
from bedspan.llm.words import NOT_ALPHANUMERIC, extend_hashes, split_words
from bedspan.llm.workspace import Workspace
from bedspan.operators.small import collect_bounded, create_local_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_SLOTS = 1 << 22

_ORDERS = range(1, 6)
_N_PROBES = 3
_HALF_BITS = 31


class _Ngrams(NamedTuple):
    """Hashed n-grams of a single order, with offsets delimiting the n-grams of each word."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter: `languages` by descending training size, and a language bitmask per slot."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        fill_ratios = [
            _get_bit(self.masks, lang_index).mean()
            for lang_index in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _N_PROBES

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict the language from `text` alone, adding or overwriting `lang_pred` and `score`.

        The score is the fraction of the full text's n-grams found in the language's filter,
        corrected for expected false positives. The highest-scoring language is chosen, with ties
        going to the one with more training text. A text that is null or has no letters gets 'und'
        and 0, as does every text if the filter has no languages. All rows are kept, including
        duplicates.
        """
        broadcast_masks = docs.sparkSession.sparkContext.broadcast(self.masks)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_positive_rates()

        def predict_batch(texts: pa.Array) -> pa.Array:
            hits, ngram_counts = _popcounts(texts, broadcast_masks.value, len(fp_rates))
            scores = (
                hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates
            ) / np.maximum(1 - fp_rates, 1e-9)
            scores = np.column_stack(
                [scores, np.where(ngram_counts == 0, np.inf, -np.inf)]
            )
            best_indices = scores.argmax(axis=1)
            best_scores = np.where(
                best_indices == len(fp_rates), 0, scores.max(axis=1).clip(0, 1)
            )
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(best_indices), best_scores], fields
            )

        fields = ["lang_pred", "score"]
        prediction = text_udf(lambda: predict_batch, "lang_pred string, score double")(
            "text"
        )
        return with_struct_fields(docs, prediction, fields)


def fit_language_filter(
    docs: DataFrame,
    n_slots: int = 1 << 20,
    min_share: float = 5e-6,
    min_ratio: float = 0.25,
) -> LanguageFilter:
    """Fit a language filter on the n-gram counts of all rows with non-null `text` and `lang`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_share`, and at least `min_ratio` times its highest relative frequency in any language. The
    first rule bounds the filter's load regardless of corpus size; the second excludes quoted
    foreign-language passages. The filter uses `n_slots` bytes per eight languages. Raises if there
    are more than 256 languages.
    """
    if not 0 < n_slots <= MAX_SLOTS:
        raise ValueError(f"n_slots must be 1 to {MAX_SLOTS}")
    spark = docs.sparkSession
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    with Workspace(spark, "language-counts") as workspace:
        counts = workspace.store(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = collect_bounded(
            counts.groupBy("lang").sum("n"), MAX_LANGUAGES, "languages"
        )
        totals.sort(key=lambda row: (-row[1], row[0]))
        indexed_totals = [(lang_index, *row) for lang_index, row in enumerate(totals)]
        languages = create_local_dataframe(
            spark, indexed_totals, "number int, lang string, total long"
        )
        top_share = F.max("share").over(Window.partitionBy("gram"))
        selected_ngrams = (
            counts.join(broadcast(languages), "lang")
            .withColumn("share", col("n") / col("total"))
            .where(col("share") >= min_share)
            .withColumn("top_share", top_share)
            .where(col("share") >= min_ratio * col("top_share"))
        )
        mask_bytes = (
            selected_ngrams.select(
                "number", explode(_slot_column(col("gram"), n_slots)).alias("slot")
            )
            .groupBy("slot", expr("number div 8").alias("byte"))
            .agg(expr("bit_or(shiftleft(1, number % 8))").alias("bits"))
            .toArrow()
        )
    masks = np.zeros((n_slots, -(-len(totals) // 8)), np.uint8)
    masks[mask_bytes["slot"].to_numpy(), mask_bytes["byte"].to_numpy()] = mask_bytes[
        "bits"
    ].to_numpy()
    return LanguageFilter(tuple(lang for lang, _ in totals), masks)


def _slot_column(ngram_hash: Column, n_slots: int) -> Column:
    """Compute an n-gram's slots by double hashing. Must match `_slots`."""
    base = ngram_hash % (1 << _HALF_BITS)
    step = shiftright(ngram_hash, _HALF_BITS)
    return array(*[(base + probe * step) % n_slots for probe in range(_N_PROBES)])


def _slots(ngram_hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    base = ngram_hashes & ((1 << _HALF_BITS) - 1)
    step = ngram_hashes >> _HALF_BITS
    return [(base + probe * step) % n_slots for probe in range(_N_PROBES)]


def _get_bit(masks: np.ndarray, bit_index: int) -> np.ndarray:
    return masks[:, bit_index // 8] >> (bit_index % 8) & 1


def _extract_char_ngrams(vocabulary: pa.Array) -> Iterator[_Ngrams]:
    """Yield the n-grams of each word's lowercased letters, with spaces marking word boundaries."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(vocabulary, r"[^\pL\pM]+", " "), " "
    )
    letters = pc.utf8_lower(letters).cast(pa.string())
    padded = pc.binary_join_element_wise("", letters, "", " ")
    normalized = pc.if_else(pc.match_substring_regex(letters, r"\pL"), padded, "")
    utf32_bytes = utf8_bytes(normalized)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    word_offsets = lengths_to_offsets(pc.utf8_length(normalized).to_numpy())
    remaining_chars = word_offsets[1:][
        offsets_to_parent_indices(word_offsets)
    ] - np.arange(len(code_points))
    hashes = np.zeros(len(code_points), np.uint64)
    for order in _ORDERS:
        hashes = extend_hashes(hashes, np.roll(code_points, 1 - order))
        is_valid_start = (
            remaining_chars >= order if order > 1 else code_points != ord(" ")
        )
        ngram_hashes = (hashes[is_valid_start] >> np.uint64(64 - 2 * _HALF_BITS)).view(
            np.int64
        )
        yield _Ngrams(ngram_hashes, lengths_to_offsets(is_valid_start)[word_offsets])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            words = split_words(texts, NOT_ALPHANUMERIC)
            word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            for ngrams in _extract_char_ngrams(words.vocabulary):
                encoded = pa.array(ngrams.hashes).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(),
                    word_counts.repeat(np.diff(ngrams.offsets)),
                )
                columns = (
                    pa.repeat(lang, len(counts)),
                    encoded.dictionary,
                    counts.astype(np.int64),
                )
                yield pa.record_batch(list(columns), ["lang", "gram", "n"])


def _popcounts(
    texts: pa.Array, masks: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    hit_masks, ngrams_per_word = [], 0
    for ngrams in _extract_char_ngrams(words.vocabulary):
        slot_masks = [
            masks.take(slots, axis=0) for slots in _slots(ngrams.hashes, len(masks))
        ]
        hit_masks.append((np.bitwise_and.reduce(slot_masks), ngrams.offsets))
        ngrams_per_word = ngrams_per_word + np.diff(ngrams.offsets)
    hits = np.zeros((len(texts), n_languages), np.int64)
    for lang_index in range(n_languages):
        hits_per_word = sum(
            segment_sums(_get_bit(bits, lang_index), offsets)
            for bits, offsets in hit_masks
        )
        hits[:, lang_index] = segment_sums(hits_per_word[words.codes], words.offsets)
    return hits, segment_sums(ngrams_per_word[words.codes], words.offsets)
