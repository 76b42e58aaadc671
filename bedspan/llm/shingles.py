"""Word shingle sets for measuring document similarity."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedspan.llm.batches import (
    distinct,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
)
from bedspan.llm.words import WHITESPACE, extend_hashes, hash_strings, split_words

# Two 64-bit hashes that together identify a shingle set.
FINGERPRINT_COLUMNS = ["set_key", "set_check"]

_BUCKET_SHINGLES = 1 << 20
_MIN_BUCKETS = 128
# Above this limit, each task processes several buckets to keep the shuffle manageable.
_MOST_TASKS = 1 << 16
_RESIDUE_BITS = 32
_MULTIPLE_OWNERS = 0


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `n_words` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `n_words` yields
    one shingle. A text that is null or has no words yields none.
    """
    words = split_words(texts, WHITESPACE)
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = _ngram_hashes(hashes, n_words)
    offsets = words.offsets.tolist()
    return [
        (
            distinct(shingles[start : end - n_words + 1])
            if end - start >= n_words
            else _ngram_hashes(hashes[start:end], max(1, end - start))
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def fingerprint_documents(
    docs: DataFrame, n_words: int, with_shingles: bool = False
) -> DataFrame:
    """Return each row's doc_id, fingerprint, `n_shingles` and, optionally, `shingles`."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], n_words)
            sizes = _set_sizes(sets)
            columns = {
                "doc_id": batch["doc_id"],
                **dict(zip(FINGERPRINT_COLUMNS, _fingerprints(sets))),
            }
            columns["n_shingles"] = sizes
            if with_shingles:
                columns["shingles"] = list_array(
                    lengths_to_offsets(sizes), np.concatenate(sets)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, set_key long, set_check long, n_shingles long"
    schema += ", shingles array<long>" if with_shingles else ""
    return docs.mapInArrow(fingerprint_batches, schema)


def count_exclusive_shingles(
    docs: DataFrame, n_words: int, n_shingles: int
) -> DataFrame:
    """Return `n_lone` per `set_key`: a lower bound on the number of shingles unique to that set.

    This shuffles all `n_shingles` shingles in the corpus, so their hashes are truncated and packed
    by bucket. The resulting collisions can only lower a count. Each batch emits a shingle only
    once, however many of its documents contain it, which prevents bucket skew.
    """
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_required_buckets = math.ceil(n_shingles / _BUCKET_SHINGLES)
    n_tasks = max(n_cores, min(n_required_buckets, _MOST_TASKS))
    n_buckets = n_tasks * math.ceil(max(n_required_buckets, _MIN_BUCKETS) / n_tasks)

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], n_words)
            truncated = np.concatenate(sets) % (n_buckets << _RESIDUE_BITS)
            shingles, owners = _resolve_shingle_owners(
                truncated, _fingerprints(sets)[0].repeat(_set_sizes(sets))
            )
            buckets = shingles >> _RESIDUE_BITS
            offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
            yield pa.record_batch(
                {
                    "bucket": buckets[offsets[:-1]].astype(np.int32),
                    "residues": list_array(offsets, shingles.astype(np.int32)),
                    "owners": list_array(offsets, owners),
                }
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        columns = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("residues", "owners")
        )
        _, owners = _resolve_shingle_owners(*columns)
        set_keys, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table({"set_key": set_keys, "n_lone": counts})

    return (
        docs.select("text")
        .mapInArrow(
            pack_by_bucket, "bucket int, residues array<int>, owners array<long>"
        )
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_exclusive, "set_key long, n_lone long")
        .groupBy("set_key")
        .agg(F.sum("n_lone").alias("n_lone"))
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its sole owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(run_start_mask(shingles))
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return shingles[starts], np.where(
        min_owner == max_owner, min_owner, _MULTIPLE_OWNERS
    )


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_128_digest, sets))
    return np.frombuffer(digests, np.int64).reshape(-1, len(FINGERPRINT_COLUMNS)).T


def _ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    ngrams = np.zeros(max(0, len(word_hashes) - n + 1), np.uint64)
    for offset in range(n):
        ngrams = extend_hashes(ngrams, word_hashes[offset : offset + len(ngrams)])
    return ngrams.view(np.int64)
