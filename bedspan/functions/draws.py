"""Deterministic assignment of stays to train/test splits and cross-validation folds.

Assignment is based on a hash of the stay, so it needs no shuffle, is stable across task retries
and does not depend on row order or partitioning. All records of a stay go to the same split, which
prevents a resent record from leaking into the test set.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

SEED = 42
TEST_FRACTION = 0.3
N_FOLDS = 5

_N_HASH_BUCKETS = 1 << 32


def sampling_key(*fallback_cols: str) -> Column:
    """Hash the stay's `id` into a sampling key, using `fallback_cols` when `id` is null."""
    return when(col("id").isNotNull(), xxhash64(lit("stay"), "id")).otherwise(
        xxhash64(lit("row"), *fallback_cols)
    )


def draw(key: Column, salt: str, seed: int = SEED) -> Column:
    """Hash a key to a uniform value in [0, 1). Different salts give independent values."""
    return (
        pmod(xxhash64(lit(seed), lit(salt), key), lit(_N_HASH_BUCKETS))
        / _N_HASH_BUCKETS
    )


def subset(
    key: Column, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign about `test_fraction` of the keys to 'test' and the rest to 'train'."""
    return when(draw(key, "subset", seed) < test_fraction, "test").otherwise("train")


def fold(key: Column, n_folds: int = N_FOLDS, seed: int = SEED) -> Column:
    """Assign a key to a zero-based cross-validation fold."""
    return floor(draw(key, "fold", seed) * n_folds).cast("int")
