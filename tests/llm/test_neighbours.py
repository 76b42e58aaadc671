"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from bedspan.llm.dimension_scan import DimensionScan, l2_normalize
from bedspan.llm.neighbours import NeighbourSearch
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        top_k = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return rows


def search(spark, searcher: NeighbourSearch, vectors: np.ndarray) -> list[tuple]:
    df = table(spark, enumerate(vectors.tolist()))
    return sorted(
        map(tuple, searcher.search(df, df.where("vec_id % 20 = 0")).collect())
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exact scores, ignoring rank."""
    unranked = [{(row[0], *row[2:]) for row in rows} for rows in (actual, expected)]
    return len(set.intersection(*unranked)) / len(expected)


def test_recall_is_high_with_varying_norms_and_index_fitted_on_sample(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(6000, 40))
        + rng.normal(size=(30, 40))[rng.integers(30, size=6000)]
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (6000, 1))).astype(np.float32)
    actual = search(spark, NeighbourSearch(sample_rows=2000), vectors)
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 6000, 20), 20)) > 0.95
    )


def test_exact_search_matches_brute_force_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 20)).astype(np.float32)
    vectors[::3] = vectors[0]
    exact_searcher = NeighbourSearch(
        target_recall=1, significance=0, tile_rows=64, tile_queries=16
    )
    assert search(spark, exact_searcher, vectors) == brute_force_neighbours(
        vectors, range(0, 900, 20), 20
    )


def test_block_scan_prunes_distant_candidates_but_rarely_those_on_the_radius():
    scan = DimensionScan.draw(64, 32, significance=0.01, seed=0)
    offsets = (
        l2_normalize(np.random.default_rng(2).normal(size=(20_000, 64))) @ scan.rotation
    )
    distances = np.ones((1, len(offsets)))
    first_blocks = [np.zeros((1, 32))], [offsets[:, :32]]
    assert len(scan.survivors(*first_blocks, distances)[0]) == pytest.approx(
        19_800, abs=60
    )
    assert len(scan.survivors(*first_blocks, distances / 2)[0]) < 2000


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [0, 2]),
        (2, [0, 2]),
        (3, [0, 1]),
        (3, [5, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    df = table(spark, [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)])
    df = with_conflicting_columns(df, "score", "list_no", "rank")
    actual = NeighbourSearch().search(df, df.where("vec_id NOT IN (1, 2, 3)")).collect()
    assert sorted(actual) == [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)]


def test_empty_inputs_or_self_match_only_return_no_rows(spark):
    single_row_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for vectors, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        result = NeighbourSearch().search(vectors, queries)
        assert (
            result.columns == ["query_id", "rank", "vec_id", "score"]
            and result.collect() == []
        )
