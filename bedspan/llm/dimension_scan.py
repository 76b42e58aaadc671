"""Maximum inner product search over a list of vectors, one block of dimensions at a time.

After a random rotation, the fraction of any squared distance in the first d of D dimensions follows
Beta(d/2, (D-d)/2). A candidate is pruned once its partial distance is too large under that
distribution. Based on Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with
Reliable and Efficient Distance Comparison Operations" (2023).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_CHUNK_SIZE = 256
# Allow for float32 rounding error, so a candidate that ties the threshold is never pruned.
_TOLERANCE = 1e-4


class Matches(NamedTuple):
    """Pairs of query index and candidate ID, with their exact inner products."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm and cast to float32. All rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class DimensionScan:
    """A random rotation, with the end offset and pruning critical value of each column block."""

    rotation: np.ndarray
    block_ends: tuple[int, ...]
    critical_shares: tuple[float, ...]

    @classmethod
    def draw(
        cls, n_dims: int, block_dims: int, significance: float, seed: int
    ) -> "DimensionScan":
        """Create a scan where each test prunes a true match with probability <= `significance`."""
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_dims, n_dims))
        )
        split_points = range(block_dims, n_dims, block_dims)
        beta_params = [(end / 2, (n_dims - end) / 2) for end in split_points]
        critical_values = [
            _beta_quantile(*params, 1 - significance) for params in beta_params
        ]
        return cls(
            rotation.astype(np.float32),
            (*split_points, n_dims),
            (*critical_values, 1.0),
        )

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ) -> Matches:
        """Return each query's top `k` vectors with an inner product at or above its threshold.

        Self-matches are excluded. A query's threshold rises to its k-th best score during the scan.
        """
        query_blocks = self._column_blocks(queries)
        query_norms = np.linalg.norm(queries, axis=1)
        thresholds = thresholds.copy()
        top_k = Matches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for start in range(0, len(ids), _CHUNK_SIZE):
            chunk_ids = ids[start : start + _CHUNK_SIZE]
            chunk = vectors[start : start + _CHUNK_SIZE]
            # Convert inner product thresholds to maximum squared distances between unit vectors.
            min_cosines = np.outer(
                thresholds / query_norms, 1 / np.linalg.norm(chunk, axis=1)
            ).clip(-2, 2)
            sq_radii = (2 + _TOLERANCE - 2 * min_cosines).astype(np.float32)
            rows, columns = self.survivors(
                query_blocks, self._column_blocks(chunk), sq_radii
            )
            candidates = Matches(
                rows, chunk_ids[columns], _inner_products(queries, rows, chunk, columns)
            )
            is_match = (candidates.scores >= thresholds[rows]) & (
                candidates.ids != query_ids[rows]
            )
            merged = [
                np.concatenate([old, new[is_match]])
                for old, new in zip(top_k, candidates)
            ]
            top_k, ranks = _top_k_per_query(Matches(*merged), k)
            thresholds[top_k.queries[ranks == k - 1]] = top_k.scores[ranks == k - 1]
        return top_k

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        blocks: list[np.ndarray],
        sq_radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of pairs that pass every block's test. Pruned pairs skip later blocks."""
        first_query_block = query_blocks[0]
        first_block = blocks[0]
        partial_dists = np.add.outer(
            _squared_norms(first_query_block), _squared_norms(first_block)
        )
        partial_dists -= 2 * first_query_block @ first_block.T
        # The squared distance between unit vectors is at most 4, so disable pruning above that.
        sq_radii = np.where(sq_radii > 4, np.inf, sq_radii)
        rows, columns = np.nonzero(partial_dists <= sq_radii * self.critical_shares[0])
        partial_dists, sq_radii = partial_dists[rows, columns], sq_radii[rows, columns]
        for query_block, block, critical_value in list(
            zip(query_blocks, blocks, self.critical_shares)
        )[1:]:
            partial_dists += _squared_norms(
                query_block.take(rows, axis=0) - block.take(columns, axis=0)
            )
            unpruned = np.flatnonzero(partial_dists <= sq_radii * critical_value)
            rows, columns, partial_dists, sq_radii = (
                arr[unpruned] for arr in (rows, columns, partial_dists, sq_radii)
            )
        return rows, columns

    def _column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        blocks = np.split(
            l2_normalize(vectors) @ self.rotation, self.block_ends[:-1], axis=1
        )
        return [np.ascontiguousarray(block) for block in blocks]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute inner products, summing in dimension order so identical vectors tie exactly."""
    sums = np.zeros(len(left_indices))
    for left_values, right_values in zip(left.T, right.T):
        sums += left_values[left_indices] * right_values[right_indices]
    return sums


def _top_k_per_query(matches: Matches, k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top `k` matches and zero-based ranks, breaking ties by smallest ID."""
    order = np.lexsort((matches.ids, -matches.scores, matches.queries))
    queries = matches.queries[order]
    ranks = np.arange(len(order)) - np.searchsorted(queries, queries)
    return Matches(*(column[order[ranks < k]] for column in matches)), ranks[ranks < k]


def _beta_quantile(a: float, b: float, probability: float) -> float:
    """Approximate a Beta(a, b) quantile by numerical integration.

    Substitutes x = sin(angle)^2 to make the integrand smooth.
    """
    if probability >= 1:
        return 1.0
    edges = np.linspace(0, np.pi / 2, 20_001)
    angles = (edges[:-1] + edges[1:]) / 2
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            edges[1:][
                np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])
            ]
        )
        ** 2
    )
