"""Jaccard join within a single tile, using one T-occurrence search per shingle set.

A tile is a table with columns `doc_id`, `side`, `commonness` and `shingles`. The similarity
threshold is `part` / `whole`. Sets with the highest `commonness` are sorted first because they are
the most likely to match.
"""

import numpy as np
import pyarrow as pa

from bedspan.llm.divide_skip import InvertedIndex

# Two rows are compared only if their sides sum to 0: LEFT with RIGHT, or BOTH with BOTH.
LEFT, BOTH, RIGHT = -1, 0, 1

_EDGE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "earlier_id": pa.int64(), "similarity": pa.float64()}
)


class _Tile:
    def __init__(self, rows: pa.Table, part: int, whole: int):
        self.rows = rows.sort_by([("side", "ascending"), ("commonness", "descending")])
        self.index = InvertedIndex(self.rows["shingles"].to_numpy())
        self._sides = self.rows["side"].to_numpy()
        self._part = part
        self._whole = whole

    def partners(self, query: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the required overlaps and a candidate mask for the sets before `query`."""
        sizes = self.index.sizes
        n_shared = self.index.n_shared
        min_overlap = -(
            -self._part * (sizes[:query] + sizes[query]) // (self._part + self._whole)
        )
        can_reach_threshold = (
            np.minimum(n_shared[:query], n_shared[query]) >= min_overlap
        )
        return min_overlap, can_reach_threshold & (
            self._sides[:query] + self._sides[query] == 0
        )


def list_links(rows: pa.Table, part: int, whole: int) -> pa.Table:
    """Return all matching pairs in a tile with their Jaccard similarity."""
    tile, links = _Tile(rows, part, whole), []
    doc_ids = tile.rows["doc_id"].to_numpy()
    sizes = tile.index.sizes
    for query in range(len(doc_ids)):
        min_overlap, is_candidate = tile.partners(query)
        if candidates := np.flatnonzero(
            is_candidate & (doc_ids[:query] != doc_ids[query])
        ).tolist():
            for match, overlap in tile.index.search(
                query, int(min_overlap[candidates].min()), candidates
            ):
                if overlap >= min_overlap[match]:
                    similarity = overlap / (sizes[match] + sizes[query] - overlap)
                    links.append(
                        (*sorted(doc_ids[[match, query]], reverse=True), similarity)
                    )
    return pa.Table.from_struct_array(pa.array(links, _EDGE_TYPE))


def merge_components(rows: pa.Table, part: int, whole: int) -> pa.Table:
    """Map each merged `root_id` to the lowest root it is connected to within the tile.

    Sets already in the same component are not compared, so each near-duplicate costs one match.
    """
    tile = _Tile(rows, part, whole)
    initial_roots = tile.rows["root_id"].to_numpy()
    roots = initial_roots.copy()
    for query in range(len(roots)):
        min_overlap, is_candidate = tile.partners(query)
        if candidates := np.flatnonzero(
            is_candidate & (roots[:query] != roots[query])
        ).tolist():
            for match, overlap in tile.index.search(
                query, int(min_overlap[candidates].min()), candidates
            ):
                if overlap >= min_overlap[match]:
                    min_root, max_root = sorted(roots[[match, query]])
                    roots[roots == max_root] = min_root
                    candidates[:] = np.flatnonzero(
                        is_candidate & (roots[:query] != min_root)
                    ).tolist()
    changed = roots != initial_roots
    return pa.table({"doc_id": initial_roots[changed], "earlier_id": roots[changed]})
