"""Exact Jaccard similarity self-join of documents, based on word shingles.

Spark reduces the corpus to small tiles without losing any matching pair, then each tile is searched
with DivideSkip:

1. Deduplicate identical shingle sets, keeping the lowest doc_id as the representative.
2. Prune sets that share too few shingles with the rest of the corpus to reach the threshold.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles. Posting lists
   of these shingles are grouped into cells by their lowest doc_id, so every matching pair falls
   within at least one cell.
4. Split each cell into tiles of bounded size and search them. When computing components, a large
   cell is first searched in overlapping blocks, which connects a big cluster of near-duplicates in
   linear time. Only documents still outside the cell's largest component are then compared with
   the rest of the cell.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from bedspan.llm.columns import drop_null_doc_ids, deduplicate_by_doc_id
from bedspan.llm.components import find_connected_components
from bedspan.llm.jaccard_tiles import BOTH, LEFT, RIGHT, list_links, merge_components
from bedspan.llm.shingles import (
    FINGERPRINT_COLUMNS,
    count_exclusive_shingles,
    fingerprint_documents,
)
from bedspan.llm.workspace import Workspace
from bedspan.operators.reuse import materialize


class JaccardJoinResult(NamedTuple):
    """The full result of a Jaccard join. Documents with identical shingle sets are not paired.

    `members` holds each document's `n_shingles` and `representative_id`, the lowest doc_id with the
    same set. `links` holds the matching pairs of representatives: (doc_id, earlier_id, similarity).
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `n_words`-word shingle sets have Jaccard similarity >= `threshold`.

    Each block of a tile is limited to roughly `block_docs` documents and `block_shingles` shingles.
    These settings bound memory use per task and do not affect the result.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_docs: int = 256
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n_words must be positive, and threshold above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_shingles` and `component_id` (its component's lowest doc_id).

        Texts are never truncated. A text that is null or has no words matches nothing. Rows with a
        null doc_id are dropped. Rows that share a doc_id are treated as one document, and one of
        their texts is chosen deterministically. Other columns are ignored, and empty input returns
        an empty DataFrame.
        """
        with Workspace(docs.sparkSession, "jaccard-join") as workspace:
            members, sets, shingled = self._collapse(docs, workspace)
            star_edges = self._connect(
                shingled, self._cells(shingled, workspace), workspace
            )
            roots = workspace.store(
                _with_roots(sets, star_edges).select(*FINGERPRINT_COLUMNS, "root_id")
            )
            return materialize(
                _label_members(members, roots, "component_id"), "jaccard-components"
            )

    def pairs(self, docs: DataFrame) -> JaccardJoinResult:
        """Return all matching pairs with their similarity.

        Nulls, empty texts and duplicate doc_ids are handled as in `components`. A cluster of n
        near-duplicates produces about n * n / 2 pairs, so prefer `components` where possible.
        """
        with Workspace(docs.sparkSession, "jaccard-join") as workspace:
            members, sets, shingled = self._collapse(docs, workspace)
            cells = self._cells(shingled, workspace)
            tiles = self._paired_blocks(
                cells, [(col("is_strong"), lit(True))], workspace
            )
            links = self._search(tiles, shingled, list_links, "similarity double")
            members = _label_members(
                members,
                sets.select(*FINGERPRINT_COLUMNS, "doc_id"),
                "representative_id",
            )
            return JaccardJoinResult(
                materialize(members, "jaccard-members"),
                materialize(links, "jaccard-links"),
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row for the lowest doc_id in each connected component, with all its columns."""
        representatives = self.components(docs).where("doc_id = component_id")
        return deduplicate_by_doc_id(
            docs.join(
                representatives,
                docs["doc_id"] == representatives["doc_id"],
                "left_semi",
            )
        )

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _collapse(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the fingerprinted documents, distinct shingle sets and candidate sets to search."""
        texts = drop_null_doc_ids(docs).select(col("doc_id").cast("long"), "text")
        min_fingerprint = F.min(struct(*FINGERPRINT_COLUMNS, "n_shingles")).alias(
            "chosen"
        )
        by_doc_id = fingerprint_documents(texts, self.n_words).groupBy("doc_id")
        members = workspace.store(
            by_doc_id.agg(min_fingerprint).select("doc_id", "chosen.*")
        )
        by_fingerprint = members.where("n_shingles > 0").groupBy(
            *FINGERPRINT_COLUMNS, "n_shingles"
        )
        sets = workspace.store(by_fingerprint.agg(F.min("doc_id").alias("doc_id")))
        candidates = workspace.store(self._contenders(texts, sets))
        return members, sets, workspace.store(self._with_shingles(candidates, texts))

    def _contenders(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the sets that reach the required overlap with the union of all other sets."""
        numerator, denominator = self._ratio
        (n_shingles,) = sets.agg(F.sum("n_shingles")).first()
        exclusive_counts = count_exclusive_shingles(
            texts, self.n_words, n_shingles or 0
        )
        n_shared = col("n_shingles") - coalesce("n_lone", lit(0))
        with_counts = sets.join(exclusive_counts, "set_key", "left")
        return with_counts.where(
            denominator * n_shared >= numerator * col("n_shingles")
        ).select(sets.columns)

    def _with_shingles(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        fingerprinted = fingerprint_documents(
            texts.join(sets, "doc_id", "left_semi"), self.n_words, True
        )
        matched = fingerprinted.join(
            sets, ["doc_id", *FINGERPRINT_COLUMNS], "left_semi"
        )
        return matched.dropDuplicates(["doc_id", *FINGERPRINT_COLUMNS]).drop(
            *FINGERPRINT_COLUMNS
        )

    def _cells(self, shingled: DataFrame, workspace: Workspace) -> DataFrame:
        """Assign documents to cells, returning (cell, doc_id, n_shingles, commonness, is_strong).

        Each set's shingles are ranked by descending document frequency. The rarest shingle shared
        by a matching pair then has a rank of at least their required overlap. For the smaller set,
        this is at least the overlap required between two sets of its own size. `is_strong` flags
        documents with a shingle of such a rank, so it is true for at least one document in every
        matching pair. `commonness` is the mean length of the document's posting lists.
        """
        numerator, denominator = self._ratio
        size, rank = col("n_shingles"), col("rank")

        def can_reach_threshold(other_size: Column) -> Column:
            return (numerator + denominator) * rank >= numerator * (size + other_size)

        postings = shingled.select(
            "doc_id", "n_shingles", explode("shingles").alias("shingle")
        )
        doc_frequencies = workspace.store(
            postings.groupBy("shingle").count().where("count > 1")
        )
        rank_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
        doc_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = postings.join(doc_frequencies, "shingle").select(
            *postings.columns,
            row_number().over(rank_window).cast("long").alias("rank"),
            (F.sum("count").over(doc_window) / size).alias("commonness"),
        )
        prefix_postings = workspace.store(
            ranked.where(denominator * rank >= numerator * size)
        )
        shingle_stats = prefix_postings.groupBy("shingle").agg(
            F.min("doc_id").alias("cell"),
            F.min(size).alias("least_size"),
            ((count("*") > 1) & F.max(can_reach_threshold(size))).alias("may_link"),
        )
        candidate_postings = prefix_postings.join(
            workspace.store(shingle_stats.where("may_link")), "shingle"
        )
        return workspace.store(
            candidate_postings.where(can_reach_threshold(col("least_size")))
            .groupBy("cell", "doc_id", "n_shingles", "commonness")
            .agg(F.max(can_reach_threshold(size)).alias("is_strong"))
        )

    def _connect(
        self, shingled: DataFrame, cells: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Map each matched document to the lowest doc_id in its connected component."""
        n_blocks = self._n_blocks(lit(True)).alias("n_blocks")
        centre_id = max_by("doc_id", "commonness").alias("centre_id")
        cell_stats = workspace.store(cells.groupBy("cell").agg(n_blocks, centre_id))
        tiles = _overlapping_blocks(cells.join(cell_stats, "cell"))
        star_edges = find_connected_components(
            workspace.store(self._search(tiles, shingled, merge_components)), workspace
        )
        large_cells = cell_stats.where("n_blocks > 1")
        if large_cells.count() == 0:
            return star_edges
        members = workspace.store(
            _with_roots(cells.join(large_cells, "cell", "left_semi"), star_edges)
        )
        component_sizes = members.groupBy("cell", "root_id").count()
        largest_components = component_sizes.groupBy("cell").agg(
            max_by("root_id", "count").alias("core_id")
        )
        is_strong = col("is_strong")
        outside_largest = col("root_id") != col("core_id")
        pairings = [
            (outside_largest, is_strong),
            (outside_largest & is_strong, ~outside_largest & ~is_strong),
        ]
        tiles = self._paired_blocks(
            members.join(workspace.store(largest_components), "cell"),
            pairings,
            workspace,
        )
        remaining_edges = self._search(tiles, shingled, merge_components)
        return find_connected_components(
            workspace.store(star_edges.unionByName(remaining_edges)), workspace
        )

    def _n_blocks(self, condition: Column) -> Column:
        blocks_by_docs = count_if(condition) / self.block_docs
        blocks_by_shingles = (
            F.sum(when(condition, col("n_shingles"))) / self.block_shingles
        )
        return ceil(greatest(blocks_by_docs, blocks_by_shingles))

    def _paired_blocks(
        self,
        cells: DataFrame,
        pairings: Sequence[tuple[Column, Column]],
        workspace: Workspace,
    ) -> DataFrame:
        """Build tiles that cross join left and right blocks for each cell and pair of filters."""
        side_tags = [
            when(
                condition,
                struct(lit(pairing_id).alias("pairing"), lit(side).alias("side")),
            )
            for pairing_id, conditions in enumerate(pairings)
            for side, condition in zip((LEFT, RIGHT), conditions)
        ]
        tagged = cells.select("*", inline(array_compact(array(*side_tags))))
        is_left = col("side") == LEFT
        block_counts = tagged.groupBy("cell", "pairing").agg(
            self._n_blocks(is_left).alias("n_left"),
            self._n_blocks(~is_left).alias("n_right"),
        )
        with_counts = tagged.join(
            workspace.store(block_counts.where("n_left * n_right > 0")),
            ["cell", "pairing"],
        )

        def choose_by_side(if_left: Column, if_right: Column) -> Column:
            return when(is_left, if_left).otherwise(if_right)

        n_left = col("n_left")
        n_right = col("n_right")
        block_id = pmod(xxhash64("doc_id"), choose_by_side(n_left, n_right))
        other_block_id = explode(sequence(lit(0), choose_by_side(n_right, n_left) - 1))
        tile_key = choose_by_side(
            array("pairing", block_id, "other"), array("pairing", "other", block_id)
        )
        return with_counts.withColumn("other", other_block_id).select(
            *cells.columns, "side", tile_key.alias("tile")
        )

    def _search(
        self,
        tiles: DataFrame,
        shingled: DataFrame,
        search_fn: Callable[[pa.Table, int, int], pa.Table],
        *extra_columns: str,
    ) -> DataFrame:
        """Apply `search_fn` to each tile and return the distinct (doc_id, earlier_id) rows."""
        ratio = self._ratio
        schema = ", ".join(["doc_id long, earlier_id long", *extra_columns])
        by_tile = tiles.join(shingled.select("doc_id", "shingles"), "doc_id").groupBy(
            "cell", "tile"
        )
        return by_tile.applyInArrow(
            lambda tile: search_fn(tile, *ratio), schema
        ).distinct()


def _label_members(members: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Look up each member's label by fingerprint as `label_col`, defaulting to its own doc_id."""
    joined = members.join(
        labels.toDF(*FINGERPRINT_COLUMNS, label_col), FINGERPRINT_COLUMNS, "left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce(label_col, "doc_id").alias(label_col)
    )


def _with_roots(docs: DataFrame, star_edges: DataFrame) -> DataFrame:
    root_id = coalesce("earlier_id", "doc_id").alias("root_id")
    return docs.join(star_edges, "doc_id", "left").select(*docs.columns, root_id)


def _overlapping_blocks(cells: DataFrame) -> DataFrame:
    """Build tiles by hashing each document to two blocks of its cell and the centre to all blocks.

    The centre document is replicated because variants of one original may all match that original
    without matching each other.
    """
    hashed_blocks = [
        pmod(xxhash64("cell", "doc_id", lit(seed)), "n_blocks") for seed in range(2)
    ]
    centre_blocks = when(
        expr("doc_id = centre_id"), sequence(lit(0), col("n_blocks") - 1)
    )
    return cells.select(
        "cell",
        explode(centre_blocks.otherwise(array_distinct(array(*hashed_blocks)))).alias(
            "tile"
        ),
        lit(BOTH).alias("side"),
        "doc_id",
        "commonness",
        col("doc_id").alias("root_id"),
    )
