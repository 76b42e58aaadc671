"""Approximate maximum inner product search over an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. A query first probes its
closest lists to get a pruning threshold: the score of its k-th best match so far. It then probes
its remaining lists, where the threshold prunes most candidates after only some of their dimensions
have been scanned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from bedspan.llm.batches import list_array, lengths_to_offsets
from bedspan.llm.dimension_scan import DimensionScan, l2_normalize
from bedspan.llm.workspace import Workspace
from bedspan.operators.reuse import materialize
from bedspan.operators.skew import top_k_per_group
from bedspan.operators.small import collect_bounded, create_local_dataframe

MAX_LISTS = 4096

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_LIST = 32
_CLUSTERING_ITERATIONS = 8
_TRIAL_QUERIES = 512
_BATCH_ROWS = 128
_CLOSE_FRACTION = 0.1


@dataclass(frozen=True)
class NeighbourSearch:
    """Configuration for an approximate `k`-nearest-neighbour search.

    Centroids are fitted on at most `sample_rows` vectors, sampled by id hash, but all vectors are
    indexed. The probe count is the smallest at which trial queries reach `target_recall` on that
    sample. After every `block_dims` dimensions, a hypothesis test at level `significance` may prune
    a candidate. Each task processes `tile_rows` vectors and `tile_queries` queries at a time,
    regardless of skew in list sizes or probe counts.
    """

    k: int = 20
    target_recall: float = 0.97
    sample_rows: int = 32_768
    block_dims: int = 16
    significance: float = 0.005
    tile_rows: int = 4096
    tile_queries: int = 2048
    seed: int = 42

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top `k` matches per query as (query_id, rank, vec_id, score) rows.

        Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
        double-precision inner product of the original vectors. Ranks start at 1, with ties broken
        by ascending vec_id. A query never matches its own vec_id, and gets all candidates if there
        are fewer than `k`.

        Rows are dropped if vec_id is null, or if the embedding is null, is all zeros, contains a
        null or non-finite value, or differs from the most common length in `vectors`. Rows are
        deduplicated by vec_id, keeping the lexicographically smallest embedding. An empty input
        returns no rows.
        """
        spark = vectors.sparkSession
        with Workspace(spark, "neighbour-search") as workspace:
            valid_vectors = workspace.store(_clean_vectors(vectors))
            dim_counts = valid_vectors.groupBy(
                F.size("embedding").alias("n_dims")
            ).count()
            n_dims, n_rows = dim_counts.orderBy(desc("count"), "n_dims").first() or (
                0,
                0,
            )
            if n_rows == 0:
                return self._ranked(create_local_dataframe(spark, [], _MATCHES_SCHEMA))
            has_valid_dims = F.size("embedding") == n_dims
            centroids, n_probes = self._fit(valid_vectors.where(has_valid_dims), n_rows)
            indexed_vectors = workspace.store(
                _assign_to_centroids(valid_vectors.where(has_valid_dims), centroids)
            )
            list_sizes = _list_sizes(indexed_vectors, len(centroids))
            queries = _clean_vectors(queries).where(has_valid_dims)
            routed_queries = workspace.store(
                self._route(queries, centroids, list_sizes, n_probes)
            )
            scan = DimensionScan.draw(
                n_dims, self.block_dims, self.significance, self.seed
            )

            def probe_lists(query_df: DataFrame, lists_col: str) -> DataFrame:
                list_no = explode(lists_col).alias("list_no")
                probes = query_df.select("query_id", "query", "bar", list_no)
                probe_counts = _list_sizes(
                    routed_queries.select(list_no), len(list_sizes)
                )
                return self._scan_tiles(
                    scan, indexed_vectors, list_sizes, probes, probe_counts
                )

            no_threshold = lit(-math.inf)
            close_matches = workspace.store(
                self._ranked(
                    probe_lists(routed_queries.withColumn("bar", no_threshold), "close")
                )
            )
            thresholds = close_matches.where(col("rank") == self.k).select(
                "query_id", "score"
            )
            with_thresholds = routed_queries.join(thresholds, "query_id", "left")
            further_matches = probe_lists(
                with_thresholds.withColumn("bar", coalesce("score", no_threshold)),
                "further",
            )
            return materialize(
                self._ranked(further_matches.unionByName(close_matches.drop("rank"))),
                "neighbours",
            )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        top_k = top_k_per_group(
            matches, ["query_id"], [desc("score"), "vec_id"], self.k
        )
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def _fit(self, vectors: DataFrame, n_rows: int) -> tuple[np.ndarray, int]:
        """Run spherical k-means on a sample and return the centroids and per-query probe count."""
        hash_bucket = pmod(xxhash64("vec_id", lit(self.seed)), lit(n_rows))
        sample_df = vectors.where(hash_bucket < self.sample_rows).orderBy(
            hash_bucket, "vec_id"
        )
        sample = _matrix(sample_df.limit(self.sample_rows).toArrow()["embedding"])
        points = l2_normalize(sample)
        n_lists = min(
            math.isqrt(n_rows) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST, MAX_LISTS
        )
        centroids = np.unique(points[: max(1, n_lists)], axis=0)
        for _ in range(_CLUSTERING_ITERATIONS):
            sums = np.zeros(centroids.shape, np.float32)
            np.add.at(sums, _nearest_centroids(points, centroids), points)
            is_nonzero = sums.any(axis=1)
            centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
        return centroids, self._probes_needed(sample, centroids)

    def _probes_needed(self, sample: np.ndarray, centroids: np.ndarray) -> int:
        """Estimate the number of probes needed to reach `target_recall`.

        This tends to overestimate, as neighbours are further apart in a sample than in the full set.
        """
        k = min(self.k, len(sample) - 1)
        if self.target_recall >= 1 or k == 0:
            return len(centroids)
        assignments = _nearest_centroids(l2_normalize(sample), centroids)
        required_probes = []
        for query_idx, query in enumerate(sample[:_TRIAL_QUERIES]):
            scores = sample @ query
            scores[query_idx] = -np.inf
            probe_ranks = (
                np.argsort(np.argsort(-(centroids @ query), kind="stable")) + 1
            )
            required_probes.append(
                probe_ranks[assignments[np.argpartition(scores, -k)[-k:]]]
            )
        return int(np.quantile(required_probes, self.target_recall, method="higher"))

    def _route(
        self,
        queries: DataFrame,
        centroids: np.ndarray,
        list_sizes: np.ndarray,
        n_probes: int,
    ) -> DataFrame:
        """Assign each query its first-pass (`close`) and second-pass (`further`) lists.

        The `close` lists together hold more than `k` vectors, if that many are indexed.
        """
        centroids_bc = queries.sparkSession.sparkContext.broadcast(centroids)
        k = self.k

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probe_ranks = np.arange(len(list_sizes))
            for batch in batches:
                for start in range(0, len(batch), _BATCH_ROWS):
                    chunk = batch.slice(start, _BATCH_ROWS)
                    similarities = (
                        l2_normalize(_matrix(chunk["embedding"])) @ centroids_bc.value.T
                    )
                    order = np.argsort(-similarities, axis=1, kind="stable")
                    n_preceding = (
                        np.cumsum(list_sizes[order], axis=1) - list_sizes[order]
                    )
                    is_close = (n_preceding <= k) | (
                        probe_ranks < _CLOSE_FRACTION * n_probes
                    )
                    lists = [
                        list_array(lengths_to_offsets(mask.sum(axis=1)), order[mask])
                        for mask in (is_close, ~is_close & (probe_ranks < n_probes))
                    ]
                    columns = [chunk["vec_id"], chunk["embedding"], *lists]
                    yield pa.record_batch(
                        columns, ["query_id", "query", "close", "further"]
                    )

        vector_type = queries.schema["embedding"].dataType.simpleString()
        schema = f"query_id long, query {vector_type}, close array<long>, further array<long>"
        return queries.mapInArrow(route_batches, schema)

    def _scan_tiles(
        self,
        scan: DimensionScan,
        indexed_vectors: DataFrame,
        list_sizes: np.ndarray,
        probes: DataFrame,
        probe_counts: np.ndarray,
    ) -> DataFrame:
        """Salt each list's vectors (`part`) and queries (`crowd`), then scan each pair of buckets."""
        spark = indexed_vectors.sparkSession
        scan_params_bc = spark.sparkContext.broadcast(vars(scan))
        k = self.k
        n_vector_buckets = -(-list_sizes // self.tile_rows)
        n_query_buckets = -(-probe_counts // self.tile_queries)
        active_lists = np.flatnonzero(n_vector_buckets * n_query_buckets)
        bucket_counts = np.column_stack(
            [
                active_lists,
                n_vector_buckets[active_lists],
                n_query_buckets[active_lists],
            ]
        ).tolist()
        schema = "list_no long, n_parts long, n_crowds long"
        bucket_counts = broadcast(create_local_dataframe(spark, bucket_counts, schema))

        def hash_salt(count_col: str, key_col: str) -> Column:
            return pmod(xxhash64(key_col), count_col)

        def explode_salts(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        def group_by_tile(
            df: DataFrame, vector_salt: Column, query_salt: Column
        ) -> GroupedData:
            tiled = df.join(bucket_counts, "list_no")
            tiled = tiled.select(
                *df.columns, vector_salt.alias("part"), query_salt.alias("crowd")
            )
            return tiled.groupBy("list_no", "part", "crowd")

        def scan_tile(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
            n_dims = len(scan_params_bc.value["rotation"])
            query_ids = query_table["query_id"].to_numpy()
            matches = DimensionScan(**scan_params_bc.value).nearest(
                query_ids,
                _matrix(query_table["query"], n_dims),
                query_table["bar"].to_numpy(),
                vector_table["vec_id"].to_numpy(),
                _matrix(vector_table["embedding"], n_dims),
                k,
            )
            columns = [query_ids[matches.queries], matches.ids, matches.scores]
            return pa.table(columns, ["query_id", "vec_id", "score"])

        vector_groups = group_by_tile(
            indexed_vectors, hash_salt("n_parts", "vec_id"), explode_salts("n_crowds")
        )
        query_groups = group_by_tile(
            probes, explode_salts("n_parts"), hash_salt("n_crowds", "query_id")
        )
        return vector_groups.cogroup(query_groups).applyInArrow(
            scan_tile, _MATCHES_SCHEMA
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int = -1) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), n_dims
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _assign_to_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_centroid(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(l2_normalize(_matrix(embeddings)), centroids_bc.value)
        )

    return vectors.withColumn(
        "list_no", arrow_udf(assign_centroid, "long")("embedding")
    )


def _list_sizes(df: DataFrame, n_lists: int) -> np.ndarray:
    sizes = np.zeros(n_lists, np.int64)
    for list_no, size in collect_bounded(
        df.groupBy("list_no").count(), MAX_LISTS, "lists"
    ):
        sizes[list_no] = size
    return sizes
