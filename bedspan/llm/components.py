"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from bedspan.llm.workspace import Workspace


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return edges (doc_id, earlier_id) mapping each document to the minimum ID in its component.

    Input edges must satisfy `earlier_id < doc_id`. The root of a component gets no row. The steps
    never increase the edge count, and both sides of each join are materialized so that Spark can
    split a skewed join key (the centre of a huge star) across many tasks.
    """
    while not _is_star_forest(edges):
        edges = workspace.store(
            _small_star(workspace.store(_large_star(edges, workspace)), workspace)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every document with a lower-ID neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, doc_id, true, earlier_id, false) AS (doc_id, is_later)"
    )
    degrees = endpoints.groupBy("doc_id").agg(
        count("*").alias("n"), F.max("is_later").alias("later")
    )
    return degrees.where("later AND n > 1").count() == 0


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges, workspace).withColumnRenamed(
        "doc_id", "earlier_id"
    )
    new_earlier_id = coalesce("least_id", "earlier_id").alias("earlier_id")
    return edges.join(min_neighbours, "earlier_id", "left").select(
        "doc_id", new_earlier_id
    )


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each document and its lower-ID neighbours to the minimum ID among them."""
    is_min_neighbour = col("earlier_id") == col("least_id")
    new_doc_id = (
        when(is_min_neighbour, col("doc_id"))
        .otherwise(col("earlier_id"))
        .alias("doc_id")
    )
    joined = edges.join(_find_min_neighbours(edges, workspace), "doc_id")
    return joined.select(new_doc_id, col("least_id").alias("earlier_id")).distinct()


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(
        edges.groupBy("doc_id").agg(F.min("earlier_id").alias("least_id"))
    )
