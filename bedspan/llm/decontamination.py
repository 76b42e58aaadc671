"""Detect benchmark contamination in a training corpus with suffix arrays and drop those documents.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. The search does not shuffle
the corpus. The benchmark is broadcast in blocks of bounded size, with one corpus pass per block.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from bedspan.llm.batches import text_udf
from bedspan.llm.columns import drop_null_doc_ids
from bedspan.llm.verbatim import MATCH_RESULT_SCHEMA, search_shard
from bedspan.llm.words import NOT_ALPHANUMERIC, split_words
from bedspan.llm.workspace import Workspace
from bedspan.operators.reuse import materialize

MAX_BLOCK_BYTES = 64 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find each document's verbatim overlap with a `benchmark` of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is a verbatim sequence of at least `min_words` words from an item, or an entire shorter item.
    Texts are never truncated. The result contains `doc_id` and:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `item_ids`: the IDs of matched items, as sorted distinct strings;
    - `matches`: the maximal matches, as structs (start, length, item_id, item_start) with
      zero-based word offsets. If several items contain a passage, the smallest ID is reported;
    - `longest_match`: the longest match (the first on ties), or null if there is none.

    A null text has no words. An item with a null ID is matched but not listed. Rows with a null
    doc_id are dropped, and rows are deduplicated on doc_id and text. Other columns are ignored. An
    empty benchmark yields no matches, and an empty corpus yields no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = drop_null_doc_ids(docs).select("doc_id", "text")
    with Workspace(docs.sparkSession, "benchmark-search") as workspace:
        blocks = _split_benchmark(benchmark, block_bytes)
        block_results = [
            _search_corpus(texts, block, min_words, workspace) for block in blocks
        ]
        merged = (
            reduce(DataFrame.unionByName, block_results)
            .groupBy("doc_id", "text_hash", "n_words")
            .agg(
                *[
                    flatten(collect_set(name)).alias(name)
                    for name in ("item_ids", "matches")
                ]
            )
        )
        doc_matches = merged.select(
            "doc_id",
            "n_words",
            sort_array(array_distinct("item_ids")).alias("item_ids"),
            sort_array(array_distinct("matches")).alias("matches"),
        )
        doc_matches = materialize(doc_matches, "benchmark-matches")
    lengths = col("matches.length")
    longest = get(
        "matches", (array_position(lengths, array_max(lengths)) - 1).cast("int")
    )
    return doc_matches.withColumns(
        {"n_hit": _count_covered_words(col("matches")), "longest_match": longest}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop rows whose doc_id is null or has a benchmark match, preserving all columns."""
    contaminated = (
        find_benchmark_matches(docs, benchmark, min_words)
        .where("n_hit > 0")
        .select("doc_id")
    )
    contaminated = materialize(contaminated, "contaminated")
    return drop_null_doc_ids(docs).join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more blocks of about `block_bytes`.

    Block sizes are checked before any block is collected to the driver.
    """
    items = (
        benchmark.selectExpr("string(item_id)", "text").dropna(subset="text").distinct()
    )
    size_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text"))).alias("size")
    n_blocks = max(1, math.ceil((items.agg(size_bytes).first()[0] or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    if (
        items.groupBy(block_id)
        .agg(size_bytes)
        .where(col("size") > MAX_BLOCK_BYTES)
        .count()
    ):
        raise ValueError(
            f"a block of benchmark items holds more than {MAX_BLOCK_BYTES} bytes"
        )
    for i in range(n_blocks):
        sort_keys = [(name, "ascending") for name in items.columns]
        yield items.where(block_id == i).toArrow().sort_by(sort_keys)


def _search_corpus(
    texts: DataFrame, block: pa.Table, min_words: int, workspace: Workspace
) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def make_matcher():
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_block.value.columns
        )
        item_words = split_words(item_texts, NOT_ALPHANUMERIC)
        return lambda shard: search_shard(shard, item_words, item_ids, min_words)

    match_result = text_udf(make_matcher, MATCH_RESULT_SCHEMA)("text").alias("findings")
    doc_matches = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), match_result
    )
    doc_matches = workspace.store(
        doc_matches.select("doc_id", "text_hash", "findings.*")
    )
    broadcast_block.unpersist()
    return doc_matches


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start offset."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc[0], match["start"] + match["length"])
        return array(end, acc[1] + end - greatest(acc[0], match["start"]))

    return aggregate(
        matches, array(lit(0), lit(0)).cast("array<long>"), merge_interval
    )[1]
