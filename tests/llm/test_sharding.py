"""Tests for hash tree sharding: balance, stability under resharding, and slot assignment."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from bedspan.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

N_KEYS = 60_000
TREE = ShardTree.regular(40)


def count_shard_moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    shard_cols = [
        tree.shard_of(col("id")).alias(f"s{i}")
        for i, tree in enumerate((before, after))
    ]
    counts_df = spark.range(N_KEYS).select(shard_cols).groupBy("s0", "s1").count()
    return Counter({(old, new): n for old, new, n in counts_df.collect() if old != new})


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = (
        Shard(0, 0, 1),
        Shard(0, 0, 3),
        Shard(0, 7, 0.5),
        Shard(4, 0, 5.5),
        Shard(5, 0, 0),
    )
    sharded_df = spark.range(N_KEYS).select(
        ShardTree(shards).shard_of(col("id")).alias("shard")
    )
    expected = {i: N_KEYS * shard.weight / 10 for i, shard in enumerate(shards[:4])}
    assert dict(sharded_df.groupBy("shard").count().collect()) == pytest.approx(
        expected, rel=0.06
    )


@pytest.mark.parametrize("tree", [TREE, TREE.grown(), ShardTree.regular(7)])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, tree):
    moves = count_shard_moves(spark, tree, tree.grown())
    assert {new for _, new in moves} == {len(tree.shards)}
    assert moves.total() == pytest.approx(N_KEYS / (len(tree.shards) + 1), rel=0.1)


@pytest.mark.parametrize(
    "changed, number, gains",
    [
        (TREE.reweighted(7, 3), 7, True),
        (TREE.reweighted(7, 0), 7, False),
        (TREE.grown(Shard(1, 2)), 40, True),
    ],
)
def test_rows_move_only_into_or_out_of_reweighted_subtrees(
    spark, changed, number, gains
):
    paths = [(*shard[:2], i) for i, shard in enumerate(changed.shards)]
    moves = count_shard_moves(spark, TREE, changed)
    assert moves
    for old, new in moves:
        depth = 1 + next(
            level for level in range(3) if paths[old][level] != paths[new][level]
        )
        assert paths[new if gains else old][:depth] == paths[number][:depth]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs_df = spark.range(-2000, 30_000).toDF("doc_id")
    results = [
        sorted(assign_shards(docs_df.repartition(n), TREE).collect()) for n in (1, 5)
    ]
    slots_by_shard = defaultdict(list)
    for row in results[0]:
        slots_by_shard[row.shard].append(row.slot)
    assert results[0] == results[1] and sorted(slots_by_shard) == list(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 3_000_000]),
        (99, "twice"),
        (99, "twice"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")])
    docs_df = with_conflicting_columns(docs_df, "run", "offset", "count", "slot")
    write_shards(docs_df, ShardTree.regular(3), str(tmp_path / "shards"))
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.run, row.offset, row["count"]) for row in actual} == {("mine",) * 3}
    first, second = sorted((row.shard, row.slot) for row in actual if row.doc_id == 99)
    assert second == (first[0], first[1] + 1)
    assert assign_shards(make_documents_df(spark, []), TREE).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        ShardTree(tuple(Shard(0, 0, weight) for weight in weights))
