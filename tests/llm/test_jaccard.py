"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedspan.llm.components import find_connected_components
from bedspan.llm.divide_skip import InvertedIndex
from bedspan.llm.jaccard import JaccardJoin
from bedspan.llm.shingles import count_exclusive_shingles
from bedspan.llm.workspace import Workspace
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def least_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def brute_force_components(
    rows: list[tuple], n_words: int = 5, percent: int = 80
) -> dict:
    sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return {
        node: (len(sets[node]), root)
        for node, root in least_reachable(sets, edges).items()
    }


def collect_join_components(join: JaccardJoin, docs) -> dict:
    return {
        doc_id: tuple(row)[1:]
        for doc_id, row in collect_by_doc_id(join.components(docs)).items()
    }


def generate_near_duplicates(
    seed: int, n_clusters: int, max_variants: int
) -> list[tuple]:
    """Generate clusters of lightly edited texts, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    shared_passage = generate_words(rng, 40)
    texts = []
    for _ in range(n_clusters):
        cluster = [
            generate_words(rng, rng.randint(3, 90))
            + shared_passage[: rng.choice([0, 40])]
        ]
        for _ in range(rng.randint(max_variants // 2, max_variants)):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 3)] = generate_words(
                    rng, rng.randint(0, 2), 1
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10**4), len(texts)), texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=2, max_size=30),
    st.data(),
)
def test_divide_skip_returns_exactly_the_sets_meeting_overlap_threshold(sets, data):
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    query = len(sets) - 1
    threshold = data.draw(st.integers(1, len(sets[query])))
    candidates = sorted(set(range(query)) - data.draw(st.sets(st.integers(0, query))))
    overlaps = [(set_id, len(sets[set_id] & sets[query])) for set_id in candidates]
    expected = [pair for pair in overlaps if pair[1] >= threshold]
    assert list(index.search(query, threshold, candidates)) == expected


def test_divide_skip_is_correct_when_multiple_short_list_matches_are_required():
    rng = np.random.default_rng(0)
    sets = [np.flatnonzero(rng.random(400) < rng.uniform(0.02, 1)) for _ in range(200)]
    index = InvertedIndex([*sets, np.arange(400)])
    expected = [
        (set_id, len(tokens))
        for set_id, tokens in enumerate(sets)
        if len(tokens) >= 320
    ]
    assert list(index.search(200, 320, list(range(200)))) == expected


@pytest.mark.parametrize("n_words, percent", [(5, 80), (2, 65)])
def test_components_match_brute_force(spark, n_words, percent):
    rows = generate_near_duplicates(n_words, 25, 12)
    actual = collect_join_components(
        JaccardJoin(n_words, percent / 100), make_documents_df(spark, rows)
    )
    assert actual == brute_force_components(rows, n_words, percent)


def test_components_match_brute_force_when_cells_exceed_block_size(spark):
    rows = generate_near_duplicates(7, 4, 90)
    assert collect_join_components(
        JaccardJoin(block_docs=4), make_documents_df(spark, rows)
    ) == brute_force_components(rows)


def test_pairs_returns_each_edge_between_distinct_sets_once(spark):
    rows = generate_near_duplicates(3, 6, 40)
    sets = {doc_id: frozenset(shingles(text, 5)) for doc_id, text in sorted(rows)}
    min_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(sets.items())
        if shingle_set
    }
    expected = [
        (
            later,
            earlier,
            len(sets[later] & sets[earlier]) / len(sets[later] | sets[earlier]),
        )
        for earlier, later in combinations(sorted(min_ids.values()), 2)
    ]
    members, edges = JaccardJoin(block_docs=8).pairs(make_documents_df(spark, rows))
    assert to_sorted_tuples(edges) == sorted(
        edge for edge in expected if edge[2] >= 0.8
    )
    assert to_sorted_tuples(members) == [
        (doc_id, len(shingle_set), min_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in sets.items()
    ]


def test_variants_similar_only_to_original_skip_block_pairing(spark, monkeypatch):
    rng = random.Random(0)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(3000):
        edit_positions = rng.sample(range(5, 145, 5), 3)
        texts.append(
            [
                f"v{i}" if n in edit_positions else word
                for n, word in enumerate(original)
            ]
        )
    original_paired_blocks = JaccardJoin._paired_blocks
    tile_counts = []

    def paired_blocks_spy(*args):
        tiles = original_paired_blocks(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(JaccardJoin, "_paired_blocks", paired_blocks_spy)
    docs = make_documents_df(spark, enumerate(map(" ".join, [*texts, original])))
    assert set(collect_join_components(JaccardJoin(), docs).values()) == {
        (146, 0)
    } and tile_counts == [0]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(120_000)]
    texts = [words[:14], words[:12], words[20:34], words[20:31]]
    texts += [words, words[:90_000], words[5000:]]
    actual = collect_join_components(
        JaccardJoin(), make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert [root for _, (_, root) in sorted(actual.items())] == [0, 0, 2, 3, 4, 5, 4]


def test_deduplicate_keeps_one_full_row_per_component(spark):
    rows = [(3, "a b"), (2, "A  b"), (2, "A  b"), (None, "c"), (5, None), (6, None)]
    rows += [(7, "x"), (7, "y")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "n_shingles", "place"
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "A  b"), (5, None), (6, None), (7, "x")]
    assert sorted(map(tuple, deduplicated.collect())) == [
        (*row, *["mine"] * 4) for row in expected
    ]


def test_empty_input_has_no_components(spark):
    assert collect_join_components(JaccardJoin(), make_documents_df(spark, [])) == {}


def test_connected_components_maps_long_shuffled_chain_to_min_node(spark):
    nodes = random.Random(1).sample(range(1000), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(2001, 2000)]
    with Workspace(spark, "chain") as workspace:
        components = to_sorted_tuples(
            find_connected_components(
                create_local_dataframe(spark, edges, "doc_id long, earlier_id long"),
                workspace,
            )
        )
    assert components == [(node, min(nodes)) for node in sorted(nodes)[1:]] + [
        (2001, 2000)
    ]


def test_counts_exclusive_shingles_with_more_buckets_than_tasks(spark, monkeypatch):
    monkeypatch.setattr("bedspan.llm.shingles._MOST_TASKS", 1)
    docs = make_documents_df(
        spark, enumerate(["a b c d", "b c d e f g", "a b c d", "x y"])
    )
    exclusive_counts = count_exclusive_shingles(docs, n_words=2, n_shingles=10**13)
    assert sorted(row.n_lone for row in exclusive_counts.collect()) == [1, 1, 3]
