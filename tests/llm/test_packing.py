"""Tests for best-two-fit packing against a reference, and for the text-to-sequence round trip."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedspan.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    best_two_fit,
    tokenize_and_chunk,
    pack_pieces,
)
from bedspan.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import get_token_ids

TOKENIZER = "word_bpe_49k.json"


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(remaining.pop(remaining.index(length)))
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            current_bin += [
                remaining.pop(remaining.index(length)) for length in best_pair
            ]
        bins.append(current_bin)
    return bins


def get_bin_contents(lengths: list[int], capacity: int) -> list[list[int]]:
    bins = defaultdict(list)
    assignments = best_two_fit(np.array(lengths, int), capacity)
    for bin_id, offset, length in sorted(zip(*assignments, lengths)):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    return list(bins.values())


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_bins_match_reference_implementation(lengths):
    assert get_bin_contents(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_two_for_one_swap_uses_fewer_bins_than_greedy_packing():
    assert get_bin_contents([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


def test_item_exceeding_capacity_raises():
    with pytest.raises(ValueError):
        best_two_fit(np.array([11]), 10)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, rng.randint(1, 30))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    texts += ["a " * 62, "a " * 63, "a " * 64, " ".join(generate_words(rng, 30_000))]
    pieces = tokenize_and_chunk(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(TOKENIZER),
        64,
        1,
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64, pool_pieces=500)).collect()
    restored = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 64
        for offset, length, doc_id, piece in sequence.pieces:
            restored[doc_id][piece] = ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        ids = [*get_token_ids(TOKENIZER, text), 1]
        assert restored[doc_id] == {
            start // 64: ids[start : start + 64] for start in range(0, len(ids), 64)
        }
    assert sum(sequence.length for sequence in sequences) > 0.98 * 64 * len(sequences)


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 7 AS length"
    )
    runs = [
        sorted(pack_pieces(pieces.repartition(n), 10, 400).collect()) for n in (1, 5)
    ]
    assert runs[0] == runs[1]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "ids", "piece")
    pieces = with_conflicting_columns(
        tokenize_and_chunk(docs, resolve_tokenizer_path(TOKENIZER), 8, 1),
        "pool",
        "offset",
    )
    actual = (
        pack_pieces(pieces, 8).select("doc_id", "length", "offset", "pool").collect()
    )
    assert sorted(actual) == [(1, 2, 0, "mine"), (1, 2, 2, "mine"), (2, 1, 4, "mine")]
    assert pack_pieces(pieces.limit(0), 8).collect() == []


def test_skewed_doc_id_is_distributed_across_pools(spark):
    pieces = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id",
        "0 AS piece",
        "1 + id % 50 AS length",
        "id AS place",
    )
    packed = pack_pieces(pieces, 100, pool_pieces=200)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    rows = packed.orderBy("sequence_id", "offset").collect()
    assert sorted(row[:4] for row in rows) == sorted(map(tuple, pieces.collect()))
    assert max(Counter(row.sequence_id % 30 for row in rows).values()) < 300
    sequence_lengths = Counter()
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 100
