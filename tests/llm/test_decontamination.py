"""Test suffix array decontamination against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedspan.llm.decontamination import decontaminate, find_benchmark_matches
from bedspan.llm.suffix_array import SENTINEL, SuffixArray
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_ngrams(words: tuple, length: int) -> list[tuple]:
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def brute_force_contamination(
    text: str | None, items: list[tuple], min_words: int
) -> tuple:
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    longest = 0
    for item_id, item in items:
        length = min(len(tokenize_words(item)), min_words)
        item_ngrams = set(make_ngrams(tokenize_words(item), length))
        for start, ngram in enumerate(make_ngrams(words, length)):
            if ngram and ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                item_ids.add(str(item_id))
        while length and set(make_ngrams(words, length)) & set(
            make_ngrams(tokenize_words(item), length)
        ):
            longest, length = max(longest, length), length + 1
    return len(words), len(matched_positions), sorted(item_ids), longest


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 2, 2**30]), max_size=150),
    st.integers(1, 200),
)
def test_suffixes_are_sorted_to_the_given_depth(symbols, depth):
    symbols = [*symbols, SENTINEL]
    positions = SuffixArray(np.array(symbols), depth).positions.tolist()
    padded = symbols + [SENTINEL] * depth
    prefixes = [padded[position : position + depth] for position in positions]
    assert sorted(positions) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize("min_words, block_bytes", [(10, 1 << 20), (7, 500)])
def test_benchmark_matches_agree_with_brute_force(spark, min_words, block_bytes):
    rng = random.Random(min_words)

    def generate_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "_", "\n"], k=n_words)
        return "".join(rng.choice("aAAé") + separator for separator in separators)

    items = [(n, generate_text(rng.randint(6, 25))) for n in range(20)]
    items += [
        (20, items[0][1]),
        (3, generate_text(12)),
        (21, None),
        (22, "?"),
        (23, "ONE"),
        items[1],
    ]
    texts = [generate_text(rng.randint(0, 40)) for _ in range(150)] + EDGE_CASE_TEXTS
    texts += [
        generate_text(3) + item[rng.randint(0, 9) :] + generate_text(3)
        for _, item in items[:20]
    ]
    docs = make_documents_df(spark, enumerate(texts))
    results = collect_by_doc_id(
        find_benchmark_matches(
            docs, make_benchmark_df(spark, items), min_words, block_bytes
        )
    )
    assert len(results) == len(texts)
    for doc_id, row in results.items():
        longest = row.longest_match.length if row.matches else 0
        expected = brute_force_contamination(texts[doc_id], items, min_words)
        assert (row.n_words, row.n_hit, row.item_ids, longest) == expected
        for start, length, item_id, item_start in row.matches:
            item_texts = [
                item for candidate_id, item in items if str(candidate_id) == item_id
            ]
            item_spans = [
                tokenize_words(item)[item_start : item_start + length]
                for item in item_texts
            ]
            assert tokenize_words(texts[doc_id])[start : start + length] in item_spans


def test_matches_do_not_span_documents_and_long_texts_are_not_truncated(spark):
    item = [f"q{i}" for i in range(3000)]
    filler = generate_words(random.Random(0), 400_000)
    texts = [item[:9], item[9:18], [*filler, *item[:10]], [*filler[:7], *item]]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)), 1)
    results = collect_by_doc_id(
        find_benchmark_matches(docs, make_benchmark_df(spark, [(5, " ".join(item))]))
    )
    expected = [[], [], [(400_000, 10, "5", 0)], [(7, 3000, "5", 0)]]
    assert [results[doc_id].matches for doc_id in range(4)] == expected


def test_decontaminate_leaves_remaining_rows_unchanged(spark):
    rows = [
        (1, "the Secret answer"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "matches", "findings"
    )
    clean_docs = decontaminate(
        docs, make_benchmark_df(spark, [(None, "secret, answer")])
    )
    assert clean_docs.columns == docs.columns
    assert sorted(clean_docs.collect()) == [(*row, *["mine"] * 4) for row in rows[1:4]]


def test_decontaminate_handles_empty_tables(spark):
    assert decontaminate(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
    ).collect() == [(1, "a")]
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
