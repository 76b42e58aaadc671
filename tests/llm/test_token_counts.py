"""Tests that segment encoding and incremental token counts match full-text tokenization."""

import functools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from bedspan.llm import tokenizer as segmenting
from bedspan.llm.token_counts import apply_edits, count_tokens
from bedspan.llm.tokenizer import SegmentEncoder, resolve_tokenizer_path
from bedspan.operators.small import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDITS_SCHEMA = "array<struct<start: long, end: long, replacement: string>>"
TEXT_FRAGMENTS = [
    *"  \n\t\r.,!'=12é語😀\xa0\x85̸́ \x1c\0Σ",
    "the",
    "Ing",
    "'s",
    "ll",
    "<|endoftext|>",
]


@functools.cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@functools.cache
def encoder(name: str) -> SegmentEncoder:
    return SegmentEncoder(Path(resolve_tokenizer_path(name)).read_text())


def get_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    starts = sorted(
        rng.choice([0, len(text), *[rng.randint(0, len(text))] * 6]) for _ in range(6)
    )
    edits = []
    for start, max_end in zip(starts, [*starts[1:], len(text)]):
        end = min(max_end, start + rng.choice([0, 0, 1, 1, 2, 5, 300]))
        edits.append(
            (
                start,
                end,
                "".join(
                    rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 0, 1, 1, 3, 400]))
                ),
            )
        )
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return edits, text


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        max_size=6,
    )
)
def test_segment_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [get_token_ids(name, text) for text in texts]


def test_segment_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(segmenting, "_REMEMBERED_SEGMENTS", 5)
    for seed in range(3):
        text = " ".join(generate_words(random.Random(seed), 900))
        ids, _ = encoder(TOKENIZERS[0]).encode(pa.array([text]))
        assert ids.tolist() == get_token_ids(TOKENIZERS[0], text)


def test_rejects_tokenizer_that_adds_prefix_space():
    unsupported_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZERS[0]))
    unsupported_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    with pytest.raises(ValueError, match="across"):
        SegmentEncoder(unsupported_tokenizer.to_str())


@pytest.mark.parametrize("name", TOKENIZERS)
def test_saved_token_trees_stay_exact_across_edit_rounds(spark, tmp_path, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 9, 200, 900])))
        for _ in range(300)
    ]
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts), 2), resolve_tokenizer_path(name)
    )
    for edit_round in range(3):
        edits, texts = zip(*(generate_random_edits(rng, text) for text in texts))
        edits_df = create_local_dataframe(
            spark, enumerate(edits), f"doc_id long, edits {EDITS_SCHEMA}"
        )
        joined_df = counts_df.join(edits_df, "doc_id")
        path = str(tmp_path / str(edit_round))
        apply_edits(joined_df, resolve_tokenizer_path(name)).drop(
            "edits"
        ).write.parquet(path)
        counts_df = spark.read.parquet(path)
        for doc_id, row in collect_by_doc_id(counts_df).items():
            assert (row.text, row.n_tokens) == (
                texts[doc_id],
                len(get_token_ids(name, texts[doc_id])),
            )
            sums = np.array(row.token_tree)
            assert sums[0, 1] == len(row.text)
            assert (
                sums[:, 1 : sums.shape[1] // 2] == sums[:, 2::2] + sums[:, 3::2]
            ).all()


def test_editing_long_text_reencodes_only_nearby_segments(spark):
    name = TOKENIZERS[0]
    text = " ".join(generate_words(random.Random(1), 100_000))
    edits = [(250_000, 250_004, " new words")]
    docs_df = create_local_dataframe(
        spark, [(text, edits)], f"text string, edits {EDITS_SCHEMA}"
    )
    row = apply_edits(
        count_tokens(docs_df, resolve_tokenizer_path(name)),
        resolve_tokenizer_path(name),
    ).first()
    assert (
        row.n_tokens == len(get_token_ids(name, row.text)) and 0 < row.n_reencoded < 300
    )


def test_handles_edge_case_rows_and_edits(spark):
    cases = [(text, None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (None, [(0, 0, "x")], None),
        ("", [(0, 0, "a"), (0, 0, "b")], "ab"),
        ("abcdef", [], "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (4, 5, None)], "abcdf"),
        ("abcdef", [(2, 5, "Y"), (1, 3, "X")], "aXYf"),
        ("abcdef", [(-4, 1, ""), (4, 2, "X"), (50, 99, "!")], "bcdXef!"),
    ]
    path = resolve_tokenizer_path(TOKENIZERS[0])
    docs_df = create_local_dataframe(
        spark, cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    ).coalesce(2)
    edited_df = apply_edits(
        count_tokens(with_conflicting_columns(docs_df, "n_tokens", "edited"), path),
        path,
    )
    actual = [(row.text, row.n_tokens, row.edited) for row in edited_df.collect()]
    assert actual == [
        (text, len(get_token_ids(TOKENIZERS[0], text)), "mine") for _, _, text in cases
    ]
    assert apply_edits(count_tokens(docs_df.limit(0), path), path).collect() == []
