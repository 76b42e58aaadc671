"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
import string

import pytest
from pyspark.sql.functions import explode, lit, sequence

import corpus_pipeline
from bedspan.llm import line_dedup, queries
from bedspan.llm.line_dedup import drop_repeated_lines
from bedspan.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (n for n, pair in enumerate(zip(a, b)) if len(set(pair)) > 1),
        min(len(a), len(b)),
    )
    edit_offsets = [(1, 0), (0, 1), (1, 1)]
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def brute_force_line_dedup(rows: list[tuple], max_edits: int) -> dict:
    seen, results = [], {}
    for doc_id, text in sorted(rows):
        kept_lines, n_lines, n_removed = [], 0, 0
        for line in (text or "").split("\n"):
            is_nonblank = bool(line.strip(string.whitespace))
            is_duplicate = is_nonblank and any(
                is_within_edit_distance(line, earlier, max_edits) for earlier in seen
            )
            seen += [line] * is_nonblank
            kept_lines += [line] * (not is_duplicate)
            n_lines = n_lines + is_nonblank
            n_removed = n_removed + is_duplicate
        results[doc_id] = (doc_id, text and "\n".join(kept_lines), n_lines, n_removed)
    return results


def generate_edited_lines(seed: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    alphabet = "aab é😀\r"
    lines = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    for _ in range(12 * len(lengths)):
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                [0, len(line), len(line) // 2, 127, 128, rng.randint(0, len(line))]
            )
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [text and text[:40] for text in EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-9, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "max_edits, lengths",
    [
        (0, [0, 3, 20]),
        (1, [*range(12), 40, 127, 128, 129, 255, 256, 257, 400]),
        (2, [*range(20)]),
        (3, [6, 8, 10]),
    ],
)
def test_character_edit_dedup_matches_brute_force(spark, max_edits, lengths):
    rows = generate_edited_lines(max_edits, lengths)
    actual = collect_by_doc_id(
        drop_repeated_lines(make_documents_df(spark, rows), max_edits)
    )
    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == brute_force_line_dedup(rows, max_edits)


@pytest.mark.parametrize("max_edits, least", [(0, 2), (1, 8)])
def test_word_edit_dedup_matches_brute_force(spark, max_edits, least):
    rng = random.Random(least)
    words = ["", "a", "kalo", "kalo", "miren", "é😀", "tu\tsha"]
    variants = [rng.choices(words, k=length) for length in [*range(1, 14), 40, 41, 300]]
    for _ in range(500):
        line = rng.choice(variants)
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            replacement = rng.choices(words, k=rng.randint(0, 1))
            line = line[:pos] + replacement + line[pos + rng.randint(0, 1) :]
        variants.append(line)
    lines = [
        " ".join(line) for line in rng.sample(variants, len(variants)) if any(line)
    ]

    def is_near_duplicate(*pair: str) -> bool:
        tokenized = [line.split(" ") for line in pair]
        has_min_words = all(sum(map(bool, line)) >= least for line in tokenized)
        return is_within_edit_distance(*pair, max_edits) or (
            has_min_words and is_within_edit_distance(*tokenized, 1)
        )

    actual = collect_by_doc_id(
        drop_repeated_lines(
            make_documents_df(spark, enumerate(lines)), max_edits, least
        )
    )
    expected = [
        any(is_near_duplicate(line, other) for other in lines[:n])
        for n, line in enumerate(lines)
    ]
    assert [actual[n].n_removed for n in range(len(lines))] == expected


def test_query_and_pipeline_drop_line_with_one_word_replaced(spark, tmp_path):
    line = "the quick brown fox jumps over the lazy dog"
    docs = make_documents_df(
        spark, [(1, line), (2, line.replace("fox", "badger") + "\nnew")]
    )
    docs = docs.selectExpr(
        "*", "'en' AS lang", "'site' AS source", "length(text) AS n_chars"
    )
    docs.write.parquet(table_path(tmp_path, "documents"))
    stage_output = corpus_pipeline.deduplicate_lines(spark, docs, str(tmp_path))
    for result in (queries.line_dedup(spark, str(tmp_path)), stage_output):
        assert sorted(result.select("doc_id", "text").collect()) == [
            (1, line),
            (2, "new"),
        ]


def test_long_lines_and_long_documents_are_not_truncated(spark):
    line = "".join(random.Random(0).choices("abcdefgh ", k=600_000))
    texts = [
        line,
        line[:-9] + line[-8:],
        line[:-9] + "XY" + line[-7:],
        "again\n" * 50_000,
    ]
    texts += ["z" * 30_000, "z" * 30_001]
    actual = collect_by_doc_id(
        drop_repeated_lines(make_documents_df(spark, enumerate(texts)))
    )
    assert [actual[n].text for n in range(6)] == [
        line,
        "",
        texts[2],
        "again\n",
        texts[4],
        "",
    ]


def test_heavily_duplicated_rows_do_not_cause_join_explosion(spark):
    distinct_docs = make_documents_df(spark, [(1, "a line"), (2, "a lime\nanother")])
    docs = distinct_docs.withColumn("copy", explode(sequence(lit(1), lit(100_000))))
    counts = drop_repeated_lines(docs).groupBy("doc_id", "text").count()
    assert sorted(counts.collect()) == [(1, "a line", 100_000), (2, "another", 100_000)]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [*[(1, "first\nfirsT")] * 2, (1, "other"), (None, "new"), (2, "new\nother")]
    conflicting_cols = "line", "line_nos", "text_hash", "fields", "n_removed"
    result = drop_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows), *conflicting_cols)
    )
    assert result.columns == ["doc_id", "text", *conflicting_cols, "a.b c", "n_lines"]
    actual = sorted((row.doc_id, row.text, row.n_removed) for row in result.collect())
    assert actual == [(1, "first", 1), (1, "first", 1), (1, "other", 0), (2, "new", 1)]
    assert result.select(*conflicting_cols[:-1]).distinct().collect() == [("mine",) * 4]


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("step", ["_neighbourhood", "_word_neighbourhood"])
def test_long_lines_generate_keys_only_near_the_edit(spark, monkeypatch, step):
    make_keys = getattr(line_dedup, step)
    key_counts = []

    def make_keys_spy(*args):
        keys = make_keys(*args)
        key_counts.append(keys.count())
        return keys

    monkeypatch.setattr(line_dedup, step, make_keys_spy)
    line = " ".join(f"word{i}" for i in range(1000))
    docs = make_documents_df(
        spark, [(1, line), (2, line.replace("word700", "ward700"))]
    )
    actual = collect_by_doc_id(drop_repeated_lines(docs, word_edit_from=8))
    assert [actual[1].text, actual[2].text] == [line, ""]
    assert 0 < sum(key_counts) < 300


def test_word_split_counts_as_one_edit_at_any_line_length(spark):
    lines = []
    for n_words in range(6, 18):
        for split_pos in range(n_words):
            words = [f"{n_words}x{split_pos}y{i}" for i in range(n_words)]
            edited = [
                *words[:split_pos],
                words[split_pos].replace("x", " "),
                *words[split_pos + 1 :],
            ]
            lines += [" ".join(words), " ".join(edited)]
    actual = collect_by_doc_id(
        drop_repeated_lines(
            make_documents_df(spark, enumerate(lines)), word_edit_from=8
        )
    )
    assert [actual[n].n_removed for n in range(len(lines))] == [0, 1] * (
        len(lines) // 2
    )
