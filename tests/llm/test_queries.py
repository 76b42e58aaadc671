"""Tests for the built-in corpus queries against SQL or pure Python references."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bedspan.llm import queries
from bedspan.llm.packing import ID_TYPE
from bedspan.llm.tables import CORPUS_TABLES
from bedspan.sources.tables import table_path
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_neighbours import brute_force_neighbours, recall
from tests.llm.test_pii import RULES, by_patterns
from tests.llm.test_token_counts import get_token_ids
from tests.support import assert_results_equal, get_physical_plan


@pytest.fixture(scope="module")
def docs(medium_dir) -> list[dict]:
    return pq.read_table(table_path(medium_dir, "documents")).to_pylist()


@pytest.fixture
def beside_docs(spark, medium_dir, docs):
    """Return a helper that runs a one-row-per-document query and returns (row, document) pairs."""

    def run_query(query) -> list[tuple]:
        rows = collect_by_doc_id(query(spark, medium_dir))
        assert len(rows) == len(docs)
        return [(rows[doc["doc_id"]], doc) for doc in docs]

    return run_query


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.ngram_jaccard_join, queries.NGRAM_JACCARD_JOIN_SQL),
        (queries.benchmark_decontamination, queries.BENCHMARK_DECONTAMINATION_SQL),
    ],
    ids=["join", "decontamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        for name in CORPUS_TABLES:
            conn.read_parquet(table_path(medium_dir, name)).create(name)
        assert_results_equal(
            query(spark, medium_dir), pa.table(conn.sql(statement).arrow())
        )


def test_line_dedup_removes_duplicates_without_python_udfs(spark, medium_dir, docs):
    result = queries.line_dedup(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    before = {line for doc in docs for line in doc["text"].split("\n") if line.strip()}
    after = [
        line
        for row in result.collect()
        for line in row.text.split("\n")
        if line.strip()
    ]
    assert len(after) == len(set(after) & before) > 0.98 * len(before)


def test_language_id_is_accurate_on_held_out_documents(beside_docs):
    pairs = beside_docs(queries.language_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )


def test_nearest_neighbours_has_high_recall(spark, medium_dir):
    table = pq.read_table(table_path(medium_dir, "embeddings")).sort_by("vec_id")
    vectors = np.stack(table["embedding"].to_numpy())
    actual = list(map(tuple, queries.nearest_neighbours(spark, medium_dir).collect()))
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert len(actual) == len(expected) and recall(actual, expected) > 0.93


def test_masking_retokenizes_only_a_small_fraction_of_text(beside_docs):
    pairs = beside_docs(queries.token_counts)
    for row, doc in pairs:
        assert row.n_tokens == len(
            get_token_ids(queries.COUNTING_TOKENIZER, doc["text"])
        )
        assert row.n_edits or (row.n_tokens_masked, row.n_reencoded) == (
            row.n_tokens,
            0,
        )
    edited = np.array(
        [(row.n_reencoded, len(doc["text"])) for row, doc in pairs if row.n_edits]
    )
    assert 0 < edited[:, 0].sum() < 0.2 * edited[:, 1].sum()


def test_pii_counts_and_span_hashes_match_reference(beside_docs):
    for row, doc in beside_docs(queries.personal_data):
        spans = by_patterns(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.spans.startswith(serialized_spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in RULES
        )


def test_sharding_reports_sizes_and_checksums(beside_docs):
    for row, doc in beside_docs(queries.sharding):
        text_bytes = doc["text"].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row.shard in range(40) and row.grown_shard in (row.shard, 40)


def test_packing_plan_is_complete_and_near_optimal(spark, medium_dir, docs):
    plan = queries.best_fit_packing(spark, medium_dir).toPandas()
    expected = []
    for doc in docs:
        ids = np.array(
            [*get_token_ids(queries.PACKING_TOKENIZER, doc["text"]), 1], ID_TYPE
        )
        for index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                [doc["doc_id"], index, 4096 * index, len(piece), zlib.crc32(piece)]
            )
    assert sorted(plan.iloc[:, :5].to_numpy().tolist()) == sorted(expected)
    ordered = plan.sort_values("offset")
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == ordered.offset + ordered.length
    ).all() and end_offsets.max() <= 4096
    assert plan.sequence_id.nunique() <= plan.length.sum() // 4096 + 2
