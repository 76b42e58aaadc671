"""Per-stage tests for the corpus pipeline, using corpus tables with injected and edge-case rows."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from bedspan.llm.tables import quality_labels, read_corpus_table
from bedspan.operators.reuse import materialize
from bedspan.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)

ORIGINAL, COPY, REWRAPPED, LEAK, QUOTING = range(10_001, 10_006)


def ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


@pytest.fixture(scope="module")
def corpus_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Write a copy of the corpus with five synthetic documents and every fourth label held out."""
    docs, labels, benchmark = (
        read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    long_docs = docs.where("n_chars > 3000").join(
        quality_labels(spark, medium_dir), "doc_id"
    )
    words = long_docs.where("is_good").orderBy("doc_id").first().text.split()
    rng = random.Random(0)
    lines = [" ".join(rng.sample(words, 80)) for _ in range(7)]
    injected_texts = {
        ORIGINAL: "\n".join(lines[:3]),
        COPY: "\n".join(lines[:3]),
        REWRAPPED: " ".join(lines[:3]) + " end",
        LEAK: "\n".join(
            [lines[3], f"{lines[4]} {' '.join(benchmark.first().text.split())}"]
        ),
        QUOTING: "\n".join([lines[5], lines[0] + ".", lines[6]]),
    }
    metadata_cols = {
        "lang": lit("en"),
        "source": lit("made up"),
        "n_chars": length("text"),
    }
    tables = {
        "documents": docs.unionByName(
            make_documents_df(spark, injected_texts.items()).withColumns(metadata_cols)
        ),
        "labels": labels.where("doc_id % 4 > 0"),
        "benchmark": benchmark,
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(table_path(output_dir, name))
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> dict:
    """Run the pipeline once and return each stage's input, plus the final output under 'packed'."""
    stage_inputs = {}

    def with_input_capture(name, stage):
        def run_stage(spark, docs, sf_dir):
            stage_inputs[name] = materialize(docs, "given")
            return stage(spark, docs, sf_dir)

        return name, run_stage

    with pytest.MonkeyPatch.context() as patch:
        stages = [with_input_capture(*pair) for pair in corpus_pipeline.STAGES]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        packed = corpus_pipeline.run(spark, corpus_dir)
    return stage_inputs | {"packed": packed}


def test_each_injected_document_is_handled_by_expected_stage(outputs):
    remaining_ids = [
        {doc_id for doc_id in ids(df) if doc_id >= ORIGINAL} for df in outputs.values()
    ]
    dropped_ids = [
        before - after for before, after in zip(remaining_ids, remaining_ids[1:])
    ]
    assert dropped_ids == [set(), {COPY}, {REWRAPPED}, {LEAK}, set()]
    quoting_doc = outputs["best_fit_packing"].where(col("doc_id") == QUOTING).first()
    assert quoting_doc.text.count("\n") == 1 and quoting_doc.n_chars == len(
        quoting_doc.text
    )


def test_classifier_is_accurate_on_held_out_labels(spark, medium_dir, outputs):
    kept_ids = ids(outputs["line_dedup"])
    held_out = quality_labels(spark, medium_dir).where("doc_id % 4 = 0").collect()
    assert sum(
        (row.doc_id in kept_ids) == row.is_good for row in held_out
    ) > 0.92 * len(held_out)


def test_packs_all_remaining_documents_and_cleans_up_intermediate_tables(
    spark, outputs
):
    *stage_inputs, packed = outputs.values()
    assert all(df.schema == stage_inputs[0].schema for df in stage_inputs)
    assert (
        ids(packed) == ids(stage_inputs[-1])
        and len(ids(packed)) > 0.6 * stage_inputs[0].count()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert not [
        *checkpoint_dir.glob("corpus-pipeline-*"),
        *checkpoint_dir.glob("jaccard-join-*"),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    long_text = " ".join(generate_words(random.Random(0), 100_000))
    rows = [
        *enumerate([long_text, *EDGE_CASE_TEXTS], 20_000),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    null_metadata_exprs = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = make_documents_df(spark, rows).selectExpr("*", *null_metadata_exprs)
    docs = with_conflicting_columns(
        docs, "row", "keep", "score", "n_removed", "component_id", "length"
    )
    result = materialize(stage(spark, docs, corpus_dir), "odd")
    assert {-1, 20_000, 20_001, 20_002} <= ids(result)
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert set(result.where("doc_id < 20003").collect()) <= set(docs.collect())
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
