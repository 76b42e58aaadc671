"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns, so nulls and extra columns pass through regardless of column name.
Line deduplication drops rows with a null doc_id, and near-duplicate removal collapses rows with the
same doc_id. Null and empty texts are kept unless the classifier rejects them. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from bedspan.llm.decontamination import decontaminate
from bedspan.llm.jaccard import JaccardJoin
from bedspan.llm.line_dedup import drop_repeated_lines
from bedspan.llm.packing import tokenize_and_chunk, pack_pieces
from bedspan.llm.quality import CoTraining
from bedspan.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    WORD_EDIT_FROM,
)
from bedspan.llm.tables import quality_labels, read_corpus_table, read_documents
from bedspan.llm.tokenizer import resolve_tokenizer_path
from bedspan.llm.workspace import Workspace
from bedspan.operators.reuse import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a classifier on the documents and labels, then drop low-quality or toxic documents."""
    trainer = CoTraining()
    model = trainer.fit(docs, quality_labels(spark, sf_dir))
    scored = model.score(
        docs.select("text", *trainer.metadata, struct("*").alias("row"))
    )
    return scored.where("keep").select("row.*")


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that lose all their lines, and update `n_chars`."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduplicated = drop_repeated_lines(nested_docs, word_edit_from=WORD_EDIT_FROM)
    deduplicated = deduplicated.where("n_removed = 0 OR n_removed < n_lines")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated = deduplicated.select(
        "text", col("row").withField("n_chars", n_chars).alias("row")
    )
    return updated.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, sequence and offset."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("ngram_jaccard_join", deduplicate_documents),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, packing_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "packed-corpus")
