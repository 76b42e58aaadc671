"""Predefined queries over the corpus tables in a data directory, with production settings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from bedspan.llm.decontamination import find_benchmark_matches
from bedspan.llm.jaccard import JaccardJoin
from bedspan.llm.language import fit_language_filter
from bedspan.llm.line_dedup import drop_repeated_lines
from bedspan.llm.neighbours import NeighbourSearch
from bedspan.llm.packing import tokenize_and_chunk, pack_pieces
from bedspan.llm.pii import detect_pii, masking_edits, pii_spans
from bedspan.llm.quality import CoTraining
from bedspan.llm.sharding import ShardTree, assign_shards
from bedspan.llm.tables import quality_labels, read_corpus_table, read_documents
from bedspan.llm.token_counts import apply_edits, token_count
from bedspan.llm.tokenizer import resolve_tokenizer_path
from bedspan.operators.reuse import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
# Shorter lines can differ by a single word by chance, without being near-duplicates.
WORD_EDIT_FROM = 8
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
COUNTED_KINDS = ("email", "ip", "card", "phone")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    return JaccardJoin().components(read_documents(spark, data_dir))


def _words_sql(pattern: str) -> str:
    lowercase_sql = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE words AS (SELECT doc_id, {_words_sql(r"[^\x20\x09-\x0D]+")} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line to within one character or word edit."""
    docs = read_documents(spark, data_dir)
    deduplicated = drop_repeated_lines(docs, word_edit_from=WORD_EDIT_FROM)
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = fit_language_filter(docs.where("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=20).search(vectors, vectors.where(col("vec_id") % 20 == 0))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII masking."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    # Compute the token count and PII spans in one projection so they share a Python worker.
    with_edits = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        token_count(spark, "text", tokenizer_path).alias("before"),
        masking_edits(pii_spans("text")).alias("edits"),
    )
    text_to_edit = when(size("edits") > 0, col("text"))
    token_trees = materialize(
        with_edits.withColumn("text", text_to_edit), "token-trees"
    )
    return apply_edits(token_trees.select("*", "before.*"), tokenizer_path).select(
        "doc_id",
        "before.n_tokens",
        size("edits").cast("long").alias("n_edits"),
        col("n_tokens").alias("n_tokens_masked"),
        "n_reencoded",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest for `COUNTED_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ],
        sha2(serialize_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each document is suitable for training: high quality, not toxic."""
    docs = read_documents(spark, data_dir)
    scored = CoTraining().fit(docs, quality_labels(spark, data_dir)).score(docs)
    return scored.select("doc_id", "text_score", "page_score", "score", "keep")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id, and report its shard after adding a 41st."""
    tree = ShardTree.regular(N_SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(records, tree).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        tree.grown().shard_of(col("doc_id")).alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into 4096-token sequences, with a checksum per chunk."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = read_documents(spark, data_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark: matched words and benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce("longest_match.length", lit(0)).alias("longest_words"),
        col("longest_match.start").alias("longest_start"),
        col("longest_match.item_id").alias("longest_item_id"),
    )


_ALPHANUMERIC_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n
    FROM benchmark WHERE n > 0
),
item_windows AS (
    SELECT item_id,
        unnest([{{j: j, run: w[j + 1 : j + n]}} FOR j IN range(len(w) - n + 1)], max_depth := 2)
    FROM items
),
doc_windows AS (
    SELECT doc_id, n,
        unnest([{{i: i, run: w[i + 1 : i + n]}} FOR i IN range(len(w) - n + 1)], max_depth := 2)
    FROM docs, (SELECT DISTINCT n FROM items)
),
found AS (SELECT DISTINCT doc_id, item_id, n, i, j FROM doc_windows JOIN item_windows USING (run)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT *, unnest(range(i, i + n)) AS word FROM found) GROUP BY doc_id
),
matches AS (
    SELECT doc_id, item_id, min(i) AS start, max(i + n) - min(i) AS length
    FROM (
        SELECT *, i - row_number() OVER (PARTITION BY doc_id, item_id, i - j ORDER BY i) AS chain
        FROM found
    ) GROUP BY doc_id, item_id, i - j, chain
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated,
    coalesce(length, 0) AS longest_words, start AS longest_start, item_id AS longest_item_id
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN (
    SELECT DISTINCT ON (doc_id) * FROM matches ORDER BY length DESC, start, item_id
) USING (doc_id)
"""
