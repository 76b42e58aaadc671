"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators.small import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "\x00",
    "12 345 !?",
    "one",
    "One",
    "two words",
    "ÄÖ ß İ ǅ \xa0   \x85 \x1c é",
    "語言識別 😀😀 😀",
    "<|endoftext|> it's <|startoftext|>x",
    "trailing space ",
    "a" * 700,
]


def generate_words(
    rng: random.Random, n_words: int, n_syllables: int = 12
) -> list[str]:
    syllables = "ka lo mi ren tu sha ve dor pin ux el yo".split()[:n_syllables]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in (*names, "a.b c")])


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
