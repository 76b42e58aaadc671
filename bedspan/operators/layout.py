"""The feature layout, which maps each slot of the feature vector to a category or code."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence

from bedspan.functions.categories import feature_category
from bedspan.operators.small import collect_bounded, create_local_dataframe
from bedspan.operators.vocabulary import TOKEN_KEY, count_tokens, select_top_tokens
from bedspan.schema import (
    CATEGORY_FEATURES,
    CODE_LISTS,
    FEATURES,
    MEASURE_CUTS,
    INTEGER_CODED_FEATURES,
    VOCABULARY_SIZE,
)

# Maximum number of slots to enumerate or assign weights to, since these are sent to every task.
MAX_SLOTS = 1_000_000
LAYOUT_SCHEMA = "slot int, feature string, term string"

# A measure has len(cuts) + 1 buckets plus one for missing values; the last bucket gets no slot.
MEASURE_WIDTHS = {measure: len(cuts) + 1 for measure, cuts in MEASURE_CUTS.items()}

_TERM_COLUMNS = ("feature", "place", "term")


@dataclass(frozen=True)
class FeatureLayout:
    """One block of slots per non-empty feature: one-hot blocks first, then the vocabularies.

    One-hot blocks are stored as a `range` of categories, so they use constant memory at any width.
    """

    blocks: Mapping[str, range | tuple[str, ...]]

    @classmethod
    def build(
        cls, widths: Mapping[str, int], vocabularies: Mapping[str, Sequence[str]]
    ) -> Self:
        """Build a layout from measures, fitted widths and ranked vocabularies; omit other features."""
        widths = {**widths, **MEASURE_WIDTHS}
        blocks = {name: range(widths.get(name, 0)) for name in CATEGORY_FEATURES}
        blocks |= {name: tuple(vocabularies.get(name, ())) for name in CODE_LISTS}
        return cls({name: block for name, block in blocks.items() if block})

    @classmethod
    def from_terms(cls, terms: DataFrame) -> Self:
        """Build a layout from `union_terms` output. Each one-hot width is the maximum category."""
        term_rows = collect_bounded(
            terms.select(*_TERM_COLUMNS), MAX_SLOTS, "learned terms"
        )
        return cls.build(*_widths_and_vocabularies(term_rows))

    @classmethod
    def from_slots(cls, slots: Iterable[Sequence[str]]) -> Self:
        """Rebuild a fitted layout from its (feature, term) `slots`."""
        terms = defaultdict(list)
        for feature, term in slots:
            terms[feature].append(term)
        widths = {name: len(terms[name]) for name in INTEGER_CODED_FEATURES}
        return cls.build(widths, terms)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Rebuild a layout from the output of `to_table`."""
        rows = collect_bounded(
            table.select("slot", "feature", "term"), MAX_SLOTS, "slots"
        )
        return cls.from_slots(feature_term for _, *feature_term in sorted(rows))

    @classmethod
    def covering(cls, layouts: Collection[Self]) -> Self:
        """Merge `layouts` into one layout with a slot for each of their terms."""
        blocks = {}
        for name in FEATURES:
            if feature_blocks := [
                layout.blocks[name] for layout in layouts if name in layout.blocks
            ]:
                is_code_list = name in CODE_LISTS
                blocks[name] = (
                    tuple(dict.fromkeys(chain(*feature_blocks)))
                    if is_code_list
                    else max(feature_blocks, key=len)
                )
        return cls(blocks)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `slot`, with its `feature` and `term`."""
        code_rows = [
            (slot, name, term)
            for name in CODE_LISTS
            for slot, term in zip(self.span(name), self.blocks.get(name, ()))
        ]
        when_clauses = " ".join(
            f"WHEN id < {self.span(name).stop} THEN ('{name}', id - {self.span(name).start})"
            for name in CATEGORY_FEATURES
        )
        categories = spark.range(self.without(CODE_LISTS).width).selectExpr(
            "int(id)", f"CASE {when_clauses} END AS meaning"
        )
        categories = categories.selectExpr("id", "meaning.col1", "string(meaning.col2)")
        return create_local_dataframe(spark, code_rows, LAYOUT_SCHEMA).union(categories)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(map(len, self.blocks.values()))

    @cached_property
    def slots(self) -> tuple[tuple[str, str], ...]:
        """The (feature, term) of every slot. Raises `ValueError` if the width exceeds `MAX_SLOTS`."""
        if self.width > MAX_SLOTS:
            widths = {name: len(block) for name, block in self.blocks.items()}
            raise ValueError(
                f"the feature vector has more than {MAX_SLOTS} slots; check the widths {widths}"
                " for values outside the coding, or lower the vocabulary size"
            )
        return tuple(
            (name, str(term)) for name, block in self.blocks.items() for term in block
        )

    def span(self, feature: str) -> range:
        """Return the range of slot indices for a feature."""
        start = self.without(FEATURES[FEATURES.index(feature) :]).width
        return range(start, start + len(self.blocks.get(feature, ())))

    def without(self, features: Collection[str]) -> Self:
        """Return a copy of this layout without the given features."""
        return type(self)(
            {name: block for name, block in self.blocks.items() if name not in features}
        )

    def truncated(self, vocab_size: int) -> Self:
        """Return a copy with truncated vocabularies, as if fitted with the smaller `vocab_size`."""
        top_terms = {
            name: self.blocks[name][:vocab_size]
            for name in CODE_LISTS
            if name in self.blocks
        }
        return type(self)({**self.blocks, **top_terms})


def one_hot_width_aggregates() -> list[Column]:
    """Return aggregates for the data-dependent one-hot widths: the maximum category, at least 0."""
    return [
        greatest(F.max(feature_category(name)), lit(0)).alias(name)
        for name in INTEGER_CODED_FEATURES
    ]


def fit_layout(stays: DataFrame, vocab_size: int = VOCABULARY_SIZE) -> FeatureLayout:
    """Fit the one-hot widths and all five vocabularies in one query."""
    widths = stays.agg(*one_hot_width_aggregates()).unpivot(
        [], None, "feature", "category"
    )
    vocabularies = select_top_tokens(count_tokens(stays), vocab_size)
    return FeatureLayout.from_terms(union_terms(widths, vocabularies))


def fit_cumulative_layouts(
    stays: DataFrame,
    first_edition_col: str,
    n_editions: int,
    vocab_size: int = VOCABULARY_SIZE,
) -> list[FeatureLayout]:
    """Fit one layout per expanding training window (edition), counting each stay only once.

    Edition `e` (zero-based) is fitted on the stays whose `first_edition_col` is at most `e`.
    """
    stays = stays.where(col(first_edition_col) < n_editions)
    editions = explode(sequence(col(first_edition_col), lit(n_editions - 1)))
    widths = (
        stays.groupBy(first_edition_col)
        .agg(*one_hot_width_aggregates())
        .withColumn("edition", editions)
        .groupBy("edition")
        .agg(*[F.max(name).alias(name) for name in INTEGER_CODED_FEATURES])
        .unpivot("edition", None, "feature", "category")
    )
    counts = (
        count_tokens(stays, [first_edition_col])
        .withColumn("edition", editions)
        .groupBy("edition", *TOKEN_KEY)
        .agg(F.sum("n_occurrences").alias("n_occurrences"))
    )
    terms = union_terms(widths, select_top_tokens(counts, vocab_size, ["edition"]))
    terms_by_edition = [[] for _ in range(n_editions)]
    for edition, *term in collect_bounded(
        terms.select("edition", *_TERM_COLUMNS), MAX_SLOTS, "learned terms"
    ):
        terms_by_edition[edition].append(term)
    return [
        FeatureLayout.build(*_widths_and_vocabularies(term_rows))
        for term_rows in terms_by_edition
    ]


def union_terms(categories: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Union categories and `select_top_tokens` output as rows of `feature`, `place` and `term`.

    Additional columns are preserved and must be present in both inputs.
    """
    column_mapping = {"list_name": "feature", "token_index": "place", "token": "term"}
    return (
        categories.withColumn("term", col("category").cast("string"))
        .withColumnRenamed("category", "place")
        .unionByName(
            vocabularies.drop("n_occurrences").withColumnsRenamed(column_mapping)
        )
    )


def _widths_and_vocabularies(
    terms: Iterable[Sequence],
) -> tuple[dict[str, int], dict[str, list[str]]]:
    widths, vocabularies = {}, defaultdict(list)
    for feature, index, term in sorted(terms):
        if feature in CODE_LISTS:
            vocabularies[feature].append(term)
        else:
            widths[feature] = max(index, 0)
    return widths, vocabularies
