"""Encode the 18 predictors as one sparse vector per row, without a shuffle.

Each category and code becomes a term tagged with its feature. Counting a row's terms against the
layout performs one-hot encoding, code counting and vector assembly in one step. Unlike a
`OneHotEncoder` and `VectorAssembler` pipeline, this tolerates negative and unseen categories.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_repeat,
    col,
    concat,
    expr,
    from_json,
    lit,
    map_from_arrays,
    replace,
    size,
    split,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from bedspan.functions.categories import feature_category
from bedspan.functions.codes import normalize_code_list, tokens
from bedspan.functions.vectors import nonzero_entries, format_sparse_vector
from bedspan.operators.cleaning import unpivot_categories
from bedspan.operators.layout import (
    MAX_SLOTS,
    MEASURE_WIDTHS,
    FeatureLayout,
    one_hot_width_aggregates,
)
from bedspan.schema import (
    CATEGORY_FEATURES,
    CODE_LISTS,
    FEATURES,
    INTEGER_CODED_FEATURES,
)

# Tags are kept short because every term of every row is copied and hashed.
_FEATURE_TAGS = {feature: f"{index}=" for index, feature in enumerate(FEATURES)}


def encode(stays: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add `features`, a sparse `pyspark.ml` vector. Terms missing from the layout are ignored."""
    if layout.width > MAX_SLOTS:
        return _encode_by_offsets(stays, layout)
    return count_terms(stays.withColumn("terms", tagged_terms()), layout.slots).drop(
        "terms"
    )


def encode_hashed(stays: DataFrame, width: int) -> DataFrame:
    """Add `features` using feature hashing, for when a layout cannot be fitted in advance."""
    hasher = HashingTF(numFeatures=width, inputCol="terms", outputCol="features")
    terms = remove_bare_tags(tagged_terms())
    return hasher.transform(stays.withColumn("terms", terms)).drop("terms")


def vector_width(df: DataFrame) -> int:
    """Return the size of the `features` vector from its column metadata."""
    return df.schema["features"].metadata["ml_attr"]["num_attrs"]


def format_features_as_text(df: DataFrame) -> DataFrame:
    """Format the `features` vector as text and add its size as `n_features`."""
    return df.withColumns(
        {"n_features": lit(vector_width(df)), "features": format_sparse_vector()}
    )


def unknown_token_count(layout: FeatureLayout) -> Column:
    """Count the out-of-vocabulary code occurrences in an encoded row."""
    first_code_slot = layout.without(CODE_LISTS).width
    code_entries = F.filter(
        nonzero_entries(), lambda entry: entry.slot >= first_code_slot
    )
    n_known = aggregate(code_entries, lit(0), lambda acc, entry: acc + entry.amount)
    return size(concat(*map(tokens, CODE_LISTS))) - n_known


def one_hot_rows(stays: DataFrame, key_col: str) -> DataFrame:
    """Return the `category`, one-hot `width` and `hot_slot` per stay and categorical feature."""
    widths = {name: lit(width) for name, width in MEASURE_WIDTHS.items()}
    widths |= dict(zip(INTEGER_CODED_FEATURES, one_hot_width_aggregates()))
    width_by_feature = map_from_arrays(lit(list(widths)), array(*widths.values()))
    return (
        unpivot_categories(stays, [key_col])
        .withColumn("width", stays.agg(width_by_feature).scalar()[col("feature")])
        .withColumn(
            "hot_slot", expr("if(category >= 0 AND category < width, category, NULL)")
        )
    )


def tagged_terms(features: Sequence[str] = FEATURES) -> Column:
    """Build a row's array of tagged terms. Empty list items leave bare tags, which match no slot.

    Filtering those out with a lambda would disable code generation for the whole expression.
    """
    parts = []
    for feature in features:
        tag = _FEATURE_TAGS[feature]
        parts.append(lit(f",{tag}" if parts else tag))
        if feature in CODE_LISTS:
            parts.append(
                replace(normalize_code_list(feature), lit(","), lit(f",{tag}"))
            )
        else:
            parts.append(feature_category(feature).cast("string"))
    return split(concat(*parts), ",")


def remove_bare_tags(terms: Column) -> Column:
    """Remove the bare tags that `tagged_terms` produces for empty code list items."""
    return reduce(array_remove, [_FEATURE_TAGS[name] for name in CODE_LISTS], terms)


def count_terms(df: DataFrame, slots: Sequence[tuple[str, str]]) -> DataFrame:
    """Add `features`, the count of each (feature, term) of `slots` in a row's tagged `terms`.

    The vocabulary is sent to the JVM as one comma-separated string, so terms must not contain
    commas. `CountVectorizerModel.from_vocabulary` would take seconds to send them one by one.
    """
    jvm = df.sparkSession._jvm
    joined_terms = ",".join(_FEATURE_TAGS[feature] + term for feature, term in slots)
    vocabulary = jvm.java.util.regex.Pattern.compile(",").split(joined_terms)
    vectorizer = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    encoded = vectorizer.setInputCol("terms").setOutputCol("features").transform(df)
    return with_width_metadata(encoded, len(slots))


def with_width_metadata(df: DataFrame, width: int) -> DataFrame:
    """Keep only the vector size in the `features` metadata, since all downstream plans carry it."""
    return df.withMetadata("features", {"ml_attr": {"num_attrs": width}})


def _encode_by_offsets(stays: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Encode by block offset, a slower fallback when an outlier makes a block too wide to list."""
    code_layout = layout.without(CATEGORY_FEATURES)
    first_code_slot = layout.width - code_layout.width
    spans = [(feature_category(name), layout.span(name)) for name in CATEGORY_FEATURES]
    hot_slots = [
        when(category.between(0, len(span) - 1), category + span.start)
        for category, span in spans
    ]
    hot_slots = array_compact(array(*hot_slots))
    code_vector = unwrap_udt("features")
    indices = concat(
        hot_slots,
        transform(code_vector["indices"], lambda slot: slot + first_code_slot),
    )
    values = concat(array_repeat(lit(1.0), size(hot_slots)), code_vector["values"])
    vector = code_vector.withField("size", lit(layout.width).cast("int"))
    vector = (
        vector.withField("indices", indices).withField("values", values).alias("vector")
    )
    # Parsing is the only way to build a VectorUDT from its fields in Spark SQL.
    parsed = from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))
    encoded = count_terms(
        stays.withColumn("terms", tagged_terms(CODE_LISTS)), code_layout.slots
    )
    return with_width_metadata(
        encoded.withColumn("features", parsed["vector"]).drop("terms"), layout.width
    )
