"""Word2Vec code embeddings, where codes that occur in similar contexts get similar vectors."""

import math

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    count,
    explode,
    lit,
    size,
    transform,
)

from bedspan.functions.codes import tokens
from bedspan.functions.draws import SEED
from bedspan.operators.reuse import stored_meanwhile
from bedspan.operators.tasks import get_fit_partition_count
from bedspan.schema import CODE_LISTS, NO_CODE

EMBEDDING_SIZE = 16
MIN_OCCURRENCES = 2
# Word2Vec broadcasts all vectors. A larger vocabulary raises an error and is never truncated.
MAX_CODES = 2_000_000

# Code order within a stay carries little meaning, so the window spans a typical stay.
_WINDOW_SIZE = 20
# Small datasets train for multiple epochs, until roughly this many codes have been processed.
_TARGET_UPDATES = 1_000_000
_MAX_EPOCHS = 50


def fit_code_embeddings(
    stays: DataFrame,
    vector_size: int = EMBEDDING_SIZE,
    least_occurrences: int = MIN_OCCURRENCES,
) -> Word2VecModel | None:
    """Fit an embedding for each '<list>=<code>' token seen at least `least_occurrences` times.

    Returns None if no token meets the threshold.
    """
    with stored_meanwhile(stays.select(_tagged_codes().alias("codes"))) as sentences:
        code_counts = (
            sentences.select(explode("codes").alias("code")).groupBy("code").count()
        )
        frequent_codes = code_counts.where(col("count") >= least_occurrences)
        n_codes, n_occurrences = frequent_codes.agg(count("*"), F.sum("count")).first()
        if n_codes == 0:
            return None
        if n_codes > MAX_CODES:
            raise ValueError(
                f"found more than {MAX_CODES} codes; raise least_occurrences"
            )
        n_cores = stays.sparkSession.sparkContext.defaultParallelism
        word2vec = Word2Vec(
            vectorSize=vector_size,
            minCount=least_occurrences,
            windowSize=_WINDOW_SIZE,
            maxIter=min(math.ceil(_TARGET_UPDATES / n_occurrences), _MAX_EPOCHS),
            numPartitions=min(n_cores, get_fit_partition_count(sentences.count())),
            seed=SEED,
            inputCol="codes",
            outputCol="embedding",
        )
        return word2vec.fit(sentences)


def with_mean_code_embedding(
    stays: DataFrame, model: Word2VecModel | None
) -> DataFrame:
    """Add each stay's `n_codes` and mean code `embedding`. Out-of-vocabulary codes count as 0."""
    codes_df = stays.withColumn("codes", _tagged_codes()).withColumn(
        "n_codes", size("codes")
    )
    if model is None:
        return codes_df.withColumn("embedding", lit([0.0] * EMBEDDING_SIZE)).drop(
            "codes"
        )
    embedded_df = model.transform(codes_df).drop("codes")
    return embedded_df.withColumn("embedding", vector_to_array("embedding"))


def _tagged_codes() -> Column:
    def tag_codes(list_name: str) -> Column:
        codes = array_remove(tokens(list_name), NO_CODE)
        return transform(codes, lambda code: concat(lit(f"{list_name}="), code))

    return concat(*map(tag_codes, CODE_LISTS))
