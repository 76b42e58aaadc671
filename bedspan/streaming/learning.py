"""Incremental vocabulary and classifier updates from a stream of completed stays."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from bedspan.models.linear import RangeModel
from bedspan.models.svm import SMALL_SAMPLE_SETTING, fit_svm
from bedspan.models.validation import validate
from bedspan.operators.cleaning import label_valid_stays
from bedspan.operators.encoding import encode_hashed
from bedspan.operators.reuse import cached_on_disk
from bedspan.operators.small import collect_bounded, create_local_dataframe
from bedspan.operators.vocabulary import TOKEN_KEY, count_tokens, select_top_tokens
from bedspan.schema import RANGES, VOCABULARY_SIZE
from bedspan.sources.store import BatchTable
from bedspan.streaming.runner import start_foreach_batch

N_HASH_SLOTS = 1 << 15


class StreamingVocabulary:
    """Maintains token counts in streaming state and writes the vocabularies after each batch.

    Counts never decrease, so a token can only enter a vocabulary in a batch that contains it. The
    only candidates are therefore the previous vocabulary and the current batch's tokens.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vocab_size: int = VOCABULARY_SIZE
    ):
        schema = "list_name string, token string, token_index int, n_occurrences long"
        self._folder = folder
        self._vocab_size = vocab_size
        self._table = BatchTable(spark, f"{folder}/vocabulary", schema)

    def start(
        self, stays: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the vocabularies from the `stays` stream."""
        return start_foreach_batch(
            count_tokens(label_valid_stays(stays)),
            self._store,
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the five vocabularies as of the latest committed batch."""
        return self._table.read_latest()

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        candidates = (
            updated_counts.unionByName(
                self._table.read_latest(before=batch_id).drop("token_index")
            )
            .groupBy(*TOKEN_KEY)
            .agg(F.max("n_occurrences").alias("n_occurrences"))
        )
        self._table.commit(select_top_tokens(candidates, self._vocab_size), batch_id)


class OnlineSvm:
    """Online SVM with prequential (test-then-train) evaluation on each batch of stays.

    Feature hashing keeps the layout fixed as new codes appear. A separate SVM is fitted to each
    batch, and the classifier is their average weighted by row count (Mann et al. 2009), so earlier
    stays are never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._columns = (
            "batch_id long, n_rows long, n_trained_before long, n_correct long, n_majority long,"
            " label_counts array<long>, weights array<array<double>>"
        )
        self._table = BatchTable(spark, f"{folder}/models", self._columns)

    def start(
        self, stays: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start training on the `stays` stream."""
        return start_foreach_batch(
            label_valid_stays(stays), self._learn, self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the per-batch accuracy of the pre-update model and its majority-class baseline.

        Both are null until the model has seen training data.
        """
        return self._table.read_all().select(
            "batch_id",
            "n_rows",
            "n_trained_before",
            "n_correct",
            try_divide("n_correct", "n_rows").alias("accuracy"),
            try_divide("n_majority", "n_rows").alias("majority_accuracy"),
        )

    def model(self, before: int | None = None) -> RangeModel:
        """Return the latest model. It expects `features` from `encode_hashed` with `N_HASH_SLOTS`."""
        model_df = self._table.read_latest(before).select("weights", "label_counts")
        for weights, label_counts in collect_bounded(
            model_df, 1, "models of one batch"
        ):
            return RangeModel(np.array(weights), np.array(label_counts))
        return RangeModel(
            np.zeros((len(RANGES), N_HASH_SLOTS + 1)), np.zeros(len(RANGES), int)
        )

    def _learn(self, stays: DataFrame, batch_id: int) -> None:
        prev_model = self.model(before=batch_id)
        vectors = encode_hashed(stays, N_HASH_SLOTS).select("label", "features")
        with cached_on_disk(vectors) as cached_vectors:
            (metrics,) = validate(cached_vectors, [prev_model])
            batch_model = fit_svm(cached_vectors, *SMALL_SAMPLE_SETTING)
        batch_fraction = batch_model.n_train / max(
            prev_model.n_train + batch_model.n_train, 1
        )
        weights = (
            1 - batch_fraction
        ) * prev_model.weights + batch_fraction * batch_model.weights
        n_majority = int(batch_model.label_counts[prev_model.label_counts.argmax()])
        correct_counts = (
            (metrics.n_correct, n_majority) if prev_model.n_train else (None, None)
        )
        model_state = (
            prev_model.label_counts + batch_model.label_counts
        ).tolist(), list(weights)
        row = (
            batch_id,
            metrics.n_rows,
            prev_model.n_train,
            *correct_counts,
            *model_state,
        )
        self._table.commit(
            create_local_dataframe(self._spark, [row], self._columns), batch_id
        )
