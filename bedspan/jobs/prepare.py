"""Build a table of feature vectors and labels from export files, for use with any classifier."""

from pyspark.sql import DataFrame, SparkSession

from bedspan.operators.cleaning import impute, label_valid_stays
from bedspan.operators.encoding import encode
from bedspan.operators.layout import FeatureLayout, fit_layout
from bedspan.operators.reuse import cached
from bedspan.schema import VOCABULARY_SIZE
from bedspan.sources import exports
from bedspan.sources.store import ResultTable


class TrainingTable:
    """A Parquet table of `id`, `label` and sparse `features`, stored with its feature layout."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = ResultTable(spark, path)

    def prepare(self, export_dir: str, vocab_size: int = VOCABULARY_SIZE) -> None:
        """Encode the valid stays in the export files and overwrite the table.

        If the write fails, readers still see the previous vectors and layout.
        """
        with cached(
            impute(label_valid_stays(exports.read_stays(self._spark, export_dir)))
        ) as stays:
            layout = fit_layout(stays, vocab_size)
            vectors = encode(stays, layout).select("id", "label", "features")
            self._table.replace(vectors, layout=layout.to_table(self._spark))

    def vectors(self) -> DataFrame:
        """Return the rows written by the last successful run."""
        return self._table.read()

    def layout(self) -> FeatureLayout:
        """Return the feature widths and vocabularies used to encode `vectors`."""
        return FeatureLayout.from_table(self._table.read(beside="layout"))
