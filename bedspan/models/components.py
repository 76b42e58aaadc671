"""Principal component analysis (PCA) of high-dimensional sparse feature vectors."""

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bedspan.models.linear import model_width
from bedspan.operators.encoding import encode
from bedspan.operators.layout import LAYOUT_SCHEMA, FeatureLayout
from bedspan.operators.reuse import cached, stored_meanwhile
from bedspan.operators.small import create_local_dataframe
from bedspan.operators.tasks import partition_with_bounded_size

N_COMPONENTS = 10

# Scale of the constant feature relative to the mean vector's norm. Error shrinks with its square.
_CONSTANT_SCALE = 1000


def principal_components(
    stays: DataFrame, layout: FeatureLayout, n_components: int = N_COMPONENTS
) -> DataFrame:
    """Return the `loading` per `component` and slot, with the component's `explained_variance`."""
    with stored_meanwhile(encode(stays, layout).select("features")) as vectors:
        n_rows = vectors.count()
        components = (
            zip(*_compute_top_components(vectors, n_rows, n_components))
            if n_rows > 1
            else ()
        )
    rows = [
        (component, slot, *layout.slots[slot], loading, variance)
        for component, (variance, loadings) in enumerate(components, 1)
        for slot, loading in enumerate(loadings)
    ]
    schema = (
        f"component int, {LAYOUT_SCHEMA}, loading double, explained_variance double"
    )
    return create_local_dataframe(stays.sparkSession, rows, schema)


def _compute_top_components(
    vectors: DataFrame, n_rows: int, k: int
) -> tuple[list, list]:
    """Return the top `k` variances and their directions, using Spark's sparse truncated SVD.

    `PCA` would aggregate a dense Gram matrix in every task, and mean-centring would densify the
    rows. Instead, a large constant feature is appended to every row. The first singular vector
    then absorbs the mean, and the remaining ones are those of the centred data.
    """
    width = model_width(vectors)
    mean = vectors.agg(Summarizer.mean(col("features"))).first()[0]
    constant = lit(_CONSTANT_SCALE * (1 + float(mean.norm(2))))
    assembler = VectorAssembler(
        inputCols=["features", "constant"], outputCol="extended"
    )
    augmented_df = assembler.transform(vectors.withColumn("constant", constant)).select(
        "extended"
    )
    with cached(
        partition_with_bounded_size(
            MLUtils.convertVectorColumnsFromML(augmented_df), n_rows
        )
    ) as matrix_df:
        svd = RowMatrix(matrix_df, n_rows, width + 1).computeSVD(
            min(k, width, n_rows - 1) + 1
        )
    components = svd.V.toArray()[:width, 1:]
    # For rank-deficient data, the remaining components are arbitrary and have zero variance.
    directions = np.linalg.qr(np.hstack([components, np.eye(width, k)])[:, :k]).Q.T
    variances = np.pad(
        svd.s.toArray()[1:] ** 2 / (n_rows - 1), (0, k - components.shape[1])
    )
    dominant_loadings = np.take_along_axis(
        directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1
    )
    return variances.tolist(), (directions * np.sign(dominant_loadings)).tolist()
