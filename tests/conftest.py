import os

import pytest
from pyspark.sql import SparkSession

from bedspan.operators.encoding import encode
from bedspan.operators.layout import fit_layout
from bedspan.operators.reuse import materialize
from bedspan.plans import inputs
from bedspan.session import build_session
from tests import samples
from tests.support import (
    LearnableDataset,
    to_pandas_by_record_id,
    to_dense_matrix,
    write_tables,
)

JVM_OPTIONS = "-Xms2g -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with a large UTC offset and DST to expose any reliance on local time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset with about 1,000 stays."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with over 10,000 stays, enough to assert on model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case tables in which nearly every row has a data quality issue."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory) -> str:
    """Dataset in which only the admissions, scorecards and hospitals tables have rows."""
    tables = samples.make_edge_case_tables()
    populated_tables = {
        name: tables[name] for name in ("admissions", "scorecards", "hospitals")
    }
    return write_tables(tmp_path_factory.mktemp("barren"), **populated_tables)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    """Edge-case tables with synthetic stays whose range is predictable from their features."""
    tables = samples.make_edge_case_tables() | {
        "stays": samples.generate_learnable_stays(900)
    }
    return write_tables(tmp_path_factory.mktemp("learnable"), **tables)


@pytest.fixture(scope="session")
def learnable(spark, learnable_dir) -> LearnableDataset:
    """The learnable stays at each preprocessing stage."""
    stays = inputs.read_stays_with_splits(spark, learnable_dir)
    layout = fit_layout(stays)
    vectors = materialize(encode(stays, layout), "vectors")
    return LearnableDataset(
        stays, layout, vectors, to_pandas_by_record_id(stays), to_dense_matrix(vectors)
    )


@pytest.fixture
def settings(spark):
    """Override Spark settings for one test and restore them on teardown."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
