"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lower

from bedspan.operators.code_stats import sketched_distinct_codes
from bedspan.plans import inputs, profiling
from bedspan.plans import shared_sql as sql
from bedspan.schema import MEASURES
from tests.support import assert_results_equal, run_sql, write_tables

DATA_DIR_FIXTURES = ["odd_dir", "medium_dir", "one_off_dir", "barren_dir"]


@pytest.fixture(scope="module")
def one_off_dir(tmp_path_factory) -> str:
    """Write stays with a few recurring codes and far more distinct codes than a sketch can hold."""
    code_lists = [
        ",".join([f"C{int(n**0.6)}"] * 4 + [f"U{n}.{suffix}" for suffix in range(30)])
        for n in range(3000)
    ]
    stays = [
        {"stay_days": 1 + n % 300, "diag_sec": codes}
        for n, codes in enumerate(code_lists)
    ]
    return write_tables(tmp_path_factory.mktemp("one-off"), stays=stays)


def read_all_tokens(data_dir: str) -> pd.DataFrame:
    query = (
        f"WITH {sql.STAYS_CTES} SELECT hospital_id, list_name, token FROM valid_tokens"
    )
    return run_sql(data_dir, query).to_pandas()


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_decile_rank_error_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stays = inputs.read_valid_stays(spark, data_dir).toPandas()
    deciles = profiling.approx_measure_quantiles(spark, data_dir).toPandas()
    for measure in [*MEASURES, "stay_days"]:
        values = stays[measure].astype(float)
        valid = values[np.isfinite(values) & (values >= -999)]
        measure_deciles = deciles[deciles.measure == measure].sort_values("decile")
        assert measure_deciles.decile.tolist() == (
            list(range(1, 10)) if len(valid) else []
        )
        for row in measure_deciles.itertuples():
            assert row.n_known == len(valid) and (valid == row.cut_value).any()
            assert (valid < row.cut_value).sum() <= (row.decile / 10 + 0.001) * len(
                valid
            ) + 1
            assert (valid <= row.cut_value).sum() >= (row.decile / 10 - 0.001) * len(
                valid
            ) - 1


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_distinct_code_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tokens = read_all_tokens(data_dir)
    keys = ["list_name", "scope", "hospital_id"]
    scopes = [
        tokens.assign(scope="hospital"),
        tokens.assign(scope="all", hospital_id=np.nan),
    ]
    exact = (
        pd.concat(scopes).groupby(keys, dropna=False).token.agg(["count", "nunique"])
    )
    estimates = profiling.approx_distinct_codes(spark, data_dir).toPandas()
    joined = estimates.merge(exact.reset_index(), on=keys, how="outer")
    assert (joined.n_occurrences == joined["count"]).all()
    error = (joined.approx_distinct - joined["nunique"]).abs()
    assert (error <= np.maximum(3, 0.05 * joined["nunique"])).all()


def test_distinct_code_counts_ignore_duplicates_and_case(spark, one_off_dir):
    stays = inputs.read_valid_stays(spark, one_off_dir)
    duplicated = stays.union(
        stays.withColumn("diag_sec", lower("diag_sec"))
    ).repartition(3)
    assert_results_equal(
        *(
            sketched_distinct_codes(df).drop("n_occurrences")
            for df in (duplicated, stays)
        )
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_finds_all_frequent_codes_and_excludes_rare_codes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tokens = read_all_tokens(data_dir)
    estimates = profiling.approx_frequent_codes(spark, data_dir).toPandas()
    assert set(estimates.list_name) == set(tokens.list_name)
    for list_name, group in estimates.groupby("list_name"):
        exact = tokens[tokens.list_name == list_name].token.value_counts()
        total = exact.sum()
        true_counts = exact[group.token].to_numpy()
        assert (group.n_total == total).all()
        assert set(exact.index[exact >= total / 1000]) <= set(group.token)
        assert (true_counts >= total / 2000).all()
        assert (abs(group.approx_occurrences - true_counts) <= total / 2000).all()
