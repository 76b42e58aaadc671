"""Tests for the train/test split and cross-validation fold assignment."""

import numpy as np
import pandas as pd
import pytest

from bedspan.operators import splitting
from bedspan.operators.splitting import assign_splits, assign_splits_without_record_id
from bedspan.plans import inputs, preparation
from tests.support import assert_results_equal, to_pandas_by_record_id


@pytest.fixture(scope="module")
def dealt(spark, medium_dir) -> pd.DataFrame:
    stays = to_pandas_by_record_id(inputs.read_stays_with_splits(spark, medium_dir))
    return stays.assign(month=stays.admitted_at.dt.strftime("%Y-%m"), everything=0)


def assert_proportion(mask: pd.Series, expected_fraction: float) -> None:
    assert abs(mask.sum() - expected_fraction * len(mask)) <= 2.5 * np.sqrt(len(mask))


@pytest.mark.parametrize("stratum", ["everything", "label", "hospital_id", "month"])
def test_holds_out_thirty_percent_of_each_stratum(dealt, stratum):
    for _, stays in dealt.groupby(stratum, dropna=False):
        assert_proportion(stays.drop_duplicates("unit").subset == "test", 0.3)


@pytest.mark.parametrize("stratum", ["everything", "label", "subset"])
def test_folds_are_balanced_in_each_stratum(dealt, stratum):
    for _, stays in dealt.groupby(stratum):
        for fold in range(5):
            assert_proportion(stays.drop_duplicates("unit").fold == fold, 0.2)


def test_splits_group_by_stay_id_and_assign_null_ids_independently(
    spark, learnable_dir
):
    split = to_pandas_by_record_id(preparation.train_test_split(spark, learnable_dir))
    folds = to_pandas_by_record_id(preparation.assign_cv_folds(spark, learnable_dir))
    assert split.id.dropna().duplicated().any()
    assert (split.groupby("id").subset.nunique() == 1).all()
    assert (folds.groupby("id").fold.nunique() == 1).all()
    assert folds[folds.id.isna()].fold.nunique() > 1
    assert (split.n_subset == split.subset.map(split.subset.value_counts())).all()


def test_splits_depend_on_seed_but_not_partitioning(spark, odd_dir):
    stays = inputs.read_valid_stays(spark, odd_dir).select("record_id", "id")
    assert_results_equal(assign_splits(stays.repartition(7)), assign_splits(stays))
    assert (
        to_pandas_by_record_id(assign_splits(stays, seed=1)).subset
        != to_pandas_by_record_id(assign_splits(stays)).subset
    ).any()


def test_duplicate_rows_with_null_id_are_assigned_independently(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_COPIES_PER_TASK", 300)
    df = spark.range(1100).selectExpr(
        "if(id < 100, 5, NULL) AS id", "'A1' AS diag_main"
    )
    split = assign_splits_without_record_id(df).toPandas()
    assert len(split) == 1100 and split[split.id == 5].subset.nunique() == 1
    assert_proportion(split[split.id.isna()].subset == "test", 0.3)
    assert_results_equal(
        assign_splits_without_record_id(df.repartition(3)),
        assign_splits_without_record_id(df),
    )
