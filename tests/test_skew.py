"""Tests that the code paths for large or skewed inputs match the standard implementations."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import rank, spark_partition_id, xxhash64

from bedspan.operators import skew
from bedspan.operators.small import collect_bounded
from bedspan.operators.tasks import coalesce_for_fit
from bedspan.plans import profiling, scoring
from tests.support import assert_results_equal, get_physical_plan, run_sql


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 97, 5)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("bound", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, lopsided, monkeypatch, bound, how
):
    lookup_df = spark.range(120).selectExpr("id % 60 AS key", "id AS value")
    assert "salt" not in get_physical_plan(
        skew.LookupTable(lookup_df, ["key"]).join(lopsided, how)
    )
    monkeypatch.setattr(skew, bound, 100)
    joined = skew.LookupTable(lookup_df, ["key"]).join(lopsided, how)
    assert "salt" in get_physical_plan(joined)
    assert_results_equal(joined, lopsided.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(
    spark, lopsided, monkeypatch, settings
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.enabled", False)
    settings("spark.sql.shuffle.partitions", 32)
    joined = skew.LookupTable(spark.range(97).toDF("key"), ["key"]).join(lopsided)
    assert joined.select(spark_partition_id()).toPandas().value_counts().max() < 500


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (scoring.diagnosis_baseline, scoring.DIAGNOSIS_BASELINE_SQL),
        (scoring.score_admissions, scoring.SCORE_ADMISSIONS_SQL),
        (profiling.diagnosis_pair_stays, profiling.DIAGNOSIS_PAIR_STAYS_SQL),
    ],
    ids=["baseline", "scorecards", "pairs"],
)
def test_queries_match_sql_without_broadcast_joins(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    assert_results_equal(query(spark, odd_dir), run_sql(odd_dir, statement))


def test_sharded_top_k_matches_window_rank(lopsided, settings):
    order = [xxhash64("id")]
    ranked = lopsided.withColumn(
        "place", rank().over(Window.partitionBy("key").orderBy(*order))
    )
    settings("spark.sql.optimizer.windowGroupLimitThreshold", 1)
    assert_results_equal(
        skew.top_k_per_group(lopsided, ["key"], order, 3), ranked.where("place <= 3")
    )


def test_running_totals_match_window_sums_across_magnitudes(spark):
    counts = spark.range(-400, 401).selectExpr(
        "nullif(id % 2, 0) AS side",
        "signum(id) * pow(1.01, pow(abs(id) - 200, 3) / 120) AS x",
        "id AS n",
    )
    window = Window.partitionBy("side")
    n_below = F.sum("n").over(window.orderBy("x")) - counts.n
    expected = counts.withColumns(
        {"n_below": n_below, "n_total": F.sum("n").over(window)}
    )
    assert_results_equal(skew.running_totals(counts, ["side"], "x", ["n"]), expected)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="more than 5 numbers"):
        collect_bounded(spark.range(6), 5, "numbers")


def test_fits_share_cores_unless_partitions_would_be_too_large(spark):
    df = spark.range(0, 500, numPartitions=500)
    n_cores = spark.sparkContext.defaultParallelism

    def count_partitions(n_rows: int, n_fits: int) -> int:
        return (
            coalesce_for_fit(df, n_rows, n_fits)
            .select(spark_partition_id())
            .distinct()
            .count()
        )

    assert count_partitions(100_000, n_fits=1) == min(4, n_cores)
    assert count_partitions(100_000, n_fits=n_cores) == 1
    assert count_partitions(10**10, n_fits=n_cores) == 500
