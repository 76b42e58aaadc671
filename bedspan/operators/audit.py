"""Error analysis of logged forecasts: by hospital, by diagnosis and between forecasters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
)

from bedspan.functions.codes import main_diagnosis
from bedspan.functions.intervals import percent_interval
from bedspan.operators.outcomes import get_latest_records
from bedspan.schema import RANGES


def accuracy_by_location(forecasts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute each forecaster's accuracy per hospital, per district and overall, with 95% CIs."""
    hospital_counts = (
        forecasts.where("prediction IS NOT NULL")
        .groupBy("forecaster", "hospital_id")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(prediction = label) AS n_correct"),
        )
        .join(hospitals.select("hospital_id", "district"), "hospital_id", "left")
        .fillna({"district": "unknown"})
    )
    scope = expr(
        "CASE WHEN grouping(district) = 1 THEN 'all'"
        " WHEN grouping(hospital_id) = 1 THEN 'district' ELSE 'hospital' END"
    )
    group_cols = ["forecaster", "district", "hospital_id"]
    return (
        hospital_counts.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            scope.alias("scope"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_correct").alias("n_correct"),
        )
        .select(
            "forecaster",
            "scope",
            "district",
            "hospital_id",
            "n_rows",
            "n_correct",
            *percent_interval("accuracy", expr("n_correct / n_rows"), col("n_rows")),
        )
    )


def misses_by_diagnosis(forecasts: DataFrame, stays: DataFrame) -> DataFrame:
    """Count too-short, correct and too-long predictions per forecaster and main diagnosis.

    Both sides are aggregated per stay before the join, so a frequently redelivered stay does not
    become a hot key.
    """
    outcomes = {"n_too_short": "<", "n_correct": "=", "n_too_long": ">"}
    counts_by_stay = (
        forecasts.where(col("prediction").isin(*RANGES))
        .groupBy(col("stay_id").alias("id"), "forecaster")
        .agg(
            count("*").alias("n_rows"),
            *[
                expr(f"count_if(prediction {op} label) AS {name}")
                for name, op in outcomes.items()
            ],
        )
    )
    return (
        counts_by_stay.join(get_latest_records(stays).select("id", "diag_main"), "id")
        .groupBy("forecaster", main_diagnosis().alias("diagnosis"))
        .agg(*[F.sum(name).alias(name) for name in ["n_rows", *outcomes]])
    )


def pairwise_mcnemar_test(forecasts: DataFrame) -> DataFrame:
    """Run McNemar's test for each pair of forecasters on their latest predictions for shared stays.

    Stays are first counted by outcome pattern (which forecasters scored them and which were
    correct). Forecaster pairs are then generated from those few patterns instead of per stay.
    """
    latest_predictions = (
        forecasts.where("stay_id IS NOT NULL AND prediction IS NOT NULL")
        .groupBy("stay_id", "forecaster")
        .agg(expr("max_by(prediction = label, forecast_id) AS hit"))
    )
    pattern_counts = (
        latest_predictions.groupBy("stay_id")
        .agg(sort_array(collect_list(struct("forecaster", "hit"))).alias("verdicts"))
        .where(size("verdicts") > 1)
        .groupBy("verdicts")
        .agg(count("*").alias("n"))
    )
    mcnemar = expr("try_divide(pow(n_only_a - n_only_b, 2), n_only_a + n_only_b)")
    return (
        pattern_counts.select("*", posexplode("verdicts").alias("position", "a"))
        .selectExpr(
            "n", "a", "explode(slice(verdicts, position + 2, size(verdicts))) AS b"
        )
        .groupBy(
            expr("a.forecaster AS forecaster_a"), expr("b.forecaster AS forecaster_b")
        )
        .agg(
            expr("sum(n) AS n_stays"),
            expr("sum(if(a.hit AND b.hit, n, 0)) AS n_both"),
            expr("sum(if(a.hit AND NOT b.hit, n, 0)) AS n_only_a"),
            expr("sum(if(b.hit AND NOT a.hit, n, 0)) AS n_only_b"),
            expr("sum(if(a.hit OR b.hit, 0, n)) AS n_neither"),
        )
        .withColumn("mcnemar", mcnemar)
    )
