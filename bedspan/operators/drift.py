"""Monthly data drift between incoming admissions and the training stays.

Both sides are aggregated before joining, so frequent codes and categories do not cause join skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, expr

from bedspan.functions.codes import tokens
from bedspan.functions.dates import utc_period_start
from bedspan.operators.cleaning import unpivot_categories
from bedspan.operators.vocabulary import (
    TOKEN_KEY,
    count_tokens,
    unpivot_code_lists,
    select_top_tokens,
)


def code_novelty(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count in-vocabulary, rare and unseen code occurrences per month and code list."""
    train_counts = count_tokens(stays)
    vocabulary = select_top_tokens(train_counts).select(*TOKEN_KEY, "token_index")
    monthly_counts = (
        unpivot_code_lists(_with_admitted_month(admissions), ["admitted_month"])
        .withColumn("token", explode_outer(tokens("codes")))
        .groupBy("admitted_month", *TOKEN_KEY)
        .agg(count("token").alias("n"))
    )
    return (
        monthly_counts.join(train_counts, TOKEN_KEY, "left")
        .join(vocabulary, TOKEN_KEY, "left")
        .withColumn("is_unseen", expr("n_occurrences IS NULL AND token IS NOT NULL"))
        .groupBy("admitted_month", "list_name")
        .agg(
            expr("sum(n) AS n_occurrences"),
            expr("sum(if(token_index IS NULL, 0, n)) AS n_known"),
            expr("sum(if(token_index IS NULL AND NOT is_unseen, n, 0)) AS n_rare"),
            expr("sum(if(is_unseen, n, 0)) AS n_unseen"),
            expr("count_if(is_unseen) AS n_unseen_distinct"),
        )
    )


def category_distances(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute the total variation distance from the training distribution per month and feature.

    Both category distributions sum to 1, so the distance is the sum of the positive differences
    (admissions minus training). Categories absent from a month can therefore be skipped.
    """
    group_cols = ["admitted_month", "feature"]
    join_keys = ["feature", "category"]
    train_counts = (
        unpivot_categories(stays).groupBy(*join_keys).agg(count("*").alias("n_trained"))
    )
    monthly_counts = (
        unpivot_categories(_with_admitted_month(admissions), ["admitted_month"])
        .groupBy("admitted_month", *join_keys)
        .agg(count("*").alias("n"))
        .withColumn("n_admissions", F.sum("n").over(Window.partitionBy(*group_cols)))
    )
    return (
        monthly_counts.join(train_counts, join_keys, "left")
        .withColumn("n_train", stays.agg(count("*")).scalar())
        .withColumn(
            "excess", expr("n / n_admissions - try_divide(nvl(n_trained, 0), n_train)")
        )
        .groupBy(*group_cols, "n_train", "n_admissions")
        .agg(
            expr("sum(if(n_trained IS NULL, n, 0)) AS n_unseen"),
            expr(
                "if(n_train = 0, NULL, least(sum(greatest(excess, 0)), 1)) AS distance"
            ),
        )
    )


def _with_admitted_month(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn(
        "admitted_month", utc_period_start("admitted_at", "month")
    )
