"""Clean and label raw stays, and convert their numeric features to categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from bedspan.functions.categories import (
    feature_category,
    indicator_category,
    is_finite,
    measure_bucket,
)
from bedspan.functions.codes import normalize_code_list, remove_whitespace
from bedspan.functions.ranges import is_valid_stay, stay_range
from bedspan.schema import (
    CATEGORY_FEATURES,
    CODE_LISTS,
    INDICATORS,
    MIN_KNOWN_VALUE,
    MEASURES,
    MISSING,
)

BUCKET_COLUMNS = tuple(f"{measure}_bucket" for measure in MEASURES)


def label_valid_stays(stays: DataFrame) -> DataFrame:
    """Filter to rows with a valid `stay_days` and add its range as `label`."""
    return stays.where(is_valid_stay()).withColumn("label", stay_range())


def deduplicate_admissions(admissions: DataFrame) -> DataFrame:
    """Deduplicate admissions by `id`.

    Redelivered records are exact copies. Each task drops its own duplicates before the shuffle.
    """
    return admissions.dropDuplicates(["id"])


def impute(stays: DataFrame) -> DataFrame:
    """Fill null and NaN values in `id` and the numeric features with the sentinel -1000."""
    return stays.fillna(MISSING, ["id", *CATEGORY_FEATURES])


def bucketize(stays: DataFrame) -> DataFrame:
    """Replace each measure with its clinical bucket, `<measure>_bucket`."""
    return stays.withColumns(
        dict(zip(BUCKET_COLUMNS, map(measure_bucket, MEASURES)))
    ).drop(*MEASURES)


def recode(stays: DataFrame) -> DataFrame:
    """Map the indicators to a common encoding: 0 = missing, 1 = no, 2 = yes."""
    return stays.withColumns({name: indicator_category(name) for name in INDICATORS})


def normalize_code_lists(stays: DataFrame) -> DataFrame:
    """Remove whitespace from the five code lists, lowercase them and fill empty ones with '0'."""
    return stays.withColumns({name: normalize_code_list(name) for name in CODE_LISTS})


def unpivot_categories(stays: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot each stay into twelve rows of `id_cols`, `feature` and `category`."""
    wide_df = stays.select(
        *id_cols, *[feature_category(name).alias(name) for name in CATEGORY_FEATURES]
    )
    return wide_df.unpivot(
        list(id_cols), list(CATEGORY_FEATURES), "feature", "category"
    )


def indicator_min_max(stays: DataFrame) -> DataFrame:
    """Return one row with each indicator's raw min and max, over stays with all four present."""
    complete_stays = stays.where(
        " AND ".join(f"{name} > {MISSING}" for name in INDICATORS)
    )
    return complete_stays.selectExpr(
        "count(*) AS n_rows",
        *[
            f"{agg}({name}) AS {name}_{agg}"
            for name in INDICATORS
            for agg in ("min", "max")
        ],
    )


def find_invalid_values(stays: DataFrame, key_col: str) -> DataFrame:
    """Return a row with `column_name` and `reason` for each value that would be misencoded."""
    reasons = {
        "readmission": when(
            expr("readmission IS NULL OR readmission < 0"), "no_category"
        )
    }
    for name in INDICATORS:
        valid_values = (0, 1) if name == "dementia" else (1, 2)
        reasons[name] = when(~col(name).isin(*valid_values), "outside_coding")
    for name in MEASURES:
        is_sentinel = col(name) <= MIN_KNOWN_VALUE
        reasons[name] = when(~is_finite(name), "not_finite").when(is_sentinel, "marker")
    for name in CODE_LISTS:
        reasons[name] = when(remove_whitespace(name).rlike(r"\A,+\z"), "only_commas")
    validation_df = stays.select(
        key_col, *[reason.alias(name) for name, reason in reasons.items()]
    )
    return validation_df.unpivot(key_col, list(reasons), "column_name", "reason").where(
        "reason IS NOT NULL"
    )
