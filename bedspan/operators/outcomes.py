"""Stay outcomes over time: bed occupancy, time to discharge and record corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    date_diff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    struct,
    when,
)

from bedspan.functions.dates import utc_date
from bedspan.functions.ranges import is_valid_stay, stay_range
from bedspan.operators.skew import latest_per_key
from bedspan.schema import MAX_STAY_DAYS, RECORD_VERSION


def get_latest_records(stays: DataFrame) -> DataFrame:
    """Return the most recently received record for each stay, dropping records with a null `id`."""
    return latest_per_key(stays.where("id IS NOT NULL"), ["id"], RECORD_VERSION)


def get_latest_notices(discharges: DataFrame) -> DataFrame:
    """Return the `notice_id` and `stay_days` of the last notice received per admission `id`."""
    with_stay_id = discharges.where("stay_id IS NOT NULL")
    latest = latest_per_key(with_stay_id, ["stay_id"], ["received_at", "notice_id"])
    return latest.selectExpr("stay_id AS id", "notice_id", "stay_days")


def bed_census(stays: DataFrame) -> DataFrame:
    """Count admissions, discharges and beds occupied overnight per hospital and UTC `day`.

    Instead of being exploded into days, each stay emits an admission and a discharge event. A
    running total per hospital gives the occupancy on the days in between.
    """
    admission_date = utc_date("admitted_at")
    events = create_map(
        lit("in"), admission_date, lit("out"), date_add(admission_date, "stay_days")
    )
    hospital_window = Window.partitionBy("hospital_id").orderBy("changed_on")
    return (
        stays.where(is_valid_stay() & col("admitted_at").isNotNull())
        .select("hospital_id", explode(events).alias("event", "changed_on"))
        .groupBy("hospital_id", "changed_on")
        .agg(
            expr("count_if(event = 'in') AS n_in"),
            expr("count_if(event = 'out') AS n_out"),
        )
        .withColumn(
            "n_occupied", F.sum(col("n_in") - col("n_out")).over(hospital_window)
        )
        .withColumn(
            "until",
            coalesce(lead("changed_on").over(hospital_window) - 1, "changed_on"),
        )
        .withColumn("day", explode(sequence("changed_on", "until")))
        .selectExpr(
            "hospital_id",
            "day",
            "if(day = changed_on, n_in, 0) AS n_admitted",
            "if(day = changed_on, n_out, 0) AS n_discharged",
            "n_occupied",
        )
    )


def stay_survival(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of staying longer than each `stay_days`, per hospital.

    Completed stays alone underestimate length of stay, because long ones are still open.
    Admissions without a notice are therefore right-censored on the date the latest notice overall
    was received. Admissions whose notice has an invalid length of stay are excluded.
    """
    censor_date = discharges.agg(F.max(utc_date("received_at"))).scalar()
    days_open = date_diff(censor_date, utc_date("admitted_at"))
    is_discharged = col("notice_id").isNotNull()
    at_risk_window = Window.partitionBy("hospital_id").orderBy(desc("stay_days"))
    survival_window = Window.partitionBy("hospital_id").orderBy("stay_days")
    return (
        admissions.join(get_latest_notices(discharges), "id", "left")
        .where(~is_discharged | is_valid_stay())
        .withColumn("days", coalesce("stay_days", days_open))
        .where("days > 0")
        .groupBy("hospital_id", least("days", lit(MAX_STAY_DAYS)).alias("stay_days"))
        .agg(
            count("*").alias("n_last_seen"),
            count_if(is_discharged).alias("n_discharged"),
        )
        .withColumn("n_at_risk", F.sum("n_last_seen").over(at_risk_window))
        .where("n_discharged > 0")
        .withColumn("staying_on", expr("1 - n_discharged / n_at_risk"))
        .withColumn("share_remaining", product("staying_on").over(survival_window))
        .select(
            "hospital_id", "stay_days", "n_at_risk", "n_discharged", "share_remaining"
        )
    )


def label_corrections(stays: DataFrame) -> DataFrame:
    """Count resent stays and label changes between the first and latest record, per hospital.

    Each stay is attributed to the hospital in its latest record. `n_withdrawn` counts stays whose
    length went from valid to invalid, `n_restored` the reverse, and `n_relabelled` range changes.
    """
    version = struct(*RECORD_VERSION)
    label = when(is_valid_stay(), stay_range())
    return (
        stays.where("id IS NOT NULL")
        .groupBy("id")
        .agg(
            count("*").alias("n_records"),
            max_by("hospital_id", version).alias("hospital_id"),
            min_by(label, version).alias("first_label"),
            max_by(label, version).alias("last_label"),
        )
        .groupBy("hospital_id")
        .agg(
            count("*").alias("n_stays"),
            expr("count_if(n_records > 1) AS n_resent"),
            expr("count_if(first_label <> last_label) AS n_relabelled"),
            expr(
                "count_if(first_label IS NOT NULL AND last_label IS NULL) AS n_withdrawn"
            ),
            expr(
                "count_if(first_label IS NULL AND last_label IS NOT NULL) AS n_restored"
            ),
        )
    )
