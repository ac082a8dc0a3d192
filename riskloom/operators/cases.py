"""Sessionize each customer's alerts into cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from riskloom.functions.clock import SECONDS_PER_DAY
from riskloom.functions.numeric import to_indicator
from riskloom.functions.verdicts import is_flagged
from riskloom.operators.profiles import TIME_ORDER, with_epoch_second
from riskloom.operators.running import PreviousRow, RunningSums
from riskloom.operators.timeline import Timeline
from riskloom.sources.scratch import stage

CASE_GAP_SECONDS = SECONDS_PER_DAY

_ALERT_COLUMNS = ("customer_id", "transaction_id", "timestamp", "amount", "is_fraud")


def sessionize_alerts(
    scored: DataFrame, gap_seconds: int = CASE_GAP_SECONDS
) -> DataFrame:
    """Deduplicate flagged transactions, keeping the highest ``probability``, and add ``case_no``.

    An alert starts a new case if it is more than ``gap_seconds`` after the customer's previous one.
    """
    flagged = scored.filter(is_flagged(col("probability")))
    deduplicated = flagged.groupBy(*_ALERT_COLUMNS).agg(
        F.max("probability").alias("probability")
    )
    alerts = with_epoch_second(stage(deduplicated, "alerts"))
    with_previous = Timeline.of(alerts, ["customer_id"], TIME_ORDER).measure(
        PreviousRow("last", ["second"])
    )
    is_same_case = to_indicator(col("second") - col("last.second") <= gap_seconds)
    timeline = Timeline.of(with_previous, ["customer_id"], TIME_ORDER, source=alerts)
    with_case_no = timeline.measure(RunningSums({"case_no": 1 - is_same_case}))
    return with_case_no.select(*_ALERT_COLUMNS, "probability", "case_no")


def summarise_cases(alerts: DataFrame) -> DataFrame:
    """Aggregate each case's time range, alert count, total amount, top alert and label counts."""
    top_alert = F.min(struct(-col("probability"), "transaction_id"))
    return alerts.groupBy("customer_id", "case_no").agg(
        F.min("timestamp").alias("first_alert_at"),
        F.max("timestamp").alias("last_alert_at"),
        count("*").alias("alert_count"),
        F.sum("amount").alias("amount_sum"),
        F.max("probability").alias("max_probability"),
        top_alert["transaction_id"].alias("top_transaction_id"),
        count_if("is_fraud").alias("fraud_count"),
        count_if(col("is_fraud").isNull()).alias("unlabelled_count"),
    )
