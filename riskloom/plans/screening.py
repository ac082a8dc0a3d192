"""Jobs that flag transactions for analyst review."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cases import (
    CASE_GAP_SECONDS,
    sessionize_alerts,
    summarise_cases,
)
from riskloom.operators.monitoring import get_daily_top_risks
from riskloom.operators.scoring import with_prediction
from riskloom.operators.screening import detect_high_amounts, detect_scenario_alerts
from riskloom.plans.shared_tables import current_features
from riskloom.plans.support import resolve_output_folder
from riskloom.sources.models import LIVE, load_model
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.tables import read_table, write_table


def high_amount_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large transactions per customer, with their trailing 24-hour activity.

    The trailing activity helps analysts distinguish one large purchase from a burst of spending.
    """
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return detect_high_amounts(
        transactions_df.select("transaction_id", "customer_id", "timestamp", "amount")
    )


def fraud_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits that match a known fraud scenario using rule-based checks.

    The rules need no labels, so they work before a model is trained. Duplicates are counted once.
    """
    return detect_scenario_alerts(read_table(spark, data_dir, "bank_transactions"))


def daily_review_queue(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = LIVE,
    size: int = 10,
) -> DataFrame:
    """Return each day's highest-risk transactions under a saved model, with the customer type.

    The queue is capped because analysts have limited daily capacity. Duplicates appear only once.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    scored_df = with_prediction(current_features(spark, data_dir), model)
    customers_df = read_table(spark, data_dir, "bank_customers")
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return get_daily_top_risks(
        scored_df, customers_df, size, source=transactions_df
    ).select(
        "txn_date",
        "queue_rank",
        "transaction_id",
        "customer_id",
        "customer_type",
        "amount",
        "probability",
    )


def build_alert_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    gap_seconds: int = CASE_GAP_SECONDS,
) -> DataFrame:
    """Sessionize each customer's alerts into cases so that related alerts are reviewed together.

    A case ends after ``gap_seconds`` without an alert. Writes ``alerts``, with each alert assigned
    to its case, then writes and returns ``alert_cases``.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    output_dir = resolve_output_folder(spark, output_dir, "cases")
    with scratch_scope(spark):
        scored_df = with_prediction(current_features(spark, data_dir), model)
        alerts_df = write_table(
            sessionize_alerts(scored_df, gap_seconds), output_dir, "alerts"
        )
    return write_table(summarise_cases(alerts_df), output_dir, "alert_cases")
