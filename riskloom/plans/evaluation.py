"""Evaluate external scorers from the score log. Log entries are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.clock import truncate_to_month
from riskloom.functions.columns import alias_columns
from riskloom.functions.verdicts import verdict_columns
from riskloom.operators import calibration, curves, estimates, metrics, monitoring
from riskloom.plans.support import resolve_output_folder
from riskloom.sources.tables import read_table, table_path, write_table

_SCORER_KEYS = ["scorer"]


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, accuracy, precision, recall and F1.

    All metrics are evaluated at the fraud decision threshold.
    """
    return metrics.compute_confusion_metrics(
        _read_score_log(spark, data_dir), _SCORER_KEYS
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact ROC AUC, average precision and log loss.

    These metrics are independent of the decision threshold.
    """
    return metrics.compute_classification_metrics(
        _read_score_log(spark, data_dir), _SCORER_KEYS
    ).select("scorer", "row_count", "fraud_count", "roc_auc", "pr_auc", "log_loss")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scorer's ROC AUC (within 0.002) and average precision (within 0.01).

    Runs in a single pass, for frequent checks of a log that is too large to sort each time.
    """
    return estimates.estimate_auc(_read_score_log(spark, data_dir), _SCORER_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full ROC curve.

    There is one point per distinct score, plus point 0, at which nothing is flagged.
    """
    return curves.roc_part(
        curves.curve_points(_read_score_log(spark, data_dir), _SCORER_KEYS)
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's full precision-recall curve.

    Because fraud is rare, this shows the cost of false positives better than the ROC curve does.
    """
    return curves.precision_recall_part(
        curves.curve_points(_read_score_log(spark, data_dir), _SCORER_KEYS)
    )


def thinned_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each scorer's curves for plotting. The retained points are exact."""
    return curves.thin_points(_read_score_log(spark, data_dir), _SCORER_KEYS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises F1 for each scorer."""
    return metrics.find_best_f1_threshold(
        _read_score_log(spark, data_dir), _SCORER_KEYS
    )


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds for alert rates of 0.1%, 1% and 5%, per scorer and month."""
    scores_df = _read_score_log(spark, data_dir).withColumn(
        "month_start", truncate_to_month("scored_at")
    )
    return estimates.estimate_alert_thresholds(scores_df, ["scorer", "month_start"])


def score_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the scoring response fields from each non-null logged probability."""
    probability = col("probability")
    scored_df = _read_score_log(spark, data_dir).filter(probability.isNotNull())
    return scored_df.select(
        "score_id", "transaction_id", *alias_columns(verdict_columns(probability))
    )


def risk_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed fraud rate per scorer and risk level.

    A level whose fraud rate is far from its mean score is poorly calibrated.
    """
    return monitoring.outcomes_by_risk_level(
        _read_score_log(spark, data_dir), _SCORER_KEYS
    )


def recall_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall and the undetected fraud amount per scorer and fraud scenario."""
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return monitoring.recall_by_scenario(
        _read_score_log(spark, data_dir), transactions_df, _SCORER_KEYS
    )


def segment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scorer metrics by month and customer type to reveal weak segments and model decay."""
    labelled_df = metrics.filter_labelled_scores(
        _read_score_log(spark, data_dir)
    ).select(
        "scorer",
        truncate_to_month("scored_at").alias("month_start"),
        "transaction_id",
        "probability",
        "is_fraud",
    )
    return monitoring.metrics_by_customer_type(
        labelled_df,
        read_table(spark, data_dir, "bank_transactions"),
        read_table(spark, data_dir, "bank_customers"),
        ["scorer", "month_start"],
    )


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    mapping_dir: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Calibrate each logged probability against its scorer's observed fraud rates.

    The mapping is monotonically non-decreasing and is stored as ``calibration`` in ``mapping_dir``.
    If ``refit`` is False, the existing mapping is applied instead of fitting a new one.
    """
    mapping_dir = resolve_output_folder(spark, mapping_dir, "calibration")
    score_log_df = _read_score_log(spark, data_dir)
    if refit:
        write_table(
            calibration.fit_calibration(score_log_df), mapping_dir, "calibration"
        )
    mapping_df = spark.read.schema(calibration.CALIBRATION_BLOCK_SCHEMA).parquet(
        table_path(mapping_dir, "calibration")
    )
    scores_df = score_log_df.select(
        "score_id", "scorer", "transaction_id", "probability"
    )
    return calibration.with_calibration(scores_df, mapping_df)


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
