"""Exact classification metrics for fraud scores.

Input is any table with ``probability`` and ``is_fraud``; rows where either is null are excluded.
``group_cols`` identify the populations to evaluate separately, such as scorers or months.

All rank-based metrics start from per-score counts: one row per group and distinct score, with its
``fraud`` and ``legitimate`` row counts. Ties are aggregated before the shuffle, and a large
group's counts are range-partitioned across tasks by score.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    struct,
    when,
)

from riskloom.functions.columns import ColumnMap, alias_columns
from riskloom.functions.numeric import safe_divide
from riskloom.functions.verdicts import is_flagged
from riskloom.operators.running import KeyAggregates, RunningSums
from riskloom.operators.timeline import WindowMeasure, Timeline
from riskloom.rules import FRAUD_THRESHOLD

# Log loss clips likelihoods to this lower bound to avoid log(0).
LOG_LOSS_EPSILON = 1e-15


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return scores.filter(col("probability").isNotNull() & col("is_fraud").isNotNull())


def class_counts() -> list[Column]:
    """Return aggregate expressions that count ``fraud`` and ``legitimate`` rows."""
    is_fraud = col("is_fraud")
    return [count_if(is_fraud).alias("fraud"), count_if(~is_fraud).alias("legitimate")]


def with_cumulative_counts(
    score_counts: DataFrame,
    group_cols: Sequence[str],
    *extra_measures: WindowMeasure,
    score_col: str = "probability",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add cumulative ``true_positives`` and ``false_positives``, using each score as a threshold."""

    def with_descending_key(df: DataFrame) -> DataFrame:
        return df.withColumn("descent", -col(score_col))

    sample_source = None if source is None else with_descending_key(source)
    timeline = Timeline.of(
        with_descending_key(score_counts), group_cols, ["descent"], source=sample_source
    )
    positive_counts = {
        "true_positives": col("fraud"),
        "false_positives": col("legitimate"),
    }
    return timeline.measure(RunningSums(positive_counts), *extra_measures).drop(
        "descent"
    )


def compute_threshold_curve(
    scores: DataFrame, group_cols: Sequence[str], *extra_measures: WindowMeasure
) -> DataFrame:
    """Return class counts and cumulative true and false positives per group and distinct score."""
    labelled = filter_labelled_scores(scores)
    score_counts = labelled.groupBy(*group_cols, "probability").agg(*class_counts())
    return with_cumulative_counts(
        score_counts, group_cols, *extra_measures, source=labelled
    )


def precision_at_threshold() -> Column:
    """Return the precision at each row of a threshold curve."""
    return col("true_positives") / (col("true_positives") + col("false_positives"))


def ranking_aggregates() -> ColumnMap:
    """Return threshold curve aggregates: counts, ROC AUC (ties count half) and average precision."""
    fraud = col("fraud")
    legitimate = col("legitimate")
    concordant_pairs = F.sum(legitimate * (col("true_positives") - fraud / 2))
    return {
        "row_count": F.sum(fraud + legitimate),
        "fraud_count": F.sum(fraud),
        "roc_auc": safe_divide(
            concordant_pairs, F.sum(fraud).cast("double") * F.sum(legitimate)
        ),
        "pr_auc": safe_divide(F.sum(fraud * precision_at_threshold()), F.sum(fraud)),
    }


def confusion_aggregates(
    fraud: Column, legitimate: Column, threshold: float
) -> ColumnMap:
    """Return aggregates for the confusion matrix, accuracy, precision, recall and F1.

    ``fraud`` and ``legitimate`` give the number of cases of each class that a row represents.
    """
    flagged = is_flagged(col("probability"), threshold)

    def sum_if(count: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    tn = sum_if(legitimate, ~flagged)
    fp = sum_if(legitimate, flagged)
    fn = sum_if(fraud, ~flagged)
    tp = sum_if(fraud, flagged)
    return {
        "true_negatives": tn,
        "false_positives": fp,
        "false_negatives": fn,
        "true_positives": tp,
        "accuracy": safe_divide(tp + tn, tp + tn + fp + fn, otherwise=0.0),
        "precision": safe_divide(tp, tp + fp, otherwise=0.0),
        "recall": safe_divide(tp, tp + fn, otherwise=0.0),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn, otherwise=0.0),
    }


def compute_confusion_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute each group's confusion matrix, accuracy, and fraud-class precision, recall and F1."""
    fraud = col("is_fraud").cast("int")
    return _aggregate_metrics(
        filter_labelled_scores(scores),
        group_cols,
        confusion_aggregates(fraud, 1 - fraud, threshold),
    )


def compute_classification_metrics(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute each group's row and fraud counts, ``roc_auc``, ``pr_auc`` and ``log_loss``.

    The result also includes every metric from :func:`compute_confusion_metrics`.
    """
    fraud = col("fraud")
    legitimate = col("legitimate")
    probability = col("probability")

    def neg_log_likelihood(likelihood: Column) -> Column:
        return -log(greatest(likelihood, lit(LOG_LOSS_EPSILON)))

    total_loss = F.sum(
        fraud * neg_log_likelihood(probability)
        + legitimate * neg_log_likelihood(1 - probability)
    )
    aggregates = {
        **ranking_aggregates(),
        "log_loss": total_loss / F.sum(fraud + legitimate),
        **confusion_aggregates(fraud, legitimate, threshold),
    }
    return _aggregate_metrics(
        compute_threshold_curve(scores, group_cols), group_cols, aggregates
    )


def find_best_f1_threshold(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the highest threshold that maximizes F1 for each group that contains fraud."""
    curve = compute_threshold_curve(
        scores, group_cols, KeyAggregates({"all_fraud": F.sum("fraud")})
    )
    true_positives = col("true_positives")
    total_fraud = col("all_fraud")
    flagged_count = true_positives + col("false_positives")
    # Different fractions can round to the same double, so compare them to 30 decimal places.
    scaled_numerator = true_positives.cast("decimal(14,0)") * lit("1e24").cast(
        "decimal(25,0)"
    )
    candidate_fields = {
        "exact_order": scaled_numerator / (flagged_count + total_fraud),
        "threshold": col("probability"),
        "flagged": flagged_count,
        "precision": precision_at_threshold(),
        "recall": true_positives / total_fraud,
        "f1": 2 * true_positives / (flagged_count + total_fraud),
    }
    # A threshold that adds no true positives cannot improve on the next higher one.
    candidates = curve.filter(col("fraud") > 0)
    best = _aggregate_metrics(
        candidates,
        group_cols,
        {"best": F.max(struct(*alias_columns(candidate_fields)))},
    )
    return best.select(*group_cols, "best.*").drop("exact_order")


def _aggregate_metrics(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(*alias_columns(aggregates))
