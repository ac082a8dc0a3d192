"""Fast approximations with documented error bounds, computed over all rows without sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    percentile_approx,
    posexplode,
    signum,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.clock import WINDOW_SECONDS
from riskloom.functions.columns import alias_columns
from riskloom.functions.numeric import null_to_zero, safe_divide
from riskloom.operators.metrics import (
    class_counts,
    filter_labelled_scores,
    compute_classification_metrics,
    ranking_aggregates,
)
from riskloom.operators.profiles import with_epoch_second
from riskloom.operators.running import PreviousRow, RunningSums
from riskloom.operators.timeline import Timeline
from riskloom.schemas import FEATURE_NAMES
from riskloom.sources.scratch import stage

_LOG_ODDS_LIMIT = 40.0
_BINS_PER_LOG_ODDS = 1024


def estimate_auc(
    scores: DataFrame,
    group_cols: Sequence[str],
    roc_error: float = 0.002,
    pr_error: float = 0.01,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` per group, within the given absolute error tolerances.

    A single pass counts each class in fixed log-odds bins, so shuffle size does not grow with the
    number of scores. Only the ordering within a bin is lost, which bounds the error. Groups whose
    scores are concentrated in too few bins to meet the tolerances fall back to exact computation.
    """
    metric_aggs = ranking_aggregates()
    roc_bound, pr_bound = _auc_error_bounds()
    needs_exact = (
        ((roc_bound > roc_error) | (pr_bound > pr_error)).eqNullSafe(True).alias("redo")
    )
    summary = (
        _compute_cumulative_bins(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*alias_columns(metric_aggs), needs_exact)
    )
    estimates = stage(summary, "estimates")

    within_tolerance = estimates.filter("NOT redo").drop("redo")
    fallback_groups = estimates.filter("redo")
    if fallback_groups.isEmpty():
        return within_tolerance
    join_condition = [
        scores[name].eqNullSafe(fallback_groups[name]) for name in group_cols
    ]
    exact_metrics = compute_classification_metrics(
        (
            scores.join(fallback_groups, join_condition, "left_semi")
            if group_cols
            else scores
        ),
        group_cols,
    )
    return within_tolerance.unionByName(exact_metrics.select(*group_cols, *metric_aggs))


def _compute_cumulative_bins(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute cumulative class counts by descending score, in at most 82,000 bins per group.

    The ``blurred`` column flags bins that contain more than one distinct score.
    """
    probability = col("probability")
    log_odds = when(
        (probability > 0) & (probability < 1), log(probability / (1 - probability))
    ).otherwise(signum(probability - 0.5) * _LOG_ODDS_LIMIT)
    bin_no = floor(greatest(log_odds, lit(-_LOG_ODDS_LIMIT)) * _BINS_PER_LOG_ODDS)
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("bin_no"))
    return (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, bin_no.alias("bin_no"))
        .agg(
            *class_counts(), (F.min(probability) < F.max(probability)).alias("blurred")
        )
        .withColumn("true_positives", F.sum("fraud").over(descending_window))
        .withColumn("false_positives", F.sum("legitimate").over(descending_window))
    )


def _auc_error_bounds() -> tuple[Column, Column]:
    """Return aggregates over cumulative bins that bound the ROC AUC and average precision errors.

    The bounds hold for any ordering of the scores within each bin.
    """
    fraud = col("fraud").cast("double")
    legitimate = col("legitimate")
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    best_precision = safe_divide(
        true_positives, true_positives + false_positives - legitimate
    )
    worst_precision = (true_positives - fraud + 1) / (
        true_positives - fraud + 1 + false_positives
    )
    ambiguous_fraud = when(col("blurred"), fraud)
    return (
        safe_divide(
            F.sum(ambiguous_fraud * legitimate / 2), F.sum(fraud) * F.sum(legitimate)
        ),
        safe_divide(
            F.sum(ambiguous_fraud * (best_precision - worst_precision)), F.sum(fraud)
        ),
    )


def estimate_alert_thresholds(
    scores: DataFrame,
    group_cols: Sequence[str],
    alerts_per_thousand: Sequence[int] = (1, 10, 50),
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate each alert rate's score threshold, with rank error at most ``1 / accuracy``."""
    quantiles = [1 - alerts / 1000 for alerts in alerts_per_thousand]
    thresholds = (
        scores.filter(col("probability").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            percentile_approx("probability", quantiles, accuracy).alias("threshold"),
        )
        .withColumn("alerts_per_thousand", lit(list(alerts_per_thousand)))
    )
    exploded_thresholds = inline(arrays_zip("alerts_per_thousand", "threshold"))
    return thresholds.select(*group_cols, "row_count", exploded_thresholds).select(
        *group_cols, "alerts_per_thousand", "row_count", "threshold"
    )


def estimate_feature_quantiles(
    features: DataFrame, bins: int = 256, accuracy: int = 4_000
) -> DataFrame:
    """Estimate equal-frequency bin edges per feature, with rank error at most ``1 / accuracy``."""
    feature_cols = [col(name).cast("double").alias(name) for name in FEATURE_NAMES]
    quantiles = expr(f"array({', '.join(f'{i / bins!r}D' for i in range(1, bins))})")
    return (
        features.unpivot([], feature_cols, "feature", "value")
        .groupBy("feature")
        .agg(percentile_approx("value", quantiles, accuracy).alias("cuts"))
        .select("feature", posexplode("cuts").alias("index", "cut_value"))
        .select("feature", (col("index") + 1).alias("cut_no"), "cut_value")
    )


def estimate_weekly_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate the customer's rolling 7-day distinct merchant and city counts per transaction.

    Transactions are deduplicated. Before any shuffle, names are replaced with 64-bit hashes and
    occurrences are reduced to the first and last per customer, value and calendar week. These
    determine when each count increments or decrements, and a single running sum over those deltas
    gives the result. Hash collisions are the only source of error.
    """
    week_seconds = WINDOW_SECONDS["7d"]
    output_to_source = {
        "approx_merchants_7d": "merchant_name",
        "approx_cities_7d": "city",
    }
    df = with_epoch_second(transactions)
    hashes = array(
        *(when(isnotnull(name), xxhash64(name)) for name in output_to_source.values())
    )
    occurrences = df.select(
        "customer_id", "second", posexplode(hashes).alias("kind", "value")
    )
    key_cols = ["customer_id", "kind", "value"]
    weekly_spans = (
        occurrences.filter(isnotnull("value"))
        .groupBy(*key_cols, floor(col("second") / week_seconds))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
    )

    def build_delta(gap: Column, epoch_second: Column, delta: int) -> Column:
        event = struct(epoch_second.alias("second"), lit(delta).alias("step"))
        return when(gap.isNull() | (gap > week_seconds), event)

    first_seen = col("first")
    last_seen = col("last")
    key_window = Window.partitionBy(*key_cols).orderBy("last")
    increment = build_delta(first_seen - lag(last_seen).over(key_window), first_seen, 1)
    decrement = build_delta(
        lead(first_seen).over(key_window) - last_seen, last_seen + week_seconds + 1, -1
    )
    deltas = weekly_spans.withColumn(
        "steps", array_compact(array(increment, decrement))
    ).select("customer_id", "kind", inline("steps"))

    # Delta rows have a null transaction_id, so they sort before transactions in the same second.
    order_cols = ["second", "transaction_id"]
    events = df.select("customer_id", *order_cols).unionByName(
        stage(deltas, "steps"), allowMissingColumns=True
    )
    delta_exprs = {
        name: when(col("kind") == kind, col("step"))
        for kind, name in enumerate(output_to_source)
    }
    with_counts = Timeline.of(events, ["customer_id"], order_cols).measure(
        RunningSums(delta_exprs), PreviousRow("previous", ["transaction_id"])
    )
    transaction_id = col("transaction_id")
    is_first_occurrence = transaction_id.isNotNull() & ~transaction_id.eqNullSafe(
        col("previous.transaction_id")
    )
    return with_counts.filter(is_first_occurrence).select(
        transaction_id,
        "customer_id",
        *(null_to_zero(name).alias(name) for name in output_to_source),
    )
