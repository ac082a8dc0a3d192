"""Model performance reports and review queues for analysts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from riskloom.functions.clock import to_calendar_date
from riskloom.functions.columns import alias_columns
from riskloom.functions.numeric import null_to_zero, safe_divide
from riskloom.functions.verdicts import is_flagged, risk_level
from riskloom.operators.copies import with_details
from riskloom.operators.metrics import (
    filter_labelled_scores,
    compute_classification_metrics,
)
from riskloom.operators.scoring import with_prediction
from riskloom.operators.skew import (
    lookup_join,
    repartition_by_keys,
    required_task_count,
)
from riskloom.operators.trees import TreeModel
from riskloom.sources.scratch import stage

_AUDITED_FEATURES = (
    "amount",
    "amount_zscore",
    "txn_count_24h",
    "is_city_change",
    "is_night",
    "hour_of_day",
)


def outcomes_by_risk_level(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each risk level's volume, mean score, fraud rate and share of the group's fraud."""
    fraud_count = col("fraud_count")
    level_stats = (
        filter_labelled_scores(scores)
        .groupBy(*group_cols, risk_level(col("probability")).alias("risk_level"))
        .agg(
            count("*").alias("row_count"),
            count_if("is_fraud").alias("fraud_count"),
            avg("probability").alias("mean_probability"),
        )
    )
    total_fraud = F.sum(fraud_count).over(Window.partitionBy(*group_cols))
    ratios = {
        "fraud_rate": fraud_count / col("row_count"),
        "fraud_share": safe_divide(fraud_count, total_fraud),
    }
    return level_stats.withColumns(ratios)


def recall_by_scenario(
    scores: DataFrame, transactions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute scored and detected fraud counts, recall and missed amount per ``fraud_type``."""
    fraud_scores = (
        filter_labelled_scores(scores)
        .filter("is_fraud")
        .select(*group_cols, "transaction_id", "probability")
    )
    flagged = is_flagged(col("probability"))
    return (
        with_details(fraud_scores, transactions, "fraud_type", "amount")
        .groupBy(*group_cols, "fraud_type")
        .agg(
            count("*").alias("fraud_count"),
            count_if(flagged).alias("caught"),
            (count_if(flagged) / count("*")).alias("recall"),
            null_to_zero(F.sum(when(~flagged, col("amount")))).alias("missed_amount"),
        )
    )


def metrics_by_customer_type(
    scores: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute classification metrics per customer type, with a null type for unmatched rows."""
    customer_types = customers.select("customer_id", "customer_type")
    customer_scores = with_details(scores, transactions, "customer_id")
    staged = stage(
        customer_scores.select(*group_cols, "customer_id", "probability", "is_fraud"),
        "cases",
    )
    segment_cols = [*group_cols, "customer_type"]
    return compute_classification_metrics(
        lookup_join(staged, customer_types, "customer_id"), segment_cols
    ).select(
        *segment_cols,
        "row_count",
        "fraud_count",
        "precision",
        "recall",
        "roc_auc",
        "pr_auc",
    )


def get_daily_top_risks(
    scored: DataFrame,
    customers: DataFrame,
    top_n: int = 10,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return each day's ``top_n`` riskiest transactions, keeping the highest score of duplicates.

    A transaction in the daily top N is also in the top N of the partition that holds its highest
    score. Each partition is therefore ranked first, in tasks of bounded size, and only those
    candidates are ranked across the day.

    ``source`` is a cheaper table with the same row count, to count in place of ``scored``.
    """
    dedup_keys = ["transaction_id", "customer_id", "amount"]

    def select_top_n(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        deduplicated = df.groupBy(*group_cols, *dedup_keys).agg(
            F.max("probability").alias("probability")
        )
        # Spark applies the rank limit before the shuffle, so no task receives a whole day.
        risk_window = Window.partitionBy(*group_cols).orderBy(
            desc("probability"), "transaction_id"
        )
        ranked = deduplicated.withColumn("queue_rank", row_number().over(risk_window))
        return ranked.filter(col("queue_rank") <= top_n)

    partition_cols = {
        "txn_date": to_calendar_date("timestamp"),
        "_partition": spark_partition_id(),
    }
    num_tasks = required_task_count(
        scored.sparkSession, (scored if source is None else source).count()
    )
    partitioned = repartition_by_keys(
        scored.select(*alias_columns(partition_cols), *dedup_keys, "probability"),
        [*partition_cols],
        num_tasks,
    )
    customer_types = customers.select("customer_id", "customer_type")
    return select_top_n(
        select_top_n(partitioned, [*partition_cols]), ["txn_date"]
    ).join(customer_types, "customer_id", "left")


def spot_check(
    features: DataFrame,
    model: TreeModel,
    sample_size: int = 10,
    include_fraud: bool = True,
) -> DataFrame:
    """Score the first ``sample_size // 2`` rows of each class; return predictions and accuracy."""
    samples = (
        features.filter(col("is_fraud") == label)
        .orderBy("transaction_id", "txn_sequence")
        .limit(sample_size // 2)
        for label in ([True, False] if include_fraud else [False])
    )
    # The shuffle prevents Spark from pushing the scoring below the limits.
    scored = with_prediction(
        reduce(DataFrame.unionByName, samples).repartition(1), model
    )
    is_correct = is_flagged(col("probability")) == col("is_fraud")
    result_struct = struct(
        "transaction_id",
        "txn_sequence",
        "probability",
        "prediction",
        col("is_fraud").alias("actual"),
        is_correct.alias("correct"),
        *_AUDITED_FEATURES,
    )
    summary = scored.agg(
        collect_list(result_struct).alias("checked"),
        count("*").alias("tested"),
        avg(is_correct.cast("int")).alias("share_correct"),
    )
    return summary.select(inline("checked"), "tested", "share_correct")
