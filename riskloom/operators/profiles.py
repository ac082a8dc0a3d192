"""Customer and merchant profiles, over all history or as of each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from riskloom.functions.clock import to_epoch_seconds
from riskloom.functions.columns import ColumnMap
from riskloom.functions.numeric import Moments, to_indicator, sample_std
from riskloom.operators.running import RunningMoments, RunningSums
from riskloom.operators.skew import fits_broadcast, lookup_join, required_task_count
from riskloom.operators.timeline import Timeline
from riskloom.operators.trailing import RollingAggregates
from riskloom.sources.scratch import stage

TIME_ORDER = ("second", "timestamp", "transaction_id")


def with_epoch_second(rows: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add ``second``, the epoch time used for time gaps and rolling windows."""
    return rows.withColumn("second", to_epoch_seconds(timestamp_col))


def profile_customers(transactions: DataFrame) -> DataFrame:
    """Compute each customer's transaction count and the mean and stddev of amount and hour."""
    hour = F.hour("timestamp")
    return transactions.groupBy("customer_id").agg(
        count("*").alias("customer_total_txns"),
        avg("amount").alias("customer_avg_amount"),
        sample_std("amount").alias("customer_std_amount"),
        avg(hour).alias("customer_avg_hour"),
        sample_std(hour).alias("customer_std_hour"),
    )


def profile_merchants(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, mean amount and, for labelled input, fraud count per merchant name."""
    aggregates = [
        count("*").alias("merchant_txn_count"),
        avg("amount").alias("merchant_avg_amount"),
    ]
    if "is_fraud" in transactions.columns:
        aggregates.append(count_if("is_fraud").alias("merchant_fraud_count"))
    return transactions.groupBy("merchant_name").agg(*aggregates)


def with_merchant_profile(rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join ``rows`` to merchant profiles built from ``transactions``; a null name gets nulls."""
    profiles = profile_merchants(transactions)
    if not fits_broadcast(profiles):
        # Spark estimates an aggregate to be as large as its input. Materializing it exposes its
        # actual size, which often avoids shuffling the transactions.
        profiles = stage(profiles, "merchants")
    num_tasks = (
        1
        if fits_broadcast(profiles)
        else required_task_count(rows.sparkSession, transactions.count())
    )
    return lookup_join(
        rows, profiles, "merchant_name", source=transactions, tasks=num_tasks
    )


def with_known_merchant_profile(transactions: DataFrame) -> DataFrame:
    """Add the merchant's point-in-time profile as of each row's second; a null name gets zeros.

    For labelled input, ``merchant_prior_fraud_count`` counts fraud in strictly earlier seconds to
    avoid leaking the row's own label.
    """
    has_labels = "is_fraud" in transactions.columns
    is_fraud = col("is_fraud") if has_labels else lit(False)
    df = with_epoch_second(transactions).withColumn("fraud_mark", when(is_fraud, 1.0))
    running_totals = Timeline.of(
        df, ["merchant_name"], TIME_ORDER, whole_seconds=True
    ).measure(
        RunningSums(
            {
                "visits": lit(1),
                "takings": col("amount"),
                "fraud": to_indicator(is_fraud),
            }
        ),
        RollingAggregates("fraud_mark", counts={"fraud_this_second": 0}),
    )
    profile_cols = {
        "merchant_txn_count": col("visits"),
        "merchant_avg_amount": col("takings") / col("visits"),
    }
    if has_labels:
        profile_cols["merchant_prior_fraud_count"] = col("fraud") - col(
            "fraud_this_second"
        )
    has_name = col("merchant_name").isNotNull()
    return running_totals.select(
        *transactions.columns,
        *(
            when(has_name, column).otherwise(0).alias(name)
            for name, column in profile_cols.items()
        ),
    )


def customer_profile_columns(amount_moments: Moments) -> ColumnMap:
    """Return the customer profile columns derived from ``amount_moments``."""
    return {
        "customer_total_txns": amount_moments.size,
        "customer_avg_amount": amount_moments.mean,
        "customer_std_amount": amount_moments.std,
    }


def with_point_in_time_profiles(transactions: DataFrame) -> DataFrame:
    """Add the customer and merchant profiles as of each row's second."""
    df = with_epoch_second(transactions)
    timeline = Timeline.of(df, ["customer_id"], TIME_ORDER, whole_seconds=True)
    running_stats = timeline.measure(
        RunningMoments("amounts", "amount"), widen=with_known_merchant_profile
    )
    amount_moments = Moments.stored_as("amounts")
    return running_stats.withColumns(customer_profile_columns(amount_moments)).drop(
        "second", *amount_moments
    )


def profile_entities(transactions: DataFrame) -> DataFrame:
    """Profile customers and named merchants in a single aggregation; supports streaming input."""
    entities = transactions.unpivot(
        ["amount", "is_fraud"],
        [col("customer_id").alias("customer"), col("merchant_name").alias("merchant")],
        "entity_type",
        "entity_key",
    )
    return (
        entities.filter(col("entity_key").isNotNull())
        .groupBy("entity_type", "entity_key")
        .agg(
            count("*").alias("txn_count"),
            count_if("is_fraud").alias("fraud_count"),
            avg("amount").alias("avg_amount"),
            sample_std("amount").alias("std_amount"),
        )
    )
