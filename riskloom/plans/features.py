"""The feature table job, standalone jobs for each feature group, and feature reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.feature_columns import outlier_columns
from riskloom.operators import features, profiles
from riskloom.operators.drift import compute_monthly_psi
from riskloom.operators.estimates import (
    estimate_feature_quantiles,
    estimate_weekly_distinct_counts,
)
from riskloom.operators.splits import time_split_train_predicate
from riskloom.operators.summaries import (
    preview_features,
    profile_feature_classes,
    summarise_features,
)
from riskloom.plans.shared_tables import current_features, load_or_build_features
from riskloom.plans.support import resolve_output_folder, log_summary
from riskloom.rules import DEFAULT_RULES
from riskloom.sources.tables import read_table, write_table


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the feature table of all transactions as ``features.parquet``, and return it.

    Training and batch scoring both start from this table. It has a row for every input row, copies
    included.
    """
    output_dir = resolve_output_folder(spark, output_dir, "features")
    features_df = write_table(current_features(spark, data_dir), output_dir, "features")
    log_summary("Feature table", summarise_features(features_df))
    log_summary("Preview", preview_features(features_df))
    return features_df


def feature_summary(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Count the rows, features and fraud rows in the stored feature table."""
    return summarise_features(load_or_build_features(spark, data_dir, feature_dir))


def feature_preview(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Return selected columns from the first ``size`` rows of the stored feature table."""
    return preview_features(load_or_build_features(spark, data_dir, feature_dir), size)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's date parts and its weekend, night and salary-week flags.

    Spending follows calendar patterns, and account takeovers are more common at night.
    """
    return features.with_calendar_features(_read_transactions(spark, data_dir)).select(
        "transaction_id",
        "hour_of_day",
        "day_of_week",
        "day_of_month",
        "month",
        "is_weekend",
        "is_night",
        "is_salary_week",
        "timestamp_epoch",
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each transaction differs from the same customer's previous one.

    A sudden jump in amount or place is an early sign of a stolen card. Ties in time go by id.
    """
    return features.with_lag_features(_read_transactions(spark, data_dir)).select(
        "customer_id",
        "txn_sequence",
        "transaction_id",
        "time_since_last_txn",
        "prev_amount",
        "amount_change",
        "is_city_change",
        "is_same_merchant",
    )


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer activity over rolling windows from one hour to thirty days.

    Fraud tends to come in bursts. Window bounds are inclusive, so a window includes all of the
    customer's transactions in the same second as the current row.
    """
    return features.with_velocity_features(_read_transactions(spark, data_dir)).select(
        "transaction_id",
        "customer_id",
        *features.VELOCITY_COLUMNS,
        "amount_avg_7d",
        "amount_avg_30d",
        "amount_max_7d",
        "amount_max_30d",
    )


def rolling_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct merchants and cities over a rolling 7-day window.

    A card used in many new locations may have been cloned. The counts are exact.
    """
    return features.with_distinct_features(_read_transactions(spark, data_dir)).select(
        "transaction_id", "customer_id", "unique_merchants_7d", "unique_cities_7d"
    )


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 7-day distinct merchant and city counts from hashed names, one row per transaction.

    Repeat visits are pre-aggregated before the shuffle, which helps with very active accounts.
    """
    return estimate_weekly_distinct_counts(_read_transactions(spark, data_dir))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each transaction's amount and hour deviate from its customer's baseline.

    An amount that is normal for one customer can be anomalous for another.
    """
    return features.with_behaviour_features(_read_transactions(spark, data_dir)).select(
        "transaction_id", *features.BEHAVIOUR_COLUMNS
    )


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's impact on the account balance.

    Fraudsters drain accounts, so the fraction withdrawn matters more than the absolute amount.
    Stored balances are used without validation.
    """
    return features.with_balance_features(_read_transactions(spark, data_dir)).select(
        "transaction_id",
        "balance_change_pct",
        "balance_impact_ratio",
        "is_low_balance",
        "is_large_withdrawal",
    )


def merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's merchant profile, first-visit flag and category risk score.

    A first visit to a rare or high-risk merchant is more suspicious than a routine one.
    """
    return features.with_merchant_features(_read_transactions(spark, data_dir)).select(
        "transaction_id",
        "merchant_txn_count",
        "merchant_avg_amount",
        "merchant_fraud_count",
        "is_first_merchant_txn",
        "category_risk_score",
    )


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's type, status, city tier and direction as integers for the model.

    The encodings are fixed, so they are consistent between training and scoring.
    """
    return features.with_encoded_features(_read_transactions(spark, data_dir)).select(
        "transaction_id",
        "transaction_type_encoded",
        "status_encoded",
        "city_tier_encoded",
        "is_credit_encoded",
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's amount and hour statistics over their full history.

    This is the baseline for the z-scores. Standard deviations default to 1 for a customer with a
    single row.
    """
    return profiles.profile_customers(_read_transactions(spark, data_dir))


def merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's transaction count, average amount and confirmed fraud count.

    Rows with a null merchant name form one group.
    """
    return profiles.profile_merchants(_read_transactions(spark, data_dir))


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer and merchant profiles as of each transaction's timestamp.

    Unlike full-history profiles, these do not leak future data.
    """
    profiles_df = profiles.with_point_in_time_profiles(
        _read_transactions(spark, data_dir)
    )
    return profiles_df.withColumns(outlier_columns(DEFAULT_RULES)).select(
        "transaction_id",
        "customer_total_txns",
        "customer_avg_amount",
        "amount_zscore",
        "merchant_txn_count",
        "merchant_avg_amount",
        "merchant_prior_fraud_count",
    )


def feature_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's distribution for fraudulent and legitimate transactions.

    This shows which features separate the classes before any model is trained.
    """
    return profile_feature_classes(current_features(spark, data_dir))


def feature_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 256
) -> DataFrame:
    """Estimate equal-frequency bin boundaries for every feature.

    Histogram-based tree learners use such boundaries as split candidates.
    """
    return estimate_feature_quantiles(current_features(spark, data_dir), bins)


def feature_drift(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the training set.

    The training set comes from the time-based split. A PSI above about 0.25 is commonly taken as a
    reason to retrain.
    """
    features_df = load_or_build_features(spark, data_dir, feature_dir)
    return compute_monthly_psi(features_df, time_split_train_predicate(features_df))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")
