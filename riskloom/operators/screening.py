"""Rule-based detection of suspicious transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from riskloom.functions.clock import SECONDS_PER_HOUR
from riskloom.functions.feature_columns import calendar_columns, lag_columns
from riskloom.operators.features import (
    MERCHANT_LAST_SEEN,
    PREVIOUS_TXN,
    build_customer_timeline,
    customer_stats_measure,
    velocity_measure,
    with_amount_outliers,
)
from riskloom.operators.running import LastSeen
from riskloom.operators.scenarios import VELOCITY_AMOUNT_RANGE
from riskloom.rules import DEFAULT_RULES, FeatureRules

# Transactions in different cities within this many seconds suggest a cloned card.
CLONING_GAP_SECONDS = SECONDS_PER_HOUR

# Minimum number of transactions within an hour that counts as a burst.
MIN_BURST_SIZE = 4


def detect_high_amounts(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return transactions far above the customer's mean amount, with trailing 24-hour totals."""
    windowed_df = build_customer_timeline(transactions).measure(
        customer_stats_measure("amount", col("amount")), velocity_measure(["24h"])
    )
    return (
        with_amount_outliers(windowed_df, rules)
        .filter(col("is_high_amount") == 1)
        .select(
            *transactions.columns, "amount_zscore", "txn_count_24h", "amount_sum_24h"
        )
    )


def detect_scenario_alerts(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return one alert per debit and matching fraud scenario. Fraud labels are not used."""
    base_columns = ("transaction_id", "customer_id", "timestamp", "amount", "is_credit")
    projected_df = transactions.select(
        *base_columns, "merchant_name", "city", "device_id"
    )
    windowed_df = build_customer_timeline(projected_df, distinct=True).measure(
        PREVIOUS_TXN,
        MERCHANT_LAST_SEEN,
        LastSeen("device_seen", "device_id"),
        customer_stats_measure("amount", col("amount")),
        velocity_measure(["1h"]),
    )
    debits_df = with_amount_outliers(windowed_df.filter(~col("is_credit")), rules)
    features_df = debits_df.withColumns(calendar_columns(rules) | lag_columns())

    is_city_change = col("is_city_change") == 1
    is_new_device = col("device_id").isNotNull() & col("device_seen").isNull()
    is_new_merchant = (
        col("merchant_name").isNotNull() & col(MERCHANT_LAST_SEEN.name).isNull()
    )
    is_burst = col("txn_count_1h") >= MIN_BURST_SIZE
    conditions = {
        "account_takeover": is_city_change & is_new_device & (col("is_night") == 1),
        "card_cloning": is_city_change
        & (col("time_since_last_txn") <= CLONING_GAP_SECONDS),
        "unusual_merchant": is_new_merchant & (col("is_high_amount") == 1),
        "velocity_attack": is_burst & col("amount").between(*VELOCITY_AMOUNT_RANGE),
    }
    matches = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return features_df.select(
        "transaction_id", explode(matches).alias("scenario"), "customer_id", "amount"
    )
