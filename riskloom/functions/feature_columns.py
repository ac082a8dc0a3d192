"""Feature expressions shared by the feature table and request scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, dayofweek

from riskloom.functions.columns import ColumnMap, map_lookup
from riskloom.functions.numeric import to_indicator, null_to_zero, safe_divide, zscore
from riskloom.rules import FeatureRules

_SUNDAY, _SATURDAY = 1, 7


def calendar_columns(rules: FeatureRules, hour: Column | None = None) -> ColumnMap:
    """Return date parts and calendar flags for ``timestamp``, optionally overriding its hour."""
    hour = F.hour("timestamp") if hour is None else hour
    weekday = dayofweek("timestamp")
    day = dayofmonth("timestamp")
    return {
        "hour_of_day": hour,
        "day_of_week": weekday,
        "day_of_month": day,
        "is_weekend": to_indicator(weekday.isin(_SATURDAY, _SUNDAY)),
        "is_night": to_indicator(hour <= rules.last_night_hour),
        "is_salary_week": to_indicator(day <= rules.last_salary_day),
    }


def balance_columns(
    rules: FeatureRules, impact_without_funds: float = 0.0
) -> ColumnMap:
    """Return features describing a transaction's impact on the account balance."""
    balance_before = col("balance_before")
    balance_after = col("balance_after")
    impact_ratio = safe_divide(
        col("amount"), balance_before, otherwise=impact_without_funds
    )
    return {
        "balance_change_pct": safe_divide(
            balance_after - balance_before, balance_before, otherwise=0.0
        ),
        "balance_impact_ratio": impact_ratio,
        "is_low_balance": to_indicator(balance_after < rules.low_balance),
        "is_large_withdrawal": to_indicator(
            ~col("is_credit") & (impact_ratio > rules.large_withdrawal_share)
        ),
    }


def encoded_columns(rules: FeatureRules) -> ColumnMap:
    """Encode categorical columns with fixed integer codes that do not depend on the data."""
    return {
        "transaction_type_encoded": map_lookup(
            "transaction_type", rules.type_codes, rules.other_type_code
        ),
        "status_encoded": map_lookup(
            "status", rules.status_codes, rules.other_status_code
        ),
        "city_tier_encoded": map_lookup(
            "city", rules.city_tiers, rules.other_city_tier
        ),
        "is_credit_encoded": col("is_credit").cast("int"),
    }


def category_risk(rules: FeatureRules) -> Column:
    """Look up the prior risk score for ``merchant_category``."""
    return map_lookup(
        "merchant_category", rules.category_risk, rules.other_category_risk
    )


def payment_columns(rules: FeatureRules) -> ColumnMap:
    """Return all model features that depend only on the current transaction."""
    return {
        **calendar_columns(rules),
        **balance_columns(rules),
        **encoded_columns(rules),
        "category_risk_score": category_risk(rules),
    }


def lag_columns() -> ColumnMap:
    """Return lag features from the ``previous`` struct, which is null for a first transaction."""
    prev_amount = col("previous.amount")
    return {
        "time_since_last_txn": null_to_zero(col("second") - col("previous.second")),
        "prev_amount": null_to_zero(prev_amount),
        "amount_change": safe_divide(
            col("amount") - prev_amount, prev_amount, otherwise=0.0
        ),
        "is_city_change": to_indicator(col("city") != col("previous.city")),
        "is_same_merchant": to_indicator(
            col("merchant_name") == col("previous.merchant_name")
        ),
    }


def outlier_columns(rules: FeatureRules) -> ColumnMap:
    """Return z-score features based on ``customer_avg_amount`` and ``customer_std_amount``."""
    amount_zscore = zscore(
        col("amount"), col("customer_avg_amount"), col("customer_std_amount")
    )
    return {
        "amount_zscore": amount_zscore,
        "is_high_amount": to_indicator(amount_zscore > rules.outlier_zscore),
        "is_low_amount": to_indicator(amount_zscore < -rules.outlier_zscore),
    }


def recent_baseline_columns() -> ColumnMap:
    """Return the ratios of the amount to its trailing 7-day mean and 30-day maximum."""
    amount = col("amount")
    weekly_mean = col("amount_sum_7d") / col("txn_count_7d")
    return {
        "amount_vs_avg_7d": safe_divide(amount, weekly_mean, otherwise=1.0),
        "amount_vs_max_30d": safe_divide(amount, col("amount_max_30d"), otherwise=1.0),
    }
