"""Validate scoring requests and build their features without transaction history."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    hour,
    lit,
    nullifzero,
    weekday,
    when,
)

from riskloom.functions.columns import ColumnMap, build_cast_exprs
from riskloom.functions.feature_columns import (
    balance_columns,
    calendar_columns,
    payment_columns,
)
from riskloom.functions.numeric import to_indicator, safe_divide
from riskloom.rules import DEFAULT_RULES, FeatureRules
from riskloom.schemas import DOUBLE, FEATURES, REQUIRED_REQUEST_FIELDS, record

# Default values imputed for history features when a request is scored without history.
HISTORY_FEATURE_DEFAULTS = {
    "amount_zscore": 0.0,
    "is_high_amount": 0,
    "is_low_amount": 0,
    "amount_change": 0.0,
    "amount_vs_avg_7d": 1.0,
    "amount_vs_max_30d": 0.5,
    "time_since_last_txn": 3600.0,
    "is_same_merchant": 0,
    "txn_sequence": 100,
    "txn_count_1h": 1,
    "txn_count_6h": 3,
    "txn_count_24h": 5,
    "txn_count_7d": 30,
    "unique_merchants_7d": 10,
    "unique_cities_7d": 1,
    "merchant_txn_count": 1000,
    "customer_total_txns": 300,
}

# Features imputed as multiples of the request amount.
AMOUNT_MULTIPLIERS = {
    "amount_sum_1h": 1,
    "amount_sum_6h": 2,
    "amount_sum_24h": 3,
    "amount_sum_7d": 15,
    "merchant_avg_amount": 1,
}

NUMERIC_HINTS = ("time_since_last_txn", "txn_count_24h", "amount_sum_24h")

# Features that are constant across all requests scored without history.
CONSTANT_FEATURES = {
    *HISTORY_FEATURE_DEFAULTS,
    "status_encoded",
    "is_credit_encoded",
} - set(NUMERIC_HINTS)

# Callers may supply time_since_last_txn with fractional seconds.
_REQUEST_FEATURES_SCHEMA = record(
    **{field.name: field.dataType for field in FEATURES}
    | {"time_since_last_txn": DOUBLE}
)


def field_failure_conditions() -> ColumnMap:
    """Return each validated field's failure condition, in reporting order; null counts as a pass."""

    def is_out_of_range(
        name: str, upper_bound: float = math.nextafter(math.inf, 0)
    ) -> Column:
        # Spark sorts NaN above every number, so an upper bound rejects it along with infinity.
        return ~col(name).between(0, upper_bound)

    conditions = {name: col(name).isNull() for name in REQUIRED_REQUEST_FIELDS.names}
    conditions["amount"] |= is_out_of_range("amount") | (col("amount") == 0)
    conditions["balance_before"] |= is_out_of_range("balance_before")
    conditions["hour_of_day"] = is_out_of_range("hour_of_day", 23)
    return conditions | {name: is_out_of_range(name) for name in NUMERIC_HINTS}


def failed_field_names(conditions: ColumnMap) -> list[Column]:
    """Return one column per failure condition: the field name where it is true, otherwise null."""
    return [when(condition, name) for name, condition in conditions.items()]


def with_validation(requests: DataFrame) -> DataFrame:
    """Add ``failed_fields`` and ``is_valid``."""
    failed_fields = concat_ws(",", *failed_field_names(field_failure_conditions()))
    validated = requests.withColumn("failed_fields", failed_fields)
    return validated.withColumn("is_valid", col("failed_fields") == "")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with their original columns."""
    return with_validation(requests).filter("is_valid").select(*requests.columns)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their ``failed_fields``."""
    return with_validation(requests).filter("NOT is_valid").drop("is_valid")


def with_transaction_columns(requests: DataFrame) -> DataFrame:
    """Add the transaction columns that represent each request as a successful debit."""
    return requests.withColumns(
        {
            "is_credit": lit(False),
            "status": lit("SUCCESS"),
            "balance_after": col("balance_before") - col("amount"),
        }
    )


def imputed_feature_columns(
    rules: FeatureRules = DEFAULT_RULES, aligned: bool = False
) -> ColumnMap:
    """Return the 42 features for :func:`with_transaction_columns` rows, using hints and defaults.

    Default scoring differs from the feature table in four ways: weeks start on Monday, a payment
    from an empty account has full balance impact, ``income`` is not a known category, and a hint
    of 0 is treated as missing. ``aligned`` removes all four differences.
    """
    if not aligned:
        spending_risk = {
            name: risk for name, risk in rules.category_risk.items() if name != "income"
        }
        rules = replace(rules, category_risk=spending_risk)
    columns = {
        **{name: lit(value) for name, value in HISTORY_FEATURE_DEFAULTS.items()},
        **{
            name: col("amount") * multiplier
            for name, multiplier in AMOUNT_MULTIPLIERS.items()
        },
        **payment_columns(rules),
        **calendar_columns(rules, coalesce("hour_of_day", hour("timestamp"))),
        "is_city_change": to_indicator(col("is_new_city")),
        "is_first_merchant_txn": to_indicator(col("is_new_merchant")),
    }
    for name in NUMERIC_HINTS:
        hint = col(name) if aligned else nullifzero(name)
        columns[name] = coalesce(hint, columns[name])
    if not aligned:
        columns |= balance_columns(rules, impact_without_funds=1.0)
        columns["day_of_week"] = weekday("timestamp") + 1
    columns["balance_change_pct"] = safe_divide(
        -col("amount"), col("balance_before"), otherwise=0.0
    )
    return columns


def build_imputed_features(
    requests: DataFrame,
    keep: Sequence[str] = ("request_id",),
    rules: FeatureRules = DEFAULT_RULES,
    aligned: bool = False,
) -> DataFrame:
    """Return ``keep`` and the :func:`imputed_feature_columns` of valid requests, in model order."""
    features = with_transaction_columns(requests).withColumns(
        imputed_feature_columns(rules, aligned)
    )
    return features.selectExpr(*keep, *build_cast_exprs(_REQUEST_FEATURES_SCHEMA))
