"""Point-in-time request features computed from transaction history.

This is an as-of join implemented as a union. Requests are inserted into their customer's and
merchant's timelines, after all transactions with the same timestamp. They read the window measures
without contributing to them, so requests never affect each other and are never joined to
individual history rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from riskloom.functions.columns import ColumnMap, alias_columns, build_cast_exprs
from riskloom.functions.feature_columns import payment_columns
from riskloom.functions.numeric import Moments, to_indicator, null_to_zero
from riskloom.operators.features import (
    CITIES_7D,
    MERCHANT_LAST_SEEN,
    MERCHANTS_7D,
    LAG_SOURCE_COLUMNS,
    PREVIOUS_TXN,
    VELOCITY_WINDOWS,
    history_columns,
    velocity_measure,
)
from riskloom.operators.profiles import customer_profile_columns, with_epoch_second
from riskloom.operators.requests import with_transaction_columns
from riskloom.operators.running import LastSeen, RunningMoments, RunningSums
from riskloom.operators.skew import fits_broadcast
from riskloom.operators.timeline import Timeline
from riskloom.rules import DEFAULT_RULES, FeatureRules
from riskloom.schemas import FEATURES, TIME

HISTORY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "timestamp",
    "amount",
    "merchant_name",
    "city",
)

_ORDER_COLUMNS = ("second", "timestamp", "is_request", "transaction_id")
_CITY_LAST_SEEN = LastSeen("city_seen", "city")


def build_history_features(
    requests: DataFrame,
    transactions: DataFrame,
    keep: Sequence[str] = ("request_id",),
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``keep`` columns and features, treating each valid request as the next transaction."""
    max_timestamp = requests.agg(F.max("timestamp").cast("string")).first()[0]
    history = transactions.filter(col("timestamp") <= lit(max_timestamp).cast(TIME))
    customer_history, merchant_history = (
        _prefilter_history(history, requests.select(key).distinct())
        for key in ("customer_id", "merchant_name")
    )
    history_aggregates = compute_history_aggregates(
        requests, customer_history, keep, rules, merchant_history
    )
    return finalize_history_features(history_aggregates, keep, rules)


def compute_history_aggregates(
    requests: DataFrame,
    transactions: DataFrame,
    keep: Sequence[str],
    rules: FeatureRules,
    merchant_transactions: DataFrame,
) -> DataFrame:
    """Aggregate ``transactions`` as of each request's timestamp, excluding the request itself.

    Merchant aggregates are computed from ``merchant_transactions``.
    """
    request_txns = with_transaction_columns(requests)
    request_struct = struct(
        *dict.fromkeys(["request_id", *keep]),
        "balance_before",
        "balance_after",
        *alias_columns(payment_columns(rules)),
    )
    events = _union_history_and_requests(
        transactions, request_txns.select(*HISTORY_COLUMNS, request_struct.alias("own"))
    )
    by_customer = Timeline.of(events, ["customer_id"], _ORDER_COLUMNS).measure(
        *(
            replace(measure, among="NOT is_request")
            for measure in (
                PREVIOUS_TXN,
                MERCHANT_LAST_SEEN,
                MERCHANTS_7D,
                _CITY_LAST_SEEN,
                CITIES_7D,
            )
        ),
        velocity_measure(VELOCITY_WINDOWS, ["30d"], "booked_amount"),
        RunningMoments("amounts", "booked_amount"),
        reading=(*LAG_SOURCE_COLUMNS, "booked_amount"),
    )
    customer_stats = by_customer.filter("is_request").drop(*keep).select("*", "own.*")

    events = _union_history_and_requests(
        merchant_transactions, request_txns.select(*HISTORY_COLUMNS, "request_id")
    )
    booked_amount = col("booked_amount")
    sums = {
        "merchant_visits": to_indicator(booked_amount.isNotNull()),
        "merchant_takings": booked_amount,
    }
    by_merchant = Timeline.of(events, ["merchant_name"], _ORDER_COLUMNS).measure(
        RunningSums(sums)
    )
    merchant_stats = by_merchant.filter("is_request").select("request_id", *sums)

    # Both sides have one row per request, so use a sort-merge join instead of a broadcast.
    return customer_stats.join(merchant_stats.hint("merge"), "request_id")


def finalize_history_features(
    history_aggregates: DataFrame, keep: Sequence[str], rules: FeatureRules
) -> DataFrame:
    """Add each request to its :func:`compute_history_aggregates` values and derive the features."""
    amount = col("amount")
    amount_moments = Moments.stored_as("amounts").merge(Moments.of_value(amount))
    merchant_txn_count = null_to_zero("merchant_visits") + 1
    updated_cols: ColumnMap = {
        **customer_profile_columns(amount_moments),
        "txn_sequence": amount_moments.size,
        "amount_max_30d": greatest("amount_max_30d", amount),
        "merchant_txn_count": merchant_txn_count,
        "merchant_avg_amount": (null_to_zero("merchant_takings") + amount)
        / merchant_txn_count,
    }
    for window in VELOCITY_WINDOWS:
        updated_cols[f"txn_count_{window}"] = col(f"txn_count_{window}") + 1
        updated_cols[f"amount_sum_{window}"] = col(f"amount_sum_{window}") + amount
    for distinct_count, last_seen in (
        (MERCHANTS_7D, MERCHANT_LAST_SEEN),
        (CITIES_7D, _CITY_LAST_SEEN),
    ):
        already_counted = to_indicator(
            col("second") - col(last_seen.name) <= distinct_count.seconds
        )
        updated_cols[distinct_count.name] = (
            col(distinct_count.name) + 1 - already_counted
        )
    features = history_aggregates.withColumns(updated_cols).withColumns(
        history_columns(rules)
    )
    return features.selectExpr(*keep, *build_cast_exprs(FEATURES))


def _prefilter_history(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``history`` to ``keys`` if they can be broadcast; otherwise skip it to avoid a shuffle."""
    return (
        history.join(keys, keys.columns, "left_semi")
        if fits_broadcast(keys)
        else history
    )


def _union_history_and_requests(
    transactions: DataFrame, requests: DataFrame
) -> DataFrame:
    history = transactions.select(
        *HISTORY_COLUMNS,
        col("amount").alias("booked_amount"),
        lit(False).alias("is_request"),
    )
    tagged_requests = requests.withColumn("is_request", lit(True))
    return with_epoch_second(
        history.unionByName(tagged_requests, allowMissingColumns=True)
    )
