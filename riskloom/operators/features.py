"""Compute transaction features, either by group or as the full feature table.

Every transform returns one row per input row. Credits, failed payments and duplicates all count
as history. Rows are ordered by timestamp and then ID, so results do not depend on input order.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, stddev_samp, struct

from riskloom.functions.clock import WINDOW_SECONDS, to_epoch_seconds
from riskloom.functions.columns import ColumnMap, build_cast_exprs
from riskloom.functions.feature_columns import (
    balance_columns,
    calendar_columns,
    category_risk,
    lag_columns,
    encoded_columns,
    outlier_columns,
    payment_columns,
    recent_baseline_columns,
)
from riskloom.functions.numeric import (
    Moments,
    to_indicator,
    null_to_zero,
    stabilize_std,
    zscore,
)
from riskloom.operators.profiles import (
    TIME_ORDER,
    customer_profile_columns,
    with_known_merchant_profile,
    with_merchant_profile,
    with_epoch_second,
)
from riskloom.operators.running import (
    KeyAggregates,
    LastSeen,
    RowNumber,
    PreviousRow,
    RunningMoments,
)
from riskloom.operators.timeline import Timeline
from riskloom.operators.trailing import RollingDistinctCount, RollingAggregates
from riskloom.rules import DEFAULT_RULES, FeatureRules
from riskloom.schemas import FEATURES

VELOCITY_WINDOWS = ("1h", "6h", "24h", "7d")
VELOCITY_COLUMNS = tuple(
    f"{metric}_{window}"
    for metric in ("txn_count", "amount_sum")
    for window in VELOCITY_WINDOWS
)
BEHAVIOUR_COLUMNS = (
    "customer_total_txns",
    "amount_zscore",
    "is_high_amount",
    "is_low_amount",
    "hour_zscore",
    "amount_vs_avg_7d",
    "amount_vs_max_30d",
)

LAG_SOURCE_COLUMNS = ("amount", "city", "merchant_name")

TXN_SEQUENCE = RowNumber("txn_sequence")
PREVIOUS_TXN = PreviousRow("previous", ("second", *LAG_SOURCE_COLUMNS))
MERCHANT_LAST_SEEN = LastSeen("merchant_seen", "merchant_name")
MERCHANTS_7D = RollingDistinctCount(
    "unique_merchants_7d", "merchant_name", WINDOW_SECONDS["7d"]
)
CITIES_7D = RollingDistinctCount("unique_cities_7d", "city", WINDOW_SECONDS["7d"])


def velocity_measure(
    windows: Iterable[str], max_windows: Iterable[str] = (), value_col: str = "amount"
) -> RollingAggregates:
    """Define rolling counts and sums over ``windows``, and rolling maxima over ``max_windows``."""
    return RollingAggregates(
        value_col,
        counts={f"txn_count_{window}": WINDOW_SECONDS[window] for window in windows},
        sums={f"amount_sum_{window}": WINDOW_SECONDS[window] for window in windows},
        maxima={
            f"amount_max_{window}": WINDOW_SECONDS[window] for window in max_windows
        },
    )


def customer_stats_measure(name: str, value: Column) -> KeyAggregates:
    """Define the per-customer row count and ``value`` statistics; see :func:`customer_stats_std`."""
    agg_funcs = {"avg": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    aggregates = {
        f"customer_{stat}_{name}": agg_func(value)
        for stat, agg_func in agg_funcs.items()
    }
    return KeyAggregates({"customer_total_txns": count("*"), **aggregates})


def customer_stats_std(name: str) -> Column:
    """Return the stddev from :func:`customer_stats_measure`: 1 for one row, 0 for equal values."""
    return stabilize_std(
        *(col(f"customer_{stat}_{name}") for stat in ("std", "min", "max"))
    )


def build_customer_timeline(
    transactions: DataFrame,
    source: DataFrame | None = None,
    distinct: bool = False,
    tie_break: Sequence[str] = (),
) -> Timeline:
    """Build a timeline of each customer's transactions; see :meth:`Timeline.of` for the options."""
    return Timeline.of(
        with_epoch_second(transactions),
        ["customer_id"],
        TIME_ORDER,
        source=None if source is None else with_epoch_second(source),
        distinct=distinct,
        whole_seconds=True,
        tie_break=tie_break,
    )


def with_calendar_features(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add date parts, the weekend, night and salary-week flags, and epoch seconds."""
    extra_cols = {
        "month": month("timestamp"),
        "timestamp_epoch": to_epoch_seconds("timestamp"),
    }
    return transactions.withColumns(calendar_columns(rules) | extra_cols)


def with_balance_features(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add each payment's effect on the balance, and the low-balance and large-withdrawal flags."""
    return transactions.withColumns(balance_columns(rules))


def with_encoded_features(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add integer codes for type, status, city tier and direction."""
    return transactions.withColumns(encoded_columns(rules))


def with_lag_features(transactions: DataFrame) -> DataFrame:
    """Add a per-customer sequence number and the differences from the previous transaction."""
    df = build_customer_timeline(transactions).measure(TXN_SEQUENCE, PREVIOUS_TXN)
    sequence_cols = {"txn_sequence": col("txn_sequence").cast("int")}
    return df.withColumns(sequence_cols | lag_columns()).drop("second", "previous")


def with_velocity_features(transactions: DataFrame) -> DataFrame:
    """Add per-customer rolling counts and sums for all windows, and 7/30-day means and maxima."""
    long_windows = ("7d", "30d")
    df = build_customer_timeline(transactions).measure(
        velocity_measure(WINDOW_SECONDS, long_windows)
    )
    mean_cols = {
        f"amount_avg_{window}": col(f"amount_sum_{window}") / col(f"txn_count_{window}")
        for window in long_windows
    }
    return df.withColumns(mean_cols).drop("second")


def with_distinct_features(transactions: DataFrame) -> DataFrame:
    """Add exact distinct counts of each customer's merchants and cities over the last 7 days."""
    value_cols = (MERCHANTS_7D.value, CITIES_7D.value)
    df = build_customer_timeline(transactions).measure(
        MERCHANTS_7D, CITIES_7D, reading=value_cols
    )
    count_cols = (MERCHANTS_7D.name, CITIES_7D.name)
    return df.withColumns({name: col(name).cast("int") for name in count_cols}).drop(
        "second"
    )


def with_amount_outliers(
    df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add the amount z-score and outlier flags. Requires :func:`customer_stats_measure` on amount."""
    stabilized_df = df.withColumn("customer_std_amount", customer_stats_std("amount"))
    return stabilized_df.withColumns(outlier_columns(rules))


def with_behaviour_features(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add features comparing each row's amount and hour with all-time and recent baselines."""
    hour = F.hour("timestamp")
    customer_aggs = (
        customer_stats_measure("amount", col("amount")).aggregates
        | customer_stats_measure("hour", hour).aggregates
    )
    df = build_customer_timeline(transactions).measure(
        velocity_measure(["7d"], ["30d"]), KeyAggregates(customer_aggs)
    )
    feature_cols = {
        "hour_zscore": zscore(
            hour, col("customer_avg_hour"), customer_stats_std("hour")
        ),
        **recent_baseline_columns(),
    }
    features_df = with_amount_outliers(df, rules).withColumns(feature_cols)
    return features_df.select(*transactions.columns, *BEHAVIOUR_COLUMNS)


def with_merchant_features(
    transactions: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add the merchant profile, a first-transaction-at-merchant flag and the category risk score."""
    partition_cols = ["customer_id", "merchant_name"]
    order_cols = ["timestamp", "transaction_id"]
    numbered_df = Timeline.of(transactions, partition_cols, order_cols).measure(
        RowNumber("visit_no")
    )
    feature_cols = {
        "is_first_merchant_txn": to_indicator(col("visit_no") == 1),
        "category_risk_score": category_risk(rules),
    }
    return (
        with_merchant_profile(numbered_df, transactions)
        .withColumns(feature_cols)
        .drop("visit_no")
    )


def history_columns(rules: FeatureRules) -> ColumnMap:
    """Return the model feature expressions derived from the customer timeline measures."""
    return {
        **lag_columns(),
        **outlier_columns(rules),
        **recent_baseline_columns(),
        "is_first_merchant_txn": to_indicator(col(MERCHANT_LAST_SEEN.name).isNull()),
    }


def feature_table(
    transactions: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    *,
    point_in_time: bool = False,
) -> DataFrame:
    """Build the feature table: three identifiers, the 42 model features and the label, if present.

    By default, customer and merchant profiles cover the whole table, including later rows. With
    ``point_in_time`` they are computed as of each row's second, which prevents future leakage.
    """
    with_full_profile = partial(with_merchant_profile, transactions=transactions)
    add_merchant_profile = (
        with_known_merchant_profile if point_in_time else with_full_profile
    )
    return assemble_features(
        transactions, add_merchant_profile, rules, point_in_time=point_in_time
    )


def assemble_features(
    transactions: DataFrame,
    add_merchant_profile: Callable[[DataFrame], DataFrame],
    rules: FeatureRules = DEFAULT_RULES,
    *,
    point_in_time: bool = False,
    keep: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Build the feature table from complete customer histories, using ``add_merchant_profile``.

    All features that depend on the customer's other rows are computed in a single shuffle. Features
    default to 0 when the balance or merchant name they need is missing. The ``keep`` columns are
    passed through; see :meth:`Timeline.of` for ``source``.
    """
    label_cols = ["is_fraud"] if "is_fraud" in transactions.columns else []
    passthrough_cols = (
        "balance_before",
        "balance_after",
        "merchant_txn_count",
        "merchant_avg_amount",
    )
    row_features = {name: col(name) for name in passthrough_cols} | payment_columns(
        rules
    )

    def with_row_features(df: DataFrame) -> DataFrame:
        # Pack into a struct: sorts and windows copy rows field by field, and a struct is one field.
        packed = struct(
            *(null_to_zero(value).alias(name) for name, value in row_features.items()),
            *label_cols,
        )
        return (
            add_merchant_profile(df)
            .withColumn("settled", packed)
            .drop(*row_features, *label_cols)
        )

    if point_in_time:
        amount_stats = RunningMoments("amounts", "amount")
        profile_cols = customer_profile_columns(Moments.stored_as(amount_stats.name))
    else:
        amount_stats = customer_stats_measure("amount", col("amount"))
        profile_cols = {"customer_std_amount": customer_stats_std("amount")}

    # Among exact duplicates, the row flagged as the first visit must get the lowest sequence number.
    timeline = build_customer_timeline(
        transactions, source, tie_break=[MERCHANT_LAST_SEEN.name]
    )
    measured_df = timeline.measure(
        TXN_SEQUENCE,
        PREVIOUS_TXN,
        CITIES_7D,
        MERCHANTS_7D,
        MERCHANT_LAST_SEEN,
        velocity_measure(VELOCITY_WINDOWS, ["30d"]),
        amount_stats,
        widen=with_row_features,
        reading=LAG_SOURCE_COLUMNS,
    )
    return (
        measured_df.select("*", "settled.*")
        .withColumns(profile_cols)
        .withColumns(history_columns(rules))
        .selectExpr(
            "transaction_id",
            "customer_id",
            "timestamp",
            *build_cast_exprs(FEATURES),
            *label_cols,
            *keep,
        )
    )
