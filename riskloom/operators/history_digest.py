"""Precomputed transaction history for feature lookups on many small request batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    max_by,
    sequence,
    struct,
)

from riskloom.functions.clock import WINDOW_SECONDS, to_epoch_seconds
from riskloom.functions.columns import alias_columns
from riskloom.functions.numeric import Moments, null_to_zero
from riskloom.operators.features import MERCHANT_LAST_SEEN, PREVIOUS_TXN
from riskloom.operators.profiles import TIME_ORDER, with_epoch_second
from riskloom.operators.request_history import (
    HISTORY_COLUMNS,
    finalize_history_features,
    compute_history_aggregates,
)
from riskloom.operators.running import RunningMoments
from riskloom.operators.skew import lookup_join
from riskloom.rules import DEFAULT_RULES, FeatureRules
from riskloom.sources.folders import join_path, exists
from riskloom.sources.scratch import stage

# No window is longer than a period, so a window extends at most into the previous period.
_PERIOD_SECONDS = max(WINDOW_SECONDS.values())
_CUSTOMER_MERCHANT_KEY = ["customer_id", "merchant_name"]


@dataclass(frozen=True)
class HistoryDigest:
    """Transactions partitioned by 30-day period, with pre-aggregated summaries of each period.

    A batch reads detail rows only for its customers and merchants, and only from the periods in
    each key's lookback range. Older history comes from the summaries.
    """

    detail: DataFrame
    customers: DataFrame
    merchants: DataFrame
    first_visits: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, base_path: str) -> "HistoryDigest":
        """Load the digest from ``base_path``, building any missing or incomplete tables."""
        spark = transactions.sparkSession

        def load_or_build(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
            path = join_path(base_path, name)
            if not exists(spark, join_path(path, "_SUCCESS")):
                df.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
            return spark.read.schema(df.schema).parquet(path)

        history_df = transactions.select(
            *HISTORY_COLUMNS, _period_index().alias("period")
        )
        detail = load_or_build(
            "detail", history_df.hint("rebalance", "period"), "period"
        )
        epoch_df = with_epoch_second(detail)

        customers = _build_customer_snapshots(epoch_df)
        merchants = detail.groupBy("merchant_name", "period").agg(
            count("*").alias("visits"), F.sum("amount").alias("takings")
        )
        first_visits = epoch_df.groupBy(*_CUSTOMER_MERCHANT_KEY).agg(
            F.min("second").alias("first_visit")
        )
        summaries = {
            "customers": customers,
            "merchants": merchants,
            "first_visits": first_visits,
        }
        return cls(
            detail, **{name: load_or_build(name, df) for name, df in summaries.items()}
        )

    def features(
        self,
        requests: DataFrame,
        keep: Sequence[str] = ("request_id",),
        rules: FeatureRules = DEFAULT_RULES,
    ) -> DataFrame:
        """Return the same rows as ``build_history_features``. The requests must be valid."""
        customer_ranges = _get_lookback_ranges(requests, "customer_id", 1)
        merchant_ranges = _get_lookback_ranges(requests, "merchant_name")
        df = compute_history_aggregates(
            requests,
            self._recent(customer_ranges),
            keep,
            rules,
            self._recent(merchant_ranges),
        )
        # Join the summaries to the key columns first to avoid shuffling wide rows for each one.
        prior_df = requests.select("request_id", *_CUSTOMER_MERCHANT_KEY)
        for join_keys, summary_df in self._summaries(
            requests, customer_ranges, merchant_ranges
        ):
            prior_df = lookup_join(prior_df, summary_df, join_keys, source=requests)
        df = df.join(
            prior_df.drop(*_CUSTOMER_MERCHANT_KEY).dropDuplicates(["request_id"]),
            "request_id",
        )

        full_history_cols = {
            **Moments.stored_as("older")
            .merge(Moments.stored_as("amounts"))
            .columns("amounts"),
            PREVIOUS_TXN.name: coalesce(PREVIOUS_TXN.name, "older_last"),
            MERCHANT_LAST_SEEN.name: coalesce(MERCHANT_LAST_SEEN.name, "first_visit"),
            "merchant_visits": col("merchant_visits") + null_to_zero("visits"),
            "merchant_takings": null_to_zero("merchant_takings")
            + null_to_zero("takings"),
        }
        return finalize_history_features(df.withColumns(full_history_cols), keep, rules)

    def _recent(self, ranges_df: DataFrame) -> DataFrame:
        """Read each key's transactions within its lookback range, pruning all other partitions."""
        periods = (
            ranges_df.select(explode(sequence("start", "end"))).distinct().collect()
        )
        pruned_df = self.detail.filter(
            col("period").isin([period for (period,) in periods])
        )
        matched_df = lookup_join(pruned_df, ranges_df, ranges_df.columns[0], "inner")
        return stage(
            matched_df.filter("period BETWEEN start AND end").select(*HISTORY_COLUMNS),
            "recent",
        )

    def _summaries(
        self,
        requests: DataFrame,
        customer_ranges: DataFrame,
        merchant_ranges: DataFrame,
    ) -> list[tuple[list[str], DataFrame]]:
        """Summarize history before each lookback range, by customer-merchant, merchant and customer."""

        def filter_prior_periods(
            summary_df: DataFrame, ranges_df: DataFrame
        ) -> DataFrame:
            return summary_df.join(ranges_df, ranges_df.columns[0]).filter(
                col("period") < col("start")
            )

        by_customer = filter_prior_periods(self.customers, customer_ranges).groupBy(
            "customer_id"
        )
        by_merchant = filter_prior_periods(self.merchants, merchant_ranges).groupBy(
            "merchant_name"
        )
        pairs_df = lookup_join(
            requests.select(*_CUSTOMER_MERCHANT_KEY).distinct(),
            customer_ranges,
            "customer_id",
        )
        prior_visits_df = self.first_visits.join(
            stage(pairs_df, "pairs"), _CUSTOMER_MERCHANT_KEY
        ).filter(col("first_visit") < col("start") * _PERIOD_SECONDS)
        merchant_aggs = (F.sum(name).alias(name) for name in ("visits", "takings"))
        latest_state_df = by_customer.agg(F.max("state").alias("state")).select(
            "customer_id", "state.*"
        )
        return [
            (
                _CUSTOMER_MERCHANT_KEY,
                prior_visits_df.select(*_CUSTOMER_MERCHANT_KEY, "first_visit"),
            ),
            (["merchant_name"], by_merchant.agg(*merchant_aggs)),
            (["customer_id"], latest_state_df),
        ]


def _build_customer_snapshots(df: DataFrame) -> DataFrame:
    """Return each customer's cumulative ``state`` at the end of each period with a transaction."""
    amount_stats = RunningMoments("older", "amount")
    period_stats_df = df.groupBy("customer_id", "period").agg(
        *alias_columns(
            Moments.of_group(col(amount_stats.value)).columns(amount_stats.name)
        ),
        max_by(struct(*PREVIOUS_TXN.columns), struct(*TIME_ORDER)).alias("older_last"),
    )
    cumulative_df = amount_stats.pooled(
        period_stats_df, Window.partitionBy("customer_id").orderBy("period")
    )
    # The struct's first field is the cumulative row count, so the maximum state is the latest.
    state = struct(*Moments.stored_as(amount_stats.name), "older_last")
    return cumulative_df.select("customer_id", "period", state.alias("state"))


def _get_lookback_ranges(
    requests: DataFrame, key: str, lookback_periods: int = 0
) -> DataFrame:
    """Return the ``start`` and ``end`` periods needed by the requests for each ``key``."""
    bounds = (F.min(_period_index()) - lookback_periods).alias("start"), F.max(
        _period_index()
    ).alias("end")
    return stage(requests.groupBy(key).agg(*bounds), "reach")


def _period_index() -> Column:
    return floor(to_epoch_seconds("timestamp") / _PERIOD_SECONDS)
