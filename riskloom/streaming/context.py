"""Context hints for arriving requests, from the same customer's earlier requests.

The memory is two stored tables, not per-customer stream state: a pooled account's merchants and
its day of requests would not fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, lit, max_by, struct

from riskloom.operators.request_context import (
    ARRIVAL_ORDER,
    CONTEXT_SCHEMA,
    with_request_context,
)
from riskloom.operators.requests import filter_valid_requests
from riskloom.operators.skew import lookup_join
from riskloom.plans.support import resolve_output_folder
from riskloom.schemas import DOUBLE, LONG, TEXT, TIME, record
from riskloom.sources.folders import join_path
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.scratch import stage
from riskloom.streaming.layout import (
    PARTITION_SCHEMA,
    partition_pruning_filter,
    with_partition_columns,
)
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run_stream,
)

_REQUEST_HISTORY_SCHEMA = record(
    PARTITION_SCHEMA,
    received_at=TIME,
    request_id=LONG,
    customer_id=TEXT,
    amount=DOUBLE,
    merchant_name=TEXT,
    city=TEXT,
)
_CUSTOMER_MERCHANT_KEYS = ["customer_id", "merchant_name"]


def stream_request_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute and store context features for each valid request.

    These are the time since the previous request, 24-hour activity, and the new-merchant and
    new-city flags.
    """
    output_dir = resolve_output_folder(spark, output_dir, "context")
    enriched_schema = record(_REQUEST_HISTORY_SCHEMA, CONTEXT_SCHEMA)
    history_store = _RequestHistoryStore(
        KeyedTable(
            spark,
            join_path(output_dir, "context"),
            enriched_schema,
            ["request_id"],
            PARTITION_SCHEMA.names,
        ),
        KeyedTable(
            spark,
            join_path(output_dir, "latest_visits"),
            _REQUEST_HISTORY_SCHEMA,
            _CUSTOMER_MERCHANT_KEYS,
            ["bucket"],
        ),
    )
    requests_df = filter_valid_requests(
        read_table_stream(spark, data_dir, "scoring_requests", pace)
    )
    input_df = with_partition_columns(requests_df, "received_at").select(
        *_REQUEST_HISTORY_SCHEMA.names
    )
    run_stream(
        input_df, lambda batch_df, _: history_store.take_in(batch_df), output_dir, pace
    )
    return history_store.requests.read().select(
        "request_id", "customer_id", *CONTEXT_SCHEMA.names
    )


@dataclass(frozen=True)
class _RequestHistoryStore:
    """Stores all requests with their context, and the latest request per customer and merchant."""

    requests: KeyedTable
    latest_visits: KeyedTable

    def take_in(self, batch_df: DataFrame) -> None:
        """Compute and upsert context for ``batch_df`` and for stored requests ordered after it."""
        combined_df = batch_df.withColumn("is_due", lit(True))
        if self.requests.exists():
            combined_df = combined_df.unionByName(self._relevant_past(batch_df))
        deduplicated_df = combined_df.groupBy(*_REQUEST_HISTORY_SCHEMA.names).agg(
            bool_or("is_due").alias("is_due")
        )
        staged_df = stage(deduplicated_df, "context")
        self.requests.upsert(with_request_context(staged_df).filter("is_due"))
        latest_request = max_by(
            struct(*_REQUEST_HISTORY_SCHEMA.names), struct(*ARRIVAL_ORDER)
        ).alias("latest")
        visits_df = (
            staged_df.filter("is_due")
            .groupBy(*_CUSTOMER_MERCHANT_KEYS)
            .agg(latest_request)
        )
        self.latest_visits.upsert(visits_df.select("latest.*"))

    def _relevant_past(self, batch_df: DataFrame) -> DataFrame:
        """Return the history ``batch_df`` needs: the last day's requests and the latest per merchant.

        For customers with out-of-order requests, return the full history instead, reading only
        those customers' buckets.
        """
        sort_key = struct(*ARRIVAL_ORDER)
        customer_starts_df = stage(
            batch_df.groupBy("customer_id").agg(F.min(sort_key).alias("start")),
            "starts",
        )

        def select_customer_history(
            customers_df: DataFrame, stored_df: DataFrame
        ) -> DataFrame:
            joined_df = lookup_join(stored_df, customers_df, "customer_id", "inner")
            return joined_df.select(
                *_REQUEST_HISTORY_SCHEMA.names,
                (sort_key >= col("start")).alias("is_due"),
            )

        def collect_buckets(df: DataFrame) -> list[int]:
            return df.agg(collect_set("bucket")).first()[0]

        stored_visits_df = self.latest_visits.read(
            col("bucket").isin(collect_buckets(batch_df))
        )
        visits_df = stage(
            select_customer_history(customer_starts_df, stored_visits_df), "visits"
        )
        history_df = visits_df.unionByName(
            select_customer_history(
                customer_starts_df,
                self.requests.read(partition_pruning_filter(batch_df, 1, 0)),
            )
        )
        affected_visits_df = visits_df.filter("is_due")
        if not (buckets := collect_buckets(affected_visits_df)):
            return history_df
        late_customers_df = customer_starts_df.join(
            affected_visits_df.select("customer_id").distinct(), "customer_id"
        )
        return history_df.unionByName(
            select_customer_history(
                late_customers_df, self.requests.read(col("bucket").isin(buckets))
            )
        )
