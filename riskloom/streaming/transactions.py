"""Incrementally updated tables that handle late, out-of-order and duplicate transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from riskloom.functions.clock import SECONDS_PER_DAY, WINDOW_SECONDS, to_epoch_seconds
from riskloom.operators.features import (
    VELOCITY_COLUMNS,
    VELOCITY_WINDOWS,
    build_customer_timeline,
    velocity_measure,
)
from riskloom.operators.profiles import profile_entities
from riskloom.operators.skew import lookup_join
from riskloom.plans.support import resolve_output_folder
from riskloom.schemas import DOUBLE, FEATURES, TEXT, TIME, record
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

_VELOCITY_INPUT_SCHEMA = record(
    PARTITION_SCHEMA,
    transaction_id=TEXT,
    customer_id=TEXT,
    timestamp=TIME,
    amount=DOUBLE,
)
_VELOCITY_SCHEMA = record(
    _VELOCITY_INPUT_SCHEMA, StructType([FEATURES[name] for name in VELOCITY_COLUMNS])
)
_MAX_WINDOW_SECONDS = WINDOW_SECONDS["7d"]


def stream_velocity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert rolling counts and sums per transaction, recomputing rows affected by late data.

    The output table also serves as the history, so a customer's history need not fit in task state.
    """
    output_dir = resolve_output_folder(spark, output_dir, "velocity")
    path = join_path(output_dir, "velocity")
    table = KeyedTable(
        spark,
        path,
        _VELOCITY_SCHEMA,
        ["transaction_id"],
        cluster_by=PARTITION_SCHEMA.names,
    )
    transactions_df = read_table_stream(spark, data_dir, "bank_transactions", pace)
    input_df = with_partition_columns(transactions_df, "timestamp").select(
        *_VELOCITY_INPUT_SCHEMA.names
    )
    run_stream(
        input_df,
        lambda batch_df, _: table.upsert(_recompute_affected_velocity(table, batch_df)),
        output_dir,
        pace,
    )
    return table.read().select("transaction_id", "customer_id", *VELOCITY_COLUMNS)


def stream_entity_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert customer and merchant profiles computed from deduplicated transactions.

    Deduplication has no watermark, so the state store retains every transaction ID on disk.
    """
    output_dir = resolve_output_folder(spark, output_dir, "profiles")
    transactions_df = read_table_stream(
        spark, data_dir, "bank_transactions", pace
    ).select("transaction_id", "customer_id", "merchant_name", "amount", "is_fraud")
    profiles_df = profile_entities(transactions_df.dropDuplicates(["transaction_id"]))
    key_columns = ["entity_type", "entity_key"]
    table = KeyedTable(
        spark, join_path(output_dir, "profiles"), profiles_df.schema, key_columns
    )
    run_stream(
        profiles_df, lambda updates_df, _: table.upsert(updates_df), output_dir, pace
    )
    return table.read()


def _recompute_affected_velocity(table: KeyedTable, batch_df: DataFrame) -> DataFrame:
    """Compute velocity features for new rows and for stored rows whose windows include them.

    Only stored rows within 7 days of the same customer's new rows are read. A row is affected
    if and only if its recomputed 7-day count exceeds the stored count.
    """
    epoch_seconds = to_epoch_seconds("timestamp")
    bounds_df = batch_df.groupBy("customer_id").agg(
        (F.min(epoch_seconds) - _MAX_WINDOW_SECONDS).alias("reach_start"),
        (F.max(epoch_seconds) + _MAX_WINDOW_SECONDS).alias("reach_end"),
    )
    stored_df = table.read(
        partition_pruning_filter(
            batch_df,
            _MAX_WINDOW_SECONDS // SECONDS_PER_DAY,
            _MAX_WINDOW_SECONDS // SECONDS_PER_DAY,
        )
    )
    history_df = (
        lookup_join(stored_df, bounds_df, "customer_id", "inner")
        .filter(epoch_seconds.between(col("reach_start"), col("reach_end")))
        .select(
            *_VELOCITY_INPUT_SCHEMA.names, col("txn_count_7d").alias("stored_count")
        )
    )
    merged_df = (
        batch_df.unionByName(history_df, allowMissingColumns=True)
        .groupBy(*_VELOCITY_INPUT_SCHEMA.names)
        .agg(coalesce(F.max("stored_count"), lit(0)).alias("stored_count"))
    )
    velocity_df = build_customer_timeline(stage(merged_df, "velocity")).measure(
        velocity_measure(VELOCITY_WINDOWS)
    )
    return velocity_df.filter(col("txn_count_7d") > col("stored_count"))
