"""Streaming jobs that score incoming requests and JSON payloads."""

from collections.abc import Callable
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.functions.clock import truncate_to_hour
from riskloom.functions.verdicts import FRAUD
from riskloom.operators.history_digest import HistoryDigest
from riskloom.operators.requests import rejected_requests, filter_valid_requests
from riskloom.operators.scoring import (
    REQUEST_KEYS,
    score_payloads,
    answer_requests,
    build_responses,
)
from riskloom.plans.shared_tables import RESPONSES_FILE, read_responses
from riskloom.plans.support import resolve_output_folder
from riskloom.schemas import BOOLEAN, LONG, TEXT, record
from riskloom.sources.folders import join_path, fingerprint_files, make_folder
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.models import LIVE, load_model
from riskloom.sources.scratch import stage
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.text_files import write_json
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    batch_partition_path,
    run_stream,
)

_PAYLOAD_TOTALS_SCHEMA = record(
    payload_id=LONG, kind=TEXT, accepted=BOOLEAN, total=LONG, fraud_count=LONG
)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a response for each valid request and write invalid ones to ``rejected_requests``."""
    model = load_model(spark, model_dir or data_dir, model_name)
    score_batch = partial(answer_requests, model=model)
    return _run_scoring_stream(spark, data_dir, output_dir, pace, score_batch)


def stream_score_with_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming requests using point-in-time features from the stored transactions.

    The history digest is cached under ``output_dir`` and rebuilt only when its source files change.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    output_dir = resolve_output_folder(spark, output_dir, "responses")
    fingerprint = fingerprint_files(spark, table_path(data_dir, "bank_transactions"))
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    history = HistoryDigest.of(
        transactions_df, join_path(output_dir, f"history-{fingerprint}")
    )

    def score_batch(requests_df: DataFrame) -> DataFrame:
        return build_responses(
            history.features(filter_valid_requests(requests_df), REQUEST_KEYS), model
        )

    return _run_scoring_stream(spark, data_dir, output_dir, pace, score_batch)


def stream_batch_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write one row per JSON payload with its accepted flag, transaction count and fraud count.

    The stored ``payload_totals`` table also records the scoring time of each payload's micro-batch.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    output_dir = resolve_output_folder(spark, output_dir, "payload-totals")
    totals_dir = make_folder(spark, table_path(output_dir, "payload_totals"))

    def write_batch(payloads_df: DataFrame, batch_id: int) -> None:
        start_time = perf_counter()
        totals_df = stage(
            score_payloads(payloads_df, model).select(*_PAYLOAD_TOTALS_SCHEMA.names),
            "totals",
        )
        elapsed_ms = lit(round(1000 * (perf_counter() - start_time), 2))
        timed_df = totals_df.withColumn("processing_time_ms", elapsed_ms)
        timed_df.write.parquet(
            batch_partition_path(totals_dir, batch_id), mode="overwrite"
        )

    run_stream(
        read_table_stream(spark, data_dir, "request_payloads", pace),
        write_batch,
        output_dir,
        pace,
    )
    return (
        spark.read.schema(_PAYLOAD_TOTALS_SCHEMA).parquet(totals_dir).drop("batch_id")
    )


def stream_hourly_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate scored requests by hour and risk level, and upsert the totals.

    There is no watermark, so a request is counted in its event-time hour however late it arrives.
    State grows by four rows per hour.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    output_dir = resolve_output_folder(spark, output_dir, "hourly-risk")
    requests_df = read_table_stream(spark, data_dir, "scoring_requests", pace)
    totals_df = (
        answer_requests(requests_df, model, keep=("timestamp", "amount"))
        .groupBy(truncate_to_hour("timestamp").alias("hour_start"), "risk_level")
        .agg(
            count("*").alias("total"),
            count_if(col("prediction") == FRAUD).alias("fraud_count"),
            F.sum("amount").alias("amount_sum"),
        )
    )
    key_columns = ["hour_start", "risk_level"]
    table = KeyedTable(
        spark, join_path(output_dir, "hourly_risk"), totals_df.schema, key_columns
    )
    run_stream(
        totals_df, lambda updates_df, _: table.upsert(updates_df), output_dir, pace
    )
    return table.read()


def _run_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    pace: TriggerConfig,
    answer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    output_dir = resolve_output_folder(spark, output_dir, "responses")
    responses_dir = make_folder(spark, join_path(output_dir, RESPONSES_FILE))

    def write_batch(requests_df: DataFrame, batch_id: int) -> None:
        rejected_path = batch_partition_path(
            table_path(output_dir, "rejected_requests"), batch_id
        )
        rejected_requests(requests_df).write.parquet(rejected_path, mode="overwrite")
        write_json(answer(requests_df), batch_partition_path(responses_dir, batch_id))

    run_stream(
        read_table_stream(spark, data_dir, "scoring_requests", pace),
        write_batch,
        output_dir,
        pace,
    )
    return read_responses(spark, output_dir)
