"""Tests that streaming results are independent of batching, arrival order and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from riskloom.schemas import TRANSACTION
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming import context, scoring, transactions
from riskloom.streaming.layout import partition_pruning_filter, with_partition_columns
from riskloom.streaming.runner import TriggerConfig, run_stream
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    make_df,
    request,
    sql_result,
    read_parquet_records,
    make_stump_nodes,
    transaction,
)

STREAMED_TABLES = {
    "stream_scoring": "scoring_requests",
    "stream_score_with_history": "scoring_requests",
    "stream_hourly_risk": "scoring_requests",
    "stream_request_context": "scoring_requests",
    "stream_batch_summary": "request_payloads",
    "stream_velocity_features": "bank_transactions",
    "stream_entity_profiles": "bank_transactions",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def expect_crash():
    return pytest.raises(StreamingQueryException, match="stopped by the test")


def run_and_crash_before_commit(stream_df, write_batch, *args):
    def write_batch_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    run_stream(stream_df, write_batch_and_crash, *args)


def test_stream_distinguishes_empty_source_from_missing_table(
    spark, small_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="scoring_requests"):
        scoring.stream_scoring(spark, tmp_path, model_dir=small_dir)
    (tmp_path / "scoring_requests.parquet").mkdir()
    assert scoring.stream_scoring(spark, tmp_path, model_dir=small_dir).isEmpty()


def test_request_context_matches_sql_for_in_order_batches(spark, awkward_dir, tmp_path):
    rows = read_parquet_records(awkward_dir, "scoring_requests")
    rows.sort(key=lambda row: (row["received_at"], row["request_id"]))
    for batch in (rows[:100], rows[100:140], rows[140:]):
        append_records(tmp_path, "scoring_requests", batch)
        result_df = context.stream_request_context(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        result_df, sql_result("stream_request_context", awkward_dir).to_pylist()
    )


def test_request_context_survives_inactivity_and_crash_between_upserts(
    spark, tmp_path, monkeypatch
):
    def upsert_only_requests(table, rows, original_upsert=KeyedTable.upsert):
        if table.path.endswith("latest_visits"):
            raise RuntimeError("stopped by the test")
        original_upsert(table, rows)

    first_batch = [
        request(1, "2024-01-01 00:00"),
        request(2, "2024-01-02 00:00", merchant_name="M2"),
    ]
    append_records(tmp_path, "scoring_requests", first_batch)
    with monkeypatch.context() as patch, expect_crash():
        patch.setattr(KeyedTable, "upsert", upsert_only_requests)
        context.stream_request_context(spark, tmp_path, tmp_path / "out")
    append_records(
        tmp_path, "scoring_requests", [request(3, "2024-01-12 00:00", city="Pune")]
    )
    result = index_by_key(
        context.stream_request_context(spark, tmp_path, tmp_path / "out"), "request_id"
    )
    assert list(result[3].values()) == [3, "A", 864_000, 1, 100.0, False, True]


def test_late_transaction_rewrites_only_affected_windows(spark, tmp_path):
    day_by_id = {"before": 1, "inside": 11, "outside": 12}
    on_time = [
        transaction(txn_id, f"2024-01-{day:02d} 00:00")
        for txn_id, day in day_by_id.items()
    ]
    for batch in (on_time, [transaction("late", "2024-01-04 00:00"), on_time[2]]):
        append_records(tmp_path, "bank_transactions", batch)
        result = index_by_key(
            transactions.stream_velocity_features(spark, tmp_path, tmp_path / "out")
        )
    counts = {key: row["txn_count_7d"] for key, row in result.items()}
    assert counts == {"before": 1, "late": 2, "inside": 2, "outside": 2}
    changes_dir = tmp_path / "out" / "velocity" / "writes-2-2"
    assert set(index_by_key(spark.read.parquet(str(changes_dir)))) == {"late", "inside"}


def test_partition_pruning_limits_late_row_to_its_own_bucket(spark):
    def make_partitioned_df(*rows):
        records = [
            transaction(txn_id, timestamp, customer_id=txn_id[0])
            for txn_id, timestamp in rows
        ]
        return with_partition_columns(make_df(spark, records, TRANSACTION), "timestamp")

    batch_df = make_partitioned_df(
        ("A late", "2024-01-05"), ("B on time", "2024-03-01")
    )
    days = ("2024-01-01", "2024-02-01", "2024-02-27")
    history_df = make_partitioned_df(
        *((f"{customer} {day}", day) for customer in "ABC" for day in days)
    )
    assert set(
        index_by_key(history_df.filter(partition_pruning_filter(batch_df, 7, 7)))
    ) == {"A 2024-01-01", "B 2024-02-27"}


def test_restart_reuses_history_summary_until_history_changes(
    spark, tables_of, tmp_path
):
    def run_and_list_summary_files():
        scoring.stream_score_with_history(spark, input_dir, tmp_path / "out")
        return set(tmp_path.glob("out/history-*/**/*.parquet"))

    history = [transaction("t1")]
    input_dir = tables_of(
        bank_transactions=history, scoring_requests=[], model_nodes=make_stump_nodes()
    )
    initial_files = run_and_list_summary_files()
    assert initial_files and run_and_list_summary_files() == initial_files
    tables_of(bank_transactions=[transaction("t2")])
    assert run_and_list_summary_files() > initial_files
