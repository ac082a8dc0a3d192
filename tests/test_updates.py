"""Tests for incrementally merging update batches and refreshing the feature table."""

import pytest

from riskloom.plans.maintenance import merge_transaction_updates, refresh_feature_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    sql_result,
    read_parquet_records,
    transaction,
)


def make_update_batch_folders(source_dir, parent_dir):
    """Create and yield one input directory per update batch, newest first."""
    updates = read_parquet_records(source_dir, "transaction_updates")
    for received_at in sorted({row["received_at"] for row in updates}, reverse=True):
        batch_dir = parent_dir / received_at.date().isoformat()
        append_records(
            batch_dir,
            "bank_transactions",
            read_parquet_records(source_dir, "bank_transactions"),
        )
        append_records(
            batch_dir,
            "transaction_updates",
            [r for r in updates if r["received_at"] == received_at],
        )
        yield batch_dir


@pytest.mark.parametrize("job", [merge_transaction_updates, refresh_feature_table])
def test_updates_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, job
):
    expected = sql_result(job.__name__, awkward_dir).to_pylist()
    for batch_dir in make_update_batch_folders(awkward_dir, tmp_path):
        result_df = job(spark, batch_dir, tmp_path / "out")
    assert_same_rows(result_df, expected)
    assert_same_rows(job(spark, awkward_dir, tmp_path / "out"), expected)


def test_refresh_applies_merged_updates_and_writes_only_affected_rows(spark, tmp_path):
    existing_rows = [
        transaction("moved", customer_id="A", merchant_name="M1"),
        transaction("same customer", customer_id="A", merchant_name="M2"),
        transaction("same merchant", customer_id="B", merchant_name="M1"),
        transaction("unrelated", customer_id="B", merchant_name="M2"),
    ]
    append_records(tmp_path, "bank_transactions", existing_rows)
    append_records(tmp_path, "transaction_updates", [])
    refresh_feature_table(spark, tmp_path, tmp_path / "out")

    update = transaction("moved", customer_id="C", merchant_name="M3", update_id=1)
    append_records(
        tmp_path, "transaction_updates", [update | {"received_at": update["timestamp"]}]
    )
    merge_transaction_updates(spark, tmp_path, tmp_path / "out")
    result = index_by_key(refresh_feature_table(spark, tmp_path, tmp_path / "out"))

    assert result["same customer"]["customer_total_txns"] == 1
    assert result["same merchant"]["merchant_txn_count"] == 1
    features_df, merchants_df = (
        spark.read.parquet(str(tmp_path / "out" / table / "writes-2-2"))
        for table in ("features", "merchants")
    )
    assert set(index_by_key(features_df)) == {"moved", "same customer"}
    assert set(index_by_key(merchants_df, "merchant_name")) == {"M1", "M3"}
