"""Tests for hand-computed feature values and feature table invariants."""

import logging
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from riskloom.operators.features import feature_table
from riskloom.plans.features import build_feature_table, point_in_time_profiles
from riskloom.rules import DEFAULT_RULES
from riskloom.schemas import FEATURE_TABLE, TRANSACTION
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    make_df,
    transaction,
)

EDGE_CASES = [
    transaction("a1", "2024-01-06 05:00:00"),
    transaction("a2", "2024-01-06 06:00:00", amount=300.0),
    transaction(
        "a3", "2024-01-06 06:00:00", amount=200.0, merchant_name="M2", city="Jaipur"
    ),
    transaction(
        "a4", "2024-01-13 06:00:01", amount=9401.0, city="Shimla", balance_after=9999.0
    ),
    transaction(
        "b1", "2024-01-08 12:00:00", amount=500.0, merchant_name="M2", customer_id="B"
    )
    | {"balance_before": 0.0, "balance_after": 0.0, "status": "FAILED"},
]


def compute_features_by_id(spark, records, **options):
    return index_by_key(feature_table(make_df(spark, records, TRANSACTION), **options))


def test_window_boundaries_and_timestamp_ties(spark):
    expected = {
        "day_of_week": [7, 7, 7, 7, 2],
        "is_night": [1, 0, 0, 0, 0],
        "is_salary_week": [1, 1, 1, 0, 0],
        "time_since_last_txn": [0, 3600, 0, 604_801, 0],
        "amount_change": pytest.approx([0, 2, -1 / 3, 46.005, 0]),
        "is_city_change": [0, 0, 1, 1, 0],
        "is_same_merchant": [0, 1, 0, 0, 0],
        "is_first_merchant_txn": [1, 0, 1, 0, 1],
        "txn_count_1h": [1, 3, 3, 1, 1],
        "amount_sum_7d": [100, 600, 600, 9401, 500],
        "unique_merchants_7d": [1, 2, 2, 1, 1],
        "amount_vs_avg_7d": [1, 1.5, 1, 1, 1],
        "merchant_txn_count": [3, 3, 2, 3, 2],
        "is_low_balance": [0, 0, 0, 1, 1],
        "is_large_withdrawal": [0, 0, 0, 1, 0],
    }
    rows = compute_features_by_id(spark, EDGE_CASES)
    assert {
        name: [rows[key][name] for key in sorted(rows)] for name in expected
    } == expected


def test_flags_low_amount_outlier(spark):
    baseline = [transaction(f"t{i}", amount=1000.0) for i in range(9)]
    outlier = compute_features_by_id(
        spark, [*baseline, transaction("small", amount=10.0)]
    )["small"]
    assert outlier["amount_zscore"] == pytest.approx(-2.846050)
    assert (outlier["is_low_amount"], outlier["is_high_amount"]) == (1, 0)


def test_nulls_are_filled_after_flags_are_derived(spark):
    required = ("transaction_id", "customer_id", "timestamp", "amount", "is_credit")
    row = compute_features_by_id(
        spark, [{name: transaction("t")[name] for name in required}]
    )["t"]
    expected = {
        "category_risk_score": 0.2,
        "transaction_type_encoded": 0,
        "status_encoded": 2,
        "city_tier_encoded": 3,
        "balance_after": 0,
        "is_low_balance": 0,
        "merchant_txn_count": 0,
        "unique_merchants_7d": 0,
        "is_first_merchant_txn": 1,
    }
    assert {name: row[name] for name in expected} == expected
    assert [name for name, value in row.items() if value is None] == ["is_fraud"]


def test_custom_rules_override_defaults(spark):
    rules = replace(DEFAULT_RULES, low_balance=50_000.0, city_tiers={"Shimla": 1})
    rows = compute_features_by_id(spark, EDGE_CASES, rules=rules)
    assert (rows["a1"]["is_low_balance"], rows["a1"]["city_tier_encoded"]) == (1, 3)
    assert rows["a4"]["city_tier_encoded"] == 1


def test_features_do_not_require_labels(spark, awkward_dir):
    transactions = read_table(spark, awkward_dir, "bank_transactions")
    unlabeled_df = transactions.drop("is_fraud", "fraud_type").repartition(7, "amount")
    assert_same_rows(
        feature_table(unlabeled_df), feature_table(transactions).drop("is_fraud")
    )


def test_point_in_time_features_do_not_leak_future_data(spark, awkward_dir):
    transactions = read_table(spark, awkward_dir, "bank_transactions")
    before_cutoff = col("timestamp").cast("date") < datetime(2024, 2, 20).date()
    assert_same_rows(
        feature_table(transactions.filter(before_cutoff), point_in_time=True),
        feature_table(transactions, point_in_time=True).filter(before_cutoff),
    )


def test_point_in_time_features_match_point_in_time_profiles(
    spark, sliced, awkward_dir
):
    transactions = read_table(spark, awkward_dir, "bank_transactions")
    features = feature_table(transactions, point_in_time=True)
    profiles = point_in_time_profiles(spark, awkward_dir)
    common_columns = [name for name in profiles.columns if name in features.columns]
    assert_same_rows(features.select(*common_columns), profiles.select(*common_columns))


def test_job_overwrites_output_and_logs_summary(spark, small_dir, tmp_path, caplog):
    append_records(tmp_path, "bank_transactions", EDGE_CASES)
    build_feature_table(spark, small_dir, tmp_path / "out")
    with caplog.at_level(logging.INFO, "riskloom"):
        caplog.clear()
        build_feature_table(spark, tmp_path, tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out" / "features.parquet"))
    assert (output_df.schema, output_df.count()) == (FEATURE_TABLE, 5)
    assert "row_count=5, feature_count=42, fraud_count=0" in caplog.text
    assert caplog.text.count("Preview") == 5
