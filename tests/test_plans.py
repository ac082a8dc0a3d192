"""Tests for physical plans: shuffles, column pruning and whole-stage codegen."""

import re
from contextlib import nullcontext

import pytest

from riskloom.cli import discover_jobs
from riskloom.operators.scoring import score_payloads, answer_requests
from riskloom.plans import features, requests, screening
from riskloom.plans.shared_tables import current_features
from riskloom.sources.models import load_model
from riskloom.sources.tables import read_table
from tests.support import physical_plan, settings, force_skew_handling

# HotSpot interprets longer methods instead of compiling them, which is many times slower.
JIT_LIMIT_BYTES = 8000


def shuffle_keys(df):
    return re.findall(
        r"Exchange (?:hashpartitioning\()?(?!Hashed)(\w+)", physical_plan(df)
    )


def payload_answers(spark, folder):
    return score_payloads(
        read_table(spark, folder, "request_payloads"), load_model(spark, folder)
    )


def test_feature_table_shuffles_once_per_key_without_python_udfs(spark, small_dir):
    features_df = current_features(spark, small_dir)
    assert sorted(shuffle_keys(features_df)) == ["customer_id", "merchant_name"]
    assert not re.search("Python|Arrow|Pandas", physical_plan(features_df))


@pytest.mark.parametrize(
    "name",
    [
        "running_balance",
        "funds_check_replay",
        "fraud_pattern_alerts",
        "balance_chain_breaks",
    ],
)
def test_deduplication_reuses_window_shuffle(spark, small_dir, name):
    assert shuffle_keys(discover_jobs()[name](spark, small_dir)) == ["customer_id"]


def test_feature_group_scan_prunes_unused_columns(spark, small_dir):
    plan = physical_plan(features.velocity_features(spark, small_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "transaction_id,customer_id,timestamp,amount"
    )


def test_scoring_has_no_shuffle_and_evaluates_the_model_once(spark, small_dir):
    requests_df = read_table(spark, small_dir, "scoring_requests")
    responses = answer_requests(requests_df, load_model(spark, small_dir))
    assert shuffle_keys(responses) == []
    assert physical_plan(responses).count("margin(") == 1


def test_daily_review_queue_applies_group_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(screening.daily_review_queue(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("cut_hot_keys", [False, True])
@pytest.mark.parametrize(
    "job",
    [
        current_features,
        features.velocity_features,
        requests.history_request_features,
        requests.parse_request_payloads,
        payload_answers,
    ],
)
def test_wide_plans_fit_jit_limit_and_avoid_cross_joins(
    spark, awkward_dir, capsys, job, cut_hot_keys
):
    with (
        force_skew_handling(spark) if cut_hot_keys else nullcontext(),
        settings(spark, {"spark.sql.adaptive.enabled": False}),
    ):
        df = job(spark, awkward_dir)
        df.explain("codegen")
        assert not re.search("Cartesian|NestedLoop", physical_plan(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize(("job", "scans"), [(current_features, 1)])
def test_hot_key_rows_are_scanned_once_for_all_contexts(
    spark, awkward_dir, sliced, job, scans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(job(spark, awkward_dir))
    assert "hot-rows" in plan and plan.count("bank_transactions.parquet") <= scans
