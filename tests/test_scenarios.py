"""Tests for sampling fraud targets and injecting fraud scenarios."""

import math
import re
from collections import Counter

import pytest

from riskloom.operators.scenarios import RISKY_MERCHANTS
from riskloom.plans.datasets import inject_fraud_scenarios, select_fraud_targets
from riskloom.rules import CITY_TIERS
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    read_parquet_records,
    force_skew_handling,
)


def distinct_transactions(data_dir):
    return {
        row["transaction_id"]: row
        for row in read_parquet_records(data_dir, "bank_transactions")
    }


def assert_near(count, expected):
    assert abs(count - expected) <= 5 * math.sqrt(expected) + 3


@pytest.mark.parametrize(
    ("rate", "per_thousand"), [(0, 0), (0.001, 1), (0.29, 290), (1, 1000)]
)
def test_sample_size_is_exact(spark, medium_dir, rate, per_thousand):
    targets_df = select_fraud_targets(spark, medium_dir, rate)
    assert (
        len(index_by_key(targets_df))
        == len(distinct_transactions(medium_dir)) * per_thousand // 1000
    )


def test_sample_is_uniform_over_time_and_follows_scenario_weights(spark, medium_dir):
    transactions = distinct_transactions(medium_dir)
    targets = index_by_key(select_fraud_targets(spark, medium_dir, rate=0.25))
    for key, row in targets.items():
        original = transactions[key]
        assert row["skipped"] == bool(original["is_credit"] or original["is_fraud"])
        assert row["skipped"] == (row["planned_type"] is None)

    monthly_counts = Counter(transactions[key]["timestamp"].month for key in targets)
    for month, size in Counter(
        row["timestamp"].month for row in transactions.values()
    ).items():
        assert_near(monthly_counts[month], size / 4)
    scenario_counts = Counter(
        row["planned_type"] for row in targets.values() if not row["skipped"]
    )
    weights = {
        "account_takeover": 4,
        "card_cloning": 3,
        "unusual_merchant": 2,
        "velocity_attack": 1,
    }
    for scenario, weight in weights.items():
        assert_near(scenario_counts[scenario], scenario_counts.total() * weight / 10)


def test_sample_is_deterministic_for_a_given_seed(spark, awkward_dir, tmp_path):
    append_records(
        tmp_path,
        "bank_transactions",
        list(distinct_transactions(awkward_dir).values())[::-1],
    )
    targets = index_by_key(select_fraud_targets(spark, awkward_dir, rate=0.2))
    with force_skew_handling(spark):
        assert_same_rows(
            select_fraud_targets(spark, tmp_path, rate=0.2), targets.values()
        )
    assert set(
        index_by_key(select_fraud_targets(spark, awkward_dir, rate=0.2, seed=1))
    ) != set(targets)


def test_rejects_out_of_range_rate(spark, small_dir):
    with pytest.raises(ValueError, match="between 0 and 1"):
        select_fraud_targets(spark, small_dir, rate=1.5)


def check_scenario_edits(scenario, old, new):
    """Validate the columns that ``scenario`` modifies and return their names."""
    if scenario == "velocity_attack":
        assert 100 <= new["amount"] <= 500
        return ["amount"]
    factors = {
        "account_takeover": (3, 10),
        "card_cloning": (1.5, 5),
        "unusual_merchant": (5, 20),
    }
    cap = (
        math.inf
        if old["balance_before"] is None
        else max(0, 0.95 * old["balance_before"])
    )
    low, high = (min(old["amount"] * factor, cap) for factor in factors[scenario])
    assert low <= new["amount"] <= high
    if scenario == "unusual_merchant":
        assert RISKY_MERCHANTS[new["merchant_name"]] == new["mcc_code"]
        return ["amount", "merchant_name", "mcc_code"]
    assert new["city"] in CITY_TIERS
    if scenario == "card_cloning":
        assert new["city"] != old["city"]
        return ["amount", "city"]
    assert new["timestamp"] in [
        old["timestamp"].replace(hour=hour) for hour in range(1, 6)
    ]
    assert (
        re.fullmatch("DEV[0-9A-F]{8}", new["device_id"])
        and new["device_id"] != old["device_id"]
    )
    return ["amount", "city", "timestamp", "device_id"]


def test_each_scenario_modifies_only_its_own_columns(spark, awkward_dir):
    targets = index_by_key(select_fraud_targets(spark, awkward_dir, rate=0.8))
    injected = index_by_key(inject_fraud_scenarios(spark, awkward_dir, rate=0.8))
    originals = distinct_transactions(awkward_dir)
    assert set(injected) == set(originals)
    for key, old in originals.items():
        new, scenario = injected[key], targets.get(key, {}).get("planned_type")
        expected = old | {"planted": scenario is not None}
        if scenario:
            balance_before = old["balance_before"]
            expected |= {
                name: new[name] for name in check_scenario_edits(scenario, old, new)
            }
            expected |= {"is_fraud": True, "fraud_type": scenario}
            expected["balance_after"] = (
                None
                if balance_before is None
                else max(0, balance_before - new["amount"])
            )
        assert new == expected
