"""Tests that jobs without a SQL definition also handle empty input tables."""

import pytest

from riskloom.cli import discover_jobs


@pytest.mark.parametrize(
    "name",
    [
        "approx_alert_thresholds",
        "approx_ranking_metrics",
        "approx_rolling_distinct",
        "calibrate_scores",
        "feature_quantile_bins",
        "inject_fraud_scenarios",
        "post_ledger",
        "select_fraud_targets",
        "thinned_curves",
    ],
)
def test_empty_input_returns_empty_output(spark, empty_dir, name):
    assert discover_jobs()[name](spark, empty_dir).isEmpty()
