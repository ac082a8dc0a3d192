"""Tests for exact metrics on known cases and the error bounds of approximate metrics."""

import bisect
import random
from collections import defaultdict

import pytest
from riskloom.operators.estimates import estimate_auc
from riskloom.operators.metrics import (
    find_best_f1_threshold,
    compute_classification_metrics,
)
from riskloom.plans import evaluation, features
from riskloom.schemas import FEATURE_NAMES, SCORE_LOG
from tests.support import (
    index_by_key,
    make_df,
    to_records,
    sql_result,
    read_parquet_records,
)


def make_scores_df(spark, cases, scorer="s"):
    rows = [
        {"scorer": scorer, "is_fraud": bool(label), "probability": p}
        for label, p in cases
    ]
    return make_df(spark, rows, SCORE_LOG)


def make_noisy_cases(count, seed=5):
    rng = random.Random(seed)
    probabilities = [round(rng.random() ** 3, 4) for _ in range(count)]
    return [(rng.random() < p, p) for p in probabilities]


def test_classification_metrics_match_known_values(spark):
    cases = [(0, 0.1), (1, 0.35), (0, 0.4), (0, 0.5), (1, 0.5), (1, 0.8)]
    metrics = compute_classification_metrics(make_scores_df(spark, cases), []).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx(
        (0.722222, 0.755556), abs=1e-6
    )
    assert (metrics.true_negatives, metrics.false_positives) == (2, 1)
    assert (metrics.false_negatives, metrics.true_positives) == (1, 2)
    assert {metrics.accuracy, metrics.precision, metrics.recall, metrics.f1} == {2 / 3}


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, sliced):
    cases = make_noisy_cases(800)
    fraud, legitimate = (
        [p for label, p in cases if label == is_fraud] for is_fraud in (True, False)
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2 for pos in fraud for neg in legitimate
    ]
    metrics = compute_classification_metrics(make_scores_df(spark, cases), []).first()
    assert metrics.roc_auc == pytest.approx(sum(pair_scores) / len(pair_scores))


def test_best_f1_breaks_ties_by_highest_threshold(spark):
    best = find_best_f1_threshold(
        make_scores_df(spark, [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6)]), ["scorer"]
    ).first()
    assert (best.threshold, best.f1) == (0.9, 2 / 3)


def assert_close_estimates(estimates, exact):
    assert set(estimates) == set(exact)
    tolerances = {"row_count": 0, "fraud_count": 0, "roc_auc": 0.002, "pr_auc": 0.01}
    for scorer, row in estimates.items():
        for name, tolerance in tolerances.items():
            assert row[name] == pytest.approx(exact[scorer][name], abs=tolerance)


def test_auc_estimate_is_accurate_for_scores_clustered_in_one_bin(spark):
    clustered = [(label, 0.4 + p * 1e-7) for label, p in make_noisy_cases(2000)]
    scores_df = make_scores_df(spark, clustered, "crowded").unionByName(
        make_scores_df(spark, make_noisy_cases(2000))
    )
    estimates = index_by_key(estimate_auc(scores_df, ["scorer"]), "scorer")
    assert_close_estimates(
        estimates,
        index_by_key(compute_classification_metrics(scores_df, ["scorer"]), "scorer"),
    )


def test_alert_thresholds_meet_target_alert_rate(spark, medium_dir):
    groups = defaultdict(list)
    for row in read_parquet_records(medium_dir, "score_log"):
        if row["probability"] is not None:
            groups[row["scorer"], row["scored_at"].date().replace(day=1)].append(
                row["probability"]
            )
    actual = to_records(evaluation.approx_alert_thresholds(spark, medium_dir))
    assert len(actual) == 3 * len(groups)
    for row in actual:
        values, threshold = groups[row["scorer"], row["month_start"]], row["threshold"]
        target_count = len(values) * row["alerts_per_thousand"] / 1000
        tolerance = len(values) / 5000 + 1
        assert row["row_count"] == len(values) and threshold in values
        assert sum(value > threshold for value in values) <= target_count + tolerance
        assert sum(value >= threshold for value in values) >= target_count - tolerance


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_feature_bin_edges_approximate_exact_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = sql_result("build_feature_table", data_dir)
    values = {name: sorted(table[name].to_pylist()) for name in FEATURE_NAMES}
    bin_edges = to_records(features.feature_quantile_bins(spark, data_dir))
    assert (
        len({(edge["feature"], edge["cut_no"]) for edge in bin_edges})
        == len(bin_edges)
        == 42 * 255
    )
    rank_tolerance = table.num_rows / 1000 + 1
    for edge in bin_edges:
        sorted_values = values[edge["feature"]]
        value = edge["cut_value"]
        rank = table.num_rows * edge["cut_no"] / 256
        epsilon = 1e-9 * abs(value)
        lower_rank = bisect.bisect_left(sorted_values, value - epsilon)
        upper_rank = bisect.bisect_right(sorted_values, value + epsilon)
        assert (
            lower_rank < upper_rank
            and lower_rank <= rank + rank_tolerance
            and upper_rank >= rank - rank_tolerance
        )


def test_hashed_rolling_distinct_counts_match_exact_counts(spark, sliced, awkward_dir):
    exact = sql_result("rolling_distinct_features", awkward_dir).to_pylist()
    estimates = index_by_key(features.approx_rolling_distinct(spark, awkward_dir))
    actual = {tuple(row.values()) for row in estimates.values()}
    assert actual == {tuple(row.values()) for row in exact}
