"""Tests for score calibration with isotonic regression."""

import random

import numpy as np
import pytest

from riskloom.plans.evaluation import calibrate_scores
from tests.support import index_by_key, append_records, make_score_record, settings


def calibrated_probabilities_by_id(result_df):
    return {
        score_id: row["calibrated_probability"]
        for score_id, row in index_by_key(result_df, "score_id").items()
    }


def test_calibrates_known_example_and_reuses_saved_mapping(spark, tables_of, tmp_path):
    labelled = [(0.1, False), (0.2, True), (0.3, False), (0.3, False), (0.7, True)]
    unlabelled = [
        (0.0, None),
        (0.15, None),
        (0.25, None),
        (0.4, None),
        (1.0, None),
        (None, True),
    ]
    score_log = [
        make_score_record(n, *outcome)
        for n, outcome in enumerate(labelled + unlabelled)
    ]
    score_log += [
        make_score_record(20, 0.5, None, scorer="unjudged"),
        make_score_record(21, 0.5, False, scorer="no fraud"),
    ]
    expected = dict(enumerate([0, 1 / 3, 1 / 3, 1 / 3, 1, 0, 1 / 6, 1 / 3, 0.5, 1]))
    actual = calibrated_probabilities_by_id(
        calibrate_scores(spark, tables_of(score_log=score_log), tmp_path / "mapping")
    )
    assert actual == pytest.approx(expected | {20: None, 21: 0})

    append_records(tmp_path / "later", "score_log", [make_score_record(1, 0.4, True)])
    new_scores_df = calibrate_scores(
        spark, tmp_path / "later", tmp_path / "mapping", refit=False
    )
    assert calibrated_probabilities_by_id(new_scores_df) == pytest.approx({1: 0.5})


def test_large_scorer_split_into_slices_matches_least_squares_fit(
    spark, tables_of, sliced
):
    rng = random.Random(1)
    scores = np.array([rng.randint(0, 60) / 60 for _ in range(400)])
    labels = np.array([rng.random() < score**2 for score in scores])
    score_log = [
        make_score_record(n, float(score), bool(labels[n]))
        for n, score in enumerate(scores)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        actual = calibrated_probabilities_by_id(
            calibrate_scores(spark, tables_of(score_log=score_log))
        )

    # Isotonic max-min formula: fit(x) = max over a <= x of min over b >= x of mean label on [a, b].
    grid = np.unique(scores)
    ranges = [(a, b) for a in grid for b in grid[grid >= a]]
    means = {(a, b): labels[(scores >= a) & (scores <= b)].mean() for a, b in ranges}
    fit = {
        x: max(min(means[a, b] for b in grid[grid >= x]) for a in grid[grid <= x])
        for x in grid
    }
    assert actual == pytest.approx({n: fit[score] for n, score in enumerate(scores)})
