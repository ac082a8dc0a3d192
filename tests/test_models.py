"""Tests for saving, loading and evaluating tree models."""

import math
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from riskloom.operators.importance import feature_importance
from riskloom.operators.scoring import answer_requests
from riskloom.operators.trees import TreeModel
from riskloom.schemas import FEATURE_NAMES, SCORING_REQUEST
from riskloom.sources.models import (
    ModelError,
    load_model,
    model_to_node_table,
    save_model,
)
from tests.support import make_df, request


def node(node_no, leaf_value=None, feature="amount", tree_no=1):
    """Build a leaf node, or a split at 100 with children 1 and 2 if ``leaf_value`` is None."""
    is_leaf = leaf_value is not None
    return {
        "model_name": "live",
        "tree_no": tree_no,
        "node_no": node_no,
        "is_leaf": is_leaf,
        "feature": "" if is_leaf else feature,
        "threshold": 0.0 if is_leaf else 100.0,
        "left_no": -1 if is_leaf else 1,
        "right_no": -1 if is_leaf else 2,
        "leaf_value": leaf_value or 0.0,
        "gain": 0.0 if is_leaf else 1.0,
    }


STUMP = TreeModel.from_nodes(
    "live", [node(2, 2.0), node(0, 0.5, tree_no=2), node(0), node(1, -1.0)]
)
SINGLE_LEAF_MODEL = TreeModel.from_nodes("live", [node(0, 0.0)])


def test_value_equal_to_threshold_takes_right_branch(spark):
    amounts = spark.range(99, 102).selectExpr("id AS amount")
    actual = [row[0] for row in amounts.select(STUMP.probability()).collect()]
    assert actual == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in (-0.5, 2.5, 2.5)]
    )


def test_model_without_splits_has_no_risk_factors(spark):
    response = answer_requests(
        make_df(spark, [request(1)], SCORING_REQUEST), SINGLE_LEAF_MODEL
    ).first()
    assert response[2:] == (0.5, "FRAUD", "HIGH", 0.0, [])
    ranking = (
        feature_importance(model_to_node_table(spark, SINGLE_LEAF_MODEL))
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.feature for row in ranking] == list(FEATURE_NAMES)
    assert {row.importance for row in ranking} == {0}


def test_pickled_model_scores_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['riskloom'] = None; pickle.load(sys.stdin.buffer)()"
    pickled_fn = cloudpickle.dumps(
        lambda: list(STUMP.staged_margins({"amount": np.ones(3)}))
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_fn, cwd=tmp_path, check=True
    )


def test_save_overwrites_existing_model(spark, tmp_path):
    save_model(spark, SINGLE_LEAF_MODEL, tmp_path)
    save_model(spark, STUMP, tmp_path)
    assert load_model(spark, tmp_path) == STUMP
    saved_features = (
        spark.read.json(str(tmp_path / "model_features.json")).first().feature_columns
    )
    assert saved_features == list(FEATURE_NAMES)


def test_missing_or_invalid_model_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(ModelError, match="No model is saved"):
        load_model(spark, tmp_path)
    invalid_nodes = [node(0, feature="shoe_size"), node(1, 1.0), node(2, 1.0)]
    save_model(spark, TreeModel.from_nodes("live", invalid_nodes), tmp_path)
    with pytest.raises(ModelError, match="No model named candidate"):
        load_model(spark, tmp_path, "candidate")
    with pytest.raises(ModelError, match="unknown features: shoe_size"):
        load_model(spark, tmp_path)
