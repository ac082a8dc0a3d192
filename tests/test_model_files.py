"""Tests for importing JSON model files. The files are synthetic and most are deliberately invalid."""

import json
import math

import pytest

from riskloom.plans.models import import_model_files
from riskloom.sources.models import ModelError, load_model
from tests.support import assert_rows

# Node 3 is a leaf left unreachable by pruning.
TREE = {
    "left_children": [1, -1, -1, -1],
    "right_children": [2, -1, -1, -1],
    "split_indices": [1, 0, 0, 0],
    "split_conditions": [500.25, -1, 2, 0],
    "loss_changes": [3.5, 0, 0, 0],
    "other": "ignored",
}


def document(tree=TREE, **overrides):
    learner = {
        "feature_names": ["is_night", "amount"],
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": "[2E-1]"},
        "attributes": {"best_iteration": "1"},
        "gradient_booster": {"model": {"trees": [tree] * 3}},
    }
    return json.dumps({"learner": learner | overrides, "version": [3]}, indent=1)


def test_import_stores_trees_up_to_best_iteration_with_base_score(spark, tmp_path):
    (tmp_path / "my model+1.json").write_text(document())
    expected_nodes = [
        ("my model+1", tree_no, *node)
        for tree_no, base_margin in ((1, -math.log(4)), (2, 0.0))
        for node in [
            (0, False, "amount", 500.25, 1, 2, 0.0, 3.5),
            (1, True, "", 0.0, -1, -1, base_margin - 1, 0.0),
            (2, True, "", 0.0, -1, -1, base_margin + 2, 0.0),
        ]
    ]
    assert_rows(
        import_model_files(spark, tmp_path, tmp_path / "stored"), *expected_nodes
    )
    assert len(load_model(spark, tmp_path / "stored", "my model+1").trees) == 2


INVALID_MODEL_FILES = {
    "missing": (None, "no .json model file"),
    "empty": ("", "is empty"),
    "cut off": (document()[:-9], "cut off"),
    "objective": (
        document(objective={"name": "reg:squarederror"}),
        "another objective",
    ),
    "feature": (
        document(feature_names=["amount", "shoe_size"]),
        "unknown features: shoe_size",
    ),
    "best iteration": (document(attributes={"best_iteration": "3"}), "lacks trees"),
    "cycle": (document(TREE | {"left_children": [1, 1, -1, -1]}), "broken tree"),
    "one child": (document(TREE | {"left_children": [1, 3, -1, -1]}), "broken tree"),
    "short list": (document(TREE | {"loss_changes": [1]}), "broken tree"),
}


@pytest.mark.parametrize("fault", INVALID_MODEL_FILES)
def test_invalid_model_file_raises_descriptive_error(spark, tmp_path, fault):
    content, expected_error = INVALID_MODEL_FILES[fault]
    if content is not None:
        (tmp_path / "model.json").write_text(content)
    with pytest.raises(ModelError, match=expected_error):
        import_model_files(spark, tmp_path)
