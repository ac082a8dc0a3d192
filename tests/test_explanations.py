"""Tests for Shapley values against a brute-force implementation of their definition."""

import math
import random
from itertools import count, permutations

import pytest

from riskloom.operators.explanations import explain
from riskloom.operators.trees import TreeModel
from riskloom.schemas import DOUBLE, FEATURE_NAMES, record
from tests.support import make_df

TREE_FEATURE_NAMES = FEATURE_NAMES[:4]


def random_tree(rng, depth):
    node_counter, tree = count(), {}

    def build_subtree(remaining_depth):
        node_no = next(node_counter)
        tree[node_no] = {
            "is_leaf": remaining_depth == 0,
            "leaf_value": rng.uniform(-1, 1),
        }
        if remaining_depth:
            split = {
                "feature": rng.choice(TREE_FEATURE_NAMES),
                "threshold": rng.randint(1, 5),
            }
            tree[node_no] |= split | {
                "left_no": build_subtree(remaining_depth - 1),
                "right_no": build_subtree(remaining_depth - 1),
            }
        return node_no

    build_subtree(depth)
    return tree


def coalition_value(tree, known_features, baseline, node_no=0):
    node = tree[node_no]
    if node["is_leaf"]:
        return node["leaf_value"]
    left = [row for row in baseline if row[node["feature"]] < node["threshold"]]
    right = [row for row in baseline if row[node["feature"]] >= node["threshold"]]
    left_weight = len(left) / len(baseline) if baseline else 0.5
    if node["feature"] in known_features:
        left_weight = known_features[node["feature"]] < node["threshold"]
    child_values = coalition_value(
        tree, known_features, left, node["left_no"]
    ), coalition_value(tree, known_features, right, node["right_no"])
    return left_weight * child_values[0] + (1 - left_weight) * child_values[1]


def test_shapley_values_equal_mean_marginal_contribution_over_permutations(spark):
    rng = random.Random(2)
    model = TreeModel("m", [random_tree(rng, depth) for depth in (0, 2, 5, 5)])
    rows = [
        {"id": n} | {name: rng.randint(0, 5) for name in TREE_FEATURE_NAMES}
        for n in range(30)
    ]
    df = make_df(spark, rows, record(**dict.fromkeys(rows[0], DOUBLE)))
    attributions = explain(
        df.filter("id < 8"), model, df.filter("id >= 8"), ["id"], 4
    ).collect()

    def evaluate_coalition(row, coalition):
        known_features = {name: row[name] for name in coalition}
        return sum(
            coalition_value(tree, known_features, rows[8:]) for tree in model.trees
        )

    assert len(attributions) == 8 * 4
    for attribution in attributions:
        row = rows[int(attribution.id)]
        coalitions = [
            order[: order.index(attribution.feature)]
            for order in permutations(TREE_FEATURE_NAMES)
        ]
        marginals = [
            evaluate_coalition(row, (*coalition, attribution.feature))
            - evaluate_coalition(row, coalition)
            for coalition in coalitions
        ]
        expected = (
            row[attribution.feature],
            sum(marginals) / len(marginals),
            evaluate_coalition(row, ()),
            evaluate_coalition(row, TREE_FEATURE_NAMES),
        )
        assert attribution[3:] == pytest.approx(expected)
