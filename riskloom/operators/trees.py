"""Node-table representation of a boosted-tree model, and batch inference.

Trees are evaluated with NumPy on Arrow batches. Generating ``CASE WHEN`` expressions would keep the
work in the JVM, but at sixty trees the generated method is already too large to compile, which
makes it several times slower.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, exp, expr

from riskloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

Node = Mapping[str, object]
Tree = Mapping[int, Node]
FeatureValues = Mapping[str, np.ndarray]

ROOT = 0


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble in boosting order. Each tree maps node IDs to rows of the node table.

    A row takes the left branch when its feature value is below the node's threshold. The sum of
    its leaf values is its *margin*, the log-odds of fraud.
    """

    name: str
    trees: Sequence[Tree]

    @classmethod
    def from_nodes(cls, name: str, nodes: Iterable[Node]) -> "TreeModel":
        """Build a model from the rows of its node table, given in any order."""
        trees: dict[int, dict[int, Node]] = {}
        for node in nodes:
            trees.setdefault(node["tree_no"], {})[node["node_no"]] = node
        return cls(name, [trees[tree_id] for tree_id in sorted(trees)])

    def nodes(self) -> list[Node]:
        """Return the rows of the node table, ordered by tree and node ID."""
        return [tree[node_id] for tree in self.trees for node_id in sorted(tree)]

    def first_trees(self, num_trees: int) -> "TreeModel":
        """Return the model truncated to its first ``num_trees`` boosting rounds."""
        return replace(self, trees=self.trees[:num_trees])

    @property
    def inputs(self) -> list[str]:
        """The names of the features used in splits, or ``amount`` if the model has no splits."""
        split_features = {
            node["feature"] for node in self.nodes() if not node["is_leaf"]
        }
        return sorted(split_features) or ["amount"]

    def input_columns(self) -> list[Column]:
        """Return :attr:`inputs` as columns cast to double."""
        return [expr(f"CAST({name} AS DOUBLE) AS {name}") for name in self.inputs]

    def margins(self, feature_values: FeatureValues) -> np.ndarray:
        """Compute the margins for a batch of rows."""
        initial_margins = np.zeros(len(next(iter(feature_values.values()))))
        return sum(
            (_predict_leaf_values(tree, feature_values) for tree in self.trees),
            initial_margins,
        )

    def staged_margins(self, feature_values: FeatureValues) -> Iterator[np.ndarray]:
        """Yield the cumulative margins for a batch of rows after each boosting round."""
        margins = np.zeros(len(next(iter(feature_values.values()))))
        for tree in self.trees:
            margins = margins + _predict_leaf_values(tree, feature_values)
            yield margins

    def probability(self) -> Column:
        """Return a column expression that computes fraud probability from the feature columns."""
        feature_names = self.inputs

        @arrow_udf("double")
        def margin(*columns: pa.Array) -> pa.Array:
            feature_values = {
                name: np.asarray(column) for name, column in zip(feature_names, columns)
            }
            return pa.array(self.margins(feature_values))

        return 1 / (1 + exp(-margin(*self.input_columns())))


def _predict_leaf_values(tree: Tree, feature_values: FeatureValues) -> np.ndarray:
    """Return the tree's predicted leaf value for each row.

    Every split is evaluated on the whole batch. Leaf indices are selected bottom-up without
    branching, using wraparound arithmetic on the smallest integer dtype that holds them.
    """
    leaf_values: list[float] = []
    index_dtype = np.min_scalar_type(len(tree))

    def compute_leaf_indices(node: Node) -> np.ndarray:
        if node["is_leaf"]:
            leaf_values.append(node["leaf_value"])
            return np.array([len(leaf_values) - 1], index_dtype)
        left = compute_leaf_indices(tree[node["left_no"]])
        right = compute_leaf_indices(tree[node["right_no"]])
        return right + (feature_values[node["feature"]] < node["threshold"]) * (
            left - right
        )

    leaf_indices = compute_leaf_indices(tree[ROOT])
    return np.array(leaf_values).take(leaf_indices)
