"""Exact per-row Shapley values (TreeSHAP) for a tree model's margin.

The value of a feature subset is the expected margin when splits on those features follow the row
and all other splits are weighted by baseline cover (Lundberg, Erion and Lee, 2018). This is a sum
over leaves, where each leaf's term depends only on which path conditions the row satisfies.
"""

import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, posexplode

from riskloom.operators.trees import ROOT, FeatureValues, Tree, TreeModel
from riskloom.schemas import FEATURE_NAMES
from riskloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_RANKING_DECIMALS = 9
_EXPLANATION_SCHEMA = "margin double, factors array<struct<feature string, value double, contribution double>>"


@dataclass(frozen=True)
class _LeafPath:
    """A leaf value, with the bounds and baseline cover fraction of each feature on its path."""

    value: float
    conditions: Mapping[str, tuple[float, float, float]]

    @cached_property
    def shares(self) -> np.ndarray:
        return np.array([fraction for _, _, fraction in self.conditions.values()])

    def contributions(self, values: FeatureValues) -> np.ndarray:
        """Return this leaf's contributions, with shape (path features, rows in ``values``).

        The Shapley-weighted sum over all subsets equals the integral of a polynomial from 0 to 1,
        which Gauss-Legendre quadrature evaluates exactly.
        """
        bitmasks = sum(
            ((values[name] >= low) & (values[name] < high)).astype(np.int64) << bit
            for bit, (name, (low, high, _)) in enumerate(self.conditions.items())
        )
        unique_masks, mask_indices = np.unique(bitmasks, return_inverse=True)
        satisfied = (unique_masks >> np.arange(len(self.shares))[:, None]) & 1
        delta = satisfied - self.shares[:, None]
        integral = 0.0
        for point, weight in zip(
            *np.polynomial.legendre.leggauss(len(self.shares) // 2 + 1)
        ):
            factors = self.shares[:, None] + delta * (point + 1) / 2
            integral += (
                weight / 2 * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
            )
        return (self.value * delta * integral)[:, mask_indices]


def explain(
    features: DataFrame,
    model: TreeModel,
    baseline: DataFrame,
    keep: Sequence[str],
    n_factors: int,
    excluded_features: Collection[str] = (),
) -> DataFrame:
    """Return each input row's largest contributions, one per row, with its ``keep`` columns.

    The full set of contributions sums to ``margin`` minus ``base_margin``. Those that round to 0 or
    belong to ``excluded_features`` are omitted. Ties are broken by model feature order.
    """
    covers = _compute_node_covers(baseline, model)
    paths = [
        path
        for pair in zip(model.trees, covers)
        for path in _iter_leaf_paths(*pair, ROOT, {})
    ]
    base_margin = math.fsum(path.value * path.shares.prod() for path in paths)
    inputs = model.inputs
    names = [name for name in FEATURE_NAMES if name in inputs]
    is_included = np.array([name not in excluded_features for name in names])

    @arrow_udf(_EXPLANATION_SCHEMA)
    def explain_batch(*columns: pa.Array) -> pa.Array:
        values = {name: np.asarray(column) for name, column in zip(inputs, columns)}
        shap_values = np.zeros((len(names), len(columns[0])))
        for path in filter(lambda p: p.conditions, paths):
            shap_values[
                [names.index(name) for name in path.conditions]
            ] += path.contributions(values)
        magnitudes = np.abs(shap_values.T).round(_RANKING_DECIMALS) * is_included
        top_indices = np.argsort(-magnitudes, axis=1, kind="stable")[:, :n_factors]
        is_nonzero = np.take_along_axis(magnitudes, top_indices, axis=1) > 0
        row_idx = np.nonzero(is_nonzero)[0]
        feature_idx = top_indices[is_nonzero]
        feature_matrix = np.stack([values[name] for name in names])
        factors = pa.StructArray.from_arrays(
            [
                pa.array(names).take(feature_idx),
                feature_matrix[feature_idx, row_idx],
                shap_values[feature_idx, row_idx],
            ],
            ["feature", "value", "contribution"],
        )
        factor_lists = pa.ListArray.from_arrays(
            np.append(0, is_nonzero.sum(axis=1).cumsum()), factors
        )
        return pa.StructArray.from_arrays(
            [model.margins(values), factor_lists], ["margin", "factors"]
        )

    explained_df = features.select(
        *keep, explain_batch(*model.input_columns()).alias("found")
    )
    exploded_df = explained_df.select(
        "*", posexplode("found.factors").alias("index", "factor")
    )
    return exploded_df.select(
        *keep,
        (col("index") + 1).alias("factor_rank"),
        "factor.*",
        lit(base_margin).alias("base_margin"),
        "found.margin",
    )


def _compute_node_covers(baseline: DataFrame, model: TreeModel) -> list[dict[int, int]]:
    """Count the baseline rows reaching each node of each tree. Model size bounds the result."""

    def iter_node_counts(
        tree: Tree, node_id: int, row_idx: np.ndarray, values: FeatureValues
    ) -> Iterator:
        yield node_id, len(row_idx)
        if not (node := tree[node_id])["is_leaf"]:
            goes_left = values[node["feature"]][row_idx] < node["threshold"]
            yield from iter_node_counts(
                tree, node["left_no"], row_idx[goes_left], values
            )
            yield from iter_node_counts(
                tree, node["right_no"], row_idx[~goes_left], values
            )

    def count_rows_per_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {name: batch[name].to_numpy() for name in batch.schema.names}
            yield pa.RecordBatch.from_pylist(
                [
                    {"tree": tree_idx, "node": node_id, "size": row_count}
                    for tree_idx, tree in enumerate(model.trees)
                    for node_id, row_count in iter_node_counts(
                        tree, ROOT, np.arange(len(batch)), values
                    )
                ]
            )

    counts_df = baseline.select(*model.input_columns()).mapInArrow(
        count_rows_per_node, "tree long, node long, size long"
    )
    covers: list[dict[int, int]] = [{} for _ in model.trees]
    for tree_idx, node_id, row_count in (
        counts_df.groupBy("tree", "node").sum("size").collect()
    ):
        covers[tree_idx][node_id] = row_count
    return covers


def _iter_leaf_paths(
    tree: Tree, cover: Mapping[int, int], node_id: int, conditions: dict
) -> Iterator[_LeafPath]:
    node = tree[node_id]
    if node["is_leaf"]:
        yield _LeafPath(node["leaf_value"], conditions)
        return
    feature = node["feature"]
    threshold = node["threshold"]
    low, high, fraction = conditions.get(feature, (-math.inf, math.inf, 1.0))
    child_bounds = {
        node["left_no"]: (low, min(high, threshold)),
        node["right_no"]: (max(low, threshold), high),
    }
    for child, bounds in child_bounds.items():
        child_fraction = cover[child] / cover[node_id] if cover.get(node_id) else 0.5
        yield from _iter_leaf_paths(
            tree,
            cover,
            child,
            conditions | {feature: (*bounds, fraction * child_fraction)},
        )
