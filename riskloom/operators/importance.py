"""Gain-based feature importance for tree models."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    struct,
)

from riskloom.functions.numeric import null_to_zero, safe_divide
from riskloom.operators.trees import TreeModel
from riskloom.schemas import FEATURE_NAMES, RISK_FACTORS

N_FACTORS = 3


def feature_importance(
    nodes: DataFrame, agg_func: Callable[[str], Column] = avg
) -> DataFrame:
    """Return the normalized split gain for each model and feature, including unused features.

    ``agg_func`` aggregates the gains of a feature's splits: ``avg`` for mean gain or ``sum`` for
    total gain. Ties are broken by model feature order.
    """
    all_features_df = nodes.select("model_name").distinct()
    all_features_df = all_features_df.withColumn(
        "feature", explode(lit(list(FEATURE_NAMES)))
    )
    splits_df = nodes.filter(~col("is_leaf")).select("model_name", "feature", "gain")
    scores_df = (
        splits_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("model_name", "feature")
        .agg(
            count("gain").alias("split_count"),
            null_to_zero(agg_func("gain")).alias("score"),
        )
    )
    model_window = Window.partitionBy("model_name")
    feature_no = array_position(lit(list(FEATURE_NAMES)), col("feature")).cast("int")
    return scores_df.select(
        "model_name",
        "feature",
        feature_no.alias("feature_no"),
        "split_count",
        safe_divide(
            col("score"), F.sum("score").over(model_window), otherwise=0.0
        ).alias("importance"),
        row_number()
        .over(model_window.orderBy(desc("score"), feature_no))
        .alias("importance_rank"),
    )


def get_top_features(
    model: TreeModel, top_n: int = N_FACTORS, min_importance: float = 0.01
) -> Sequence[tuple[str, float]]:
    """Return up to ``top_n`` (feature, normalized mean gain) pairs above ``min_importance``."""
    gains = defaultdict(list)
    for node in model.nodes():
        if not node["is_leaf"]:
            gains[node["feature"]].append(node["gain"])
    scores = {name: fmean(gains[name]) for name in FEATURE_NAMES if name in gains}
    total = sum(scores.values())
    ranked = sorted(scores, key=scores.get, reverse=True)
    return [
        (name, scores[name] / total)
        for name in ranked[:top_n]
        if scores[name] / total > min_importance
    ]


def risk_factors(model: TreeModel, top_n: int = N_FACTORS) -> Column:
    """Build an array column of the :func:`get_top_features` results with each row's values.

    The array lists the same features on every row; it does not explain an individual score.
    """
    factors = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("value"),
            lit(importance).alias("importance"),
        )
        for name, importance in get_top_features(model, top_n)
    ]
    return array(*factors).cast(RISK_FACTORS)
