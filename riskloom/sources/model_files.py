"""Reader for boosted-tree models saved as JSON by single-machine boosting libraries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    format_string,
    from_json,
    get,
    lit,
    log,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from riskloom.functions.columns import build_cast_exprs
from riskloom.schemas import FEATURE_NAMES, MODEL_NODE
from riskloom.sources.folders import list_names
from riskloom.sources.models import ModelError
from riskloom.sources.scratch import stage

OBJECTIVE = "binary:logistic"

_NO_CHILD = -1
_NODE_ARRAY_TYPES = {
    "left_children": "int",
    "right_children": "int",
    "split_indices": "int",
    "split_conditions": "double",
    "loss_changes": "double",
}
_TREE_DDL = ", ".join(
    f"{name} array<{element_type}>" for name, element_type in _NODE_ARRAY_TYPES.items()
)
_MODEL_FILE_DDL = f"""
    learner struct<
        feature_names array<string>,
        objective struct<name string>,
        learner_model_param struct<base_score string>,
        attributes struct<best_iteration string>,
        gradient_booster struct<model struct<trees array<struct<{_TREE_DDL}>>>>
    >,
    _corrupt_record string
"""


def read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the models in ``folder`` into a node table, naming each after its ``.json`` file.

    Trees after a recorded best iteration are dropped, and the base score is added to the leaves
    of the first tree as log-odds. Raises ``ModelError`` if any model cannot be scored as trained.
    """
    file_names = [name for name in list_names(spark, folder) if name.endswith(".json")]
    if not file_names:
        raise ModelError(f"There is no .json model file in {folder}")
    trees_df = stage(_read_retained_trees(spark, folder), "model-files")
    errors_by_model = dict(trees_df.groupBy("model_name").agg(F.min("fault")).collect())
    for file_name in file_names:
        if error := errors_by_model.get(file_name.removesuffix(".json"), "is empty"):
            raise ModelError(f"Model file {file_name} in {folder} {error}")

    nodes_df = trees_df.select("*", "tree.*", explode("reached").alias("node_no"))
    left, right, feature_index, condition, gain = (
        get(name, col("node_no")) for name in _NODE_ARRAY_TYPES
    )
    is_leaf = left == _NO_CHILD
    base_margin = log(col("base_score") / (1 - col("base_score")))
    leaf_value = when(col("tree_no") == 1, condition + base_margin).otherwise(condition)
    columns = {
        "is_leaf": is_leaf,
        "feature": when(is_leaf, "").otherwise(get("feature_names", feature_index)),
        "threshold": when(is_leaf, 0.0).otherwise(condition),
        "left_no": left,
        "right_no": right,
        "leaf_value": when(is_leaf, leaf_value).otherwise(0.0),
        "gain": when(is_leaf, 0.0).otherwise(gain),
    }
    return nodes_df.withColumns(columns).selectExpr(*build_cast_exprs(MODEL_NODE))


def _read_retained_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per retained tree, with any validation error in ``fault``.

    A file with no retained trees produces a single row.
    """
    files_df = spark.read.text(str(folder), wholetext=True, pathGlobFilter="*.json")
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    parsed_df = files_df.select(
        regexp_replace(file_name, r"\.json$", "").alias("model_name"),
        from_json("value", _MODEL_FILE_DDL).alias("document"),
    )
    models_df = stage(parsed_df, "model-documents").select(
        "model_name", "document._corrupt_record", "document.learner.*"
    )

    all_trees = col("gradient_booster.model.trees")
    best_iteration = col("attributes.best_iteration")
    n_retained = when(best_iteration.isNull(), size(all_trees)).otherwise(
        best_iteration.try_cast("long") + 1
    )
    has_trees = n_retained.between(1, size(all_trees))
    base_score = btrim("learner_model_param.base_score", lit("[]")).try_cast("double")
    unknown_features = array_except("feature_names", lit(list(FEATURE_NAMES)))
    file_error = _first_validation_error(
        (col("_corrupt_record").isNull(), lit("is cut off or malformed")),
        (
            col("objective.name") == OBJECTIVE,
            lit(f"has another objective than {OBJECTIVE}"),
        ),
        (col("feature_names").isNotNull(), lit("does not name its features")),
        (
            size(unknown_features) == 0,
            concat_ws(" ", lit("reads unknown features:"), unknown_features),
        ),
        (
            (base_score > 0) & (base_score < 1),
            lit("has no probability as its base score"),
        ),
        (has_trees, lit("lacks trees, or the tree of its best iteration")),
    )
    trees_df = models_df.select(
        "model_name",
        "feature_names",
        base_score.alias("base_score"),
        file_error.alias("fault"),
        posexplode_outer(when(has_trees, F.slice(all_trees, 1, n_retained))).alias(
            "at", "tree"
        ),
    ).withColumns(
        {"tree_no": col("at") + 1, "reached": when(_is_forest(), _reachable_nodes())}
    )
    tree_error = _first_validation_error(
        (_has_valid_splits(), format_string("has a broken tree, number %d", "tree_no"))
    )
    return trees_df.withColumn("fault", coalesce("fault", tree_error))


def _first_validation_error(*checks: tuple[Column, Column]) -> Column:
    return coalesce(
        *(when(~is_valid.eqNullSafe(True), message) for is_valid, message in checks)
    )


def _child_nodes(nodes: Column | None = None) -> Column:
    """Return the children of ``nodes``, or of every node in the tree if omitted."""
    left = col("tree.left_children")
    right = col("tree.right_children")
    if nodes is None:
        children = concat(left, right)
    else:
        children = flatten(
            transform(nodes, lambda n: F.array(get(left, n), get(right, n)))
        )
    return array_remove(children, _NO_CHILD)


def _is_forest() -> Column:
    """Check that the node arrays are complete, no node has two parents, and the root has none."""
    node_arrays = [col("tree")[name] for name in _NODE_ARRAY_TYPES]
    n_nodes = size(node_arrays[0])
    children = _child_nodes()
    array_sizes = (
        F.array(size(array), size(array_compact(array))) for array in node_arrays
    )
    return (
        (n_nodes > 0)
        & (array_distinct(concat(*array_sizes)) == F.array(n_nodes))
        & forall(children, lambda node: (node > 0) & (node < n_nodes))
        & (size(array_distinct(children)) == size(children))
    )


def _reachable_nodes() -> Column:
    """Return the nodes reachable from the root. A file may also hold leaves orphaned by pruning."""

    def visit_level(acc: Column, _: Column) -> Column:
        visited = concat(acc["seen"], acc["level"])
        return struct(visited.alias("seen"), _child_nodes(acc["level"]).alias("level"))

    initial_state = struct(
        F.array().cast("array<int>").alias("seen"), lit([0]).alias("level")
    )
    return aggregate("tree.left_children", initial_state, visit_level)["seen"]


def _has_valid_splits() -> Column:
    """Check that every split is reachable from the root and has two children and a feature."""
    tree = col("tree")

    def is_valid_node(node: Column) -> Column:
        no_left, no_right = (
            tree[f"{side}_children"][node] == _NO_CHILD for side in ("left", "right")
        )
        has_feature = get("feature_names", tree["split_indices"][node]).isNotNull()
        return (no_left == no_right) & (no_left | has_feature)

    return (size("reached") == size(_child_nodes()) + 1) & forall(
        "reached", is_valid_node
    )
