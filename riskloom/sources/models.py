"""Model persistence. A model folder holds a ``model_nodes`` table, the feature list and metrics."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.trees import TreeModel
from riskloom.schemas import FEATURE_NAMES, MODEL_NODE
from riskloom.sources.folders import join_path, exists
from riskloom.sources.model_store import ModelStore
from riskloom.sources.tables import read_table, table_path, write_table
from riskloom.sources.text_files import write_json

LIVE = "live"
CANDIDATE = "candidate"
METRICS_FILE = "metrics.json"

# Models are sent to every task, so their size is capped. 300 trees of depth 6 have 38,100 nodes.
MAX_NODES = 1_000_000


class ModelError(RuntimeError):
    """Raised when a model is missing or invalid."""


def load_models(spark: SparkSession, folder: str, *names: str) -> list[TreeModel]:
    """Load the named models from ``folder``, using the deployed version if it is a model store."""
    return [_load_tree_model(spark, folder, name) for name in names]


def iter_model_batches(spark: SparkSession, folder: str) -> Iterator[list[TreeModel]]:
    """Yield all models in ``folder`` in batches small enough to send to tasks."""
    batch_names, batch_node_count = [], 0
    for name, node_count in sorted(
        _read_model_nodes(spark, folder).groupBy("model_name").count().collect()
    ):
        if batch_names and batch_node_count + node_count > MAX_NODES:
            yield load_models(spark, folder, *batch_names)
            batch_names, batch_node_count = [], 0
        batch_names = [*batch_names, name]
        batch_node_count = batch_node_count + node_count
    if not batch_names:
        raise ModelError(f"No model is saved at {folder}; train one first")
    yield load_models(spark, folder, *batch_names)


def load_model(spark: SparkSession, folder: str, name: str = LIVE) -> TreeModel:
    """Load the model called ``name`` from ``folder``."""
    return load_models(spark, folder, name)[0]


def model_to_node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Convert ``model`` to a DataFrame with one row per node."""
    nodes = pa.Table.from_pylist(model.nodes()).select(MODEL_NODE.names)
    return spark.createDataFrame(nodes, MODEL_NODE)


def save_model(spark: SparkSession, model: TreeModel, folder: str) -> None:
    """Save ``model`` to ``folder``, overwriting any existing model."""
    write_table(model_to_node_table(spark, model).coalesce(1), folder, "model_nodes")
    feature_list_df = spark.range(1, numPartitions=1).select(
        lit(model.name).alias("model_name"),
        lit(list(FEATURE_NAMES)).alias("feature_columns"),
    )
    write_json(feature_list_df, join_path(folder, "model_features.json"))


def read_training_run(spark: SparkSession, folder: str, name: str = LIVE) -> DataFrame:
    """Read the training run saved in ``folder`` as a row with the ``saved_models`` schema."""
    return spark.read.text(join_path(folder, METRICS_FILE)).select(
        lit(name).alias("model_name"),
        lit(table_path(folder, "model_nodes")).alias("model_file"),
        col("value").alias("metrics_json"),
    )


def _read_model_nodes(spark: SparkSession, folder: str) -> DataFrame:
    folder = ModelStore(spark, folder).serving_folder() or folder
    if not exists(spark, path := table_path(folder, "model_nodes")):
        raise ModelError(f"No model is saved at {path}; train one first")
    return read_table(spark, folder, "model_nodes")


def _load_tree_model(spark: SparkSession, folder: str, name: str) -> TreeModel:
    nodes_df = _read_model_nodes(spark, folder).filter(col("model_name") == name)
    nodes = nodes_df.limit(MAX_NODES + 1).toArrow().to_pylist()
    if not nodes:
        raise ModelError(f"No model named {name} is saved at {folder}")
    if len(nodes) > MAX_NODES:
        raise ModelError(f"Model {name} has more than {MAX_NODES:,} nodes")
    model = TreeModel.from_nodes(name, nodes)
    if unknown_features := sorted(set(model.inputs) - set(FEATURE_NAMES)):
        raise ModelError(
            f"Model {name} reads unknown features: {', '.join(unknown_features)}"
        )
    return model
