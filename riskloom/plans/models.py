"""Jobs that import saved models and report on them.

``model_dir`` is the folder containing the ``model_nodes`` table and defaults to ``data_dir``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.boosting_history import (
    PATIENCE,
    loss_by_round,
    quality_by_round,
    stopping_point,
)
from riskloom.operators.importance import feature_importance
from riskloom.operators.model_records import as_metrics_document, describe_saved_models
from riskloom.operators.monitoring import spot_check
from riskloom.operators.scoring import evaluate_models
from riskloom.operators.splits import filter_labelled
from riskloom.operators.summaries import summarise_features
from riskloom.plans.shared_tables import current_features, load_or_build_features
from riskloom.plans.support import resolve_output_folder, log_summary
from riskloom.schemas import METRICS_DOCUMENT, QUALITY_METRICS
from riskloom.sources.folders import join_path
from riskloom.sources.model_files import read_model_files
from riskloom.sources.models import (
    CANDIDATE,
    LIVE,
    METRICS_FILE,
    iter_model_batches,
    load_model,
    read_training_run,
)
from riskloom.sources.scratch import scratch_scope, stage
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.text_files import read_json, write_json


def model_report(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the model file, features, key metrics and date of each training run.

    Reads the run saved in ``model_dir`` if given, otherwise all runs in ``saved_models``. Missing
    metrics default to 0 and missing dates to ``unknown``.
    """
    if model_dir is not None:
        return describe_saved_models(read_training_run(spark, model_dir))
    return describe_saved_models(read_table(spark, data_dir, "saved_models"))


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved model by mean split gain."""
    importance_df = feature_importance(read_table(spark, data_dir, "model_nodes")).drop(
        "feature_no"
    )
    return importance_df.withColumn("in_top_ten", col("importance_rank") <= 10)


def import_model_files(
    spark: SparkSession, files_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Import boosted-tree models from a folder of JSON files for scoring in Spark.

    The files come from single-machine training, and each model is named after its file. Writes
    the ``model_nodes`` table to ``model_dir`` and returns the stored table.
    """
    with scratch_scope(spark):
        nodes_df = read_model_files(spark, files_dir)
        return write_table(
            nodes_df, resolve_output_folder(spark, model_dir, "model"), "model_nodes"
        )


def prediction_audit(
    spark: SparkSession,
    data_dir: str,
    feature_dir: str | None = None,
    model_dir: str | None = None,
    model_name: str = LIVE,
    size: int = 10,
    include_fraud: bool = True,
) -> DataFrame:
    """Spot-check a saved model on a small sample of fraud and legitimate feature rows."""
    model = load_model(spark, model_dir or data_dir, model_name)
    features_df = load_or_build_features(spark, data_dir, feature_dir)
    log_summary("Auditing", summarise_features(features_df))
    return spot_check(features_df, model, size, include_fraud)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate every saved model on the labelled transactions and write ``metrics.json``.

    If there are no labelled rows, counts and ratios are 0 and the AUC metrics are null.
    """
    model_batches = iter_model_batches(spark, model_dir or data_dir)
    metrics_path = join_path(
        resolve_output_folder(spark, output_dir, "evaluation"), METRICS_FILE
    )
    with scratch_scope(spark):
        features_df = current_features(spark, data_dir)
        metrics_df = reduce(
            DataFrame.union,
            (evaluate_models(features_df, batch) for batch in model_batches),
        )
        records_df = as_metrics_document(metrics_df).select(
            "model_name", "row_count", *METRICS_DOCUMENT.names
        )
        write_json(records_df, metrics_path)
    return read_json(spark, metrics_path, records_df.schema).select(
        "model_name", "row_count", *QUALITY_METRICS.names
    )


def staged_model_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = CANDIDATE,
) -> DataFrame:
    """Compute a saved model's log loss, ROC AUC and average precision after each boosting round.

    Shows where additional trees stop improving the metrics on the current labels.
    """
    model = load_model(spark, model_dir or data_dir, model_name)
    labelled_df = filter_labelled(current_features(spark, data_dir)).select(
        "is_fraud", *model.inputs
    )
    round_metrics_df = quality_by_round(stage(labelled_df, "model-inputs"), model)
    return round_metrics_df.select("round_no", "log_loss", "roc_auc", "pr_auc")


def early_stopping_round(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    patience: int = PATIENCE,
) -> DataFrame:
    """Find each saved model's early stopping round from its loss on the labelled transactions."""
    features_df = current_features(spark, data_dir)
    model_batches = iter_model_batches(spark, model_dir or data_dir)
    loss_dfs = (
        stage(loss_by_round(features_df, batch), "losses") for batch in model_batches
    )
    return stopping_point(reduce(DataFrame.union, loss_dfs), patience)
