"""Derived tables used as inputs or outputs by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.features import feature_table
from riskloom.operators.scoring import REQUEST_KEYS
from riskloom.schemas import REQUEST_RESPONSE, PREDICTION_FIELDS
from riskloom.sources.folders import join_path
from riskloom.sources.scratch import stage
from riskloom.sources.tables import read_table
from riskloom.sources.text_files import read_json

RESPONSES_FILE = "responses.json"


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table for all transactions without persisting it."""
    return feature_table(read_table(spark, data_dir, "bank_transactions"))


def load_or_build_features(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Read the feature table from ``feature_dir`` if given, otherwise build it in scratch space."""
    if feature_dir is None:
        return stage(current_features(spark, data_dir), "features")
    return read_table(spark, feature_dir, "features")


def read_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read predictions from the ``responses.json`` written by a batch or streaming scoring job."""
    responses_df = read_json(
        spark, join_path(output_dir, RESPONSES_FILE), REQUEST_RESPONSE
    )
    return responses_df.select(*REQUEST_KEYS, *PREDICTION_FIELDS.names)
