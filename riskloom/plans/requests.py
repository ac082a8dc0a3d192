"""Jobs that prepare scoring requests: parsing, validation and feature engineering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.payloads import parse_payloads
from riskloom.operators.request_history import build_history_features
from riskloom.operators.requests import (
    rejected_requests,
    build_imputed_features,
    filter_valid_requests,
    with_validation,
)
from riskloom.operators.summaries import compare_feature_values
from riskloom.plans.support import resolve_separate_output_folder
from riskloom.sources.tables import read_table, write_table


def parse_request_payloads(
    spark: SparkSession, data_dir: str, lenient: bool = False
) -> DataFrame:
    """Parse raw JSON payloads into typed requests, in list order, and flag the invalid ones.

    With ``lenient``, accept 0 and 1 as booleans and epoch seconds or milliseconds as timestamps.
    """
    parsed_df = parse_payloads(
        read_table(spark, data_dir, "request_payloads"), lenient=lenient
    )
    return parsed_df.filter(col("item_no").isNotNull()).drop("fault")


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request and list the fields that failed.

    Writes valid requests unchanged to ``scoring_requests`` and the rest to ``rejected_requests``.
    """
    output_dir = resolve_separate_output_folder(spark, data_dir, output_dir, "requests")
    requests_df = _read_requests(spark, data_dir)
    write_table(filter_valid_requests(requests_df), output_dir, "scoring_requests")
    write_table(rejected_requests(requests_df), output_dir, "rejected_requests")
    return with_validation(requests_df).select(
        "request_id", "is_valid", "failed_fields"
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each valid request, imputing its history from hints and defaults.

    This allows a request to be scored without reading any other row.
    """
    return build_imputed_features(
        filter_valid_requests(_read_requests(spark, data_dir))
    )


def aligned_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build request features using the same conventions as the training features.

    Weekdays, zero balances, the income category and zero-valued hints are interpreted as they
    are in training.
    """
    return build_imputed_features(
        filter_valid_requests(_read_requests(spark, data_dir)), aligned=True
    )


def history_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each valid request from the transaction history.

    Hints and other requests are ignored.
    """
    transactions_df = read_table(spark, data_dir, "bank_transactions")
    return build_history_features(
        filter_valid_requests(_read_requests(spark, data_dir)), transactions_df
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-feature skew between imputed serving values and actual historical values.

    The features with the largest skew are the best candidates to supply as hints.
    """
    serving_features_df = request_features(spark, data_dir)
    return compare_feature_values(
        serving_features_df, history_request_features(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")
