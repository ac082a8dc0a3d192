"""Tests for duplicate keys, integer parsing and lenient type coercion, using synthetic JSON."""

import json
from datetime import datetime

from pyspark.sql.functions import col

from riskloom.functions.json_values import cast_json_value
from riskloom.plans.models import model_report
from riskloom.plans.requests import parse_request_payloads
from riskloom.schemas import LONG, REQUIRED_REQUEST_FIELDS
from riskloom.streaming.scoring import stream_batch_summary
from tests.support import assert_rows, request


def body(extra_fields: str) -> str:
    """Return a valid JSON request body for 100 rupees with ``extra_fields`` appended."""
    fields = {name: request(1)[name] for name in REQUIRED_REQUEST_FIELDS.names}
    return f"{json.dumps(fields, default=str)[:-1]}, {extra_fields}}}"


def make_payloads(*bodies: str) -> list[dict]:
    return [
        {
            "payload_id": n,
            "kind": "batch" if "transactions" in text else "single",
            "body": text,
        }
        for n, text in enumerate(bodies)
    ]


def test_model_report_ignores_non_numeric_metrics_and_tolerates_duplicate_keys(
    spark, tables_of
):
    metrics_json = """{"a": 1, "a": 2, "roc_auc": 0.1, "roc_auc": 0.9, "precision": "NaN",
        "recall": true, "f1": 1e-1, "training_date": "2024-05-01"}"""
    data_dir = tables_of(
        saved_models=[{"model_name": "m", "metrics_json": metrics_json}]
    )
    report_df = model_report(spark.newSession(), data_dir)
    assert_rows(
        report_df.select(report_df.columns[4:]), (0.9, 0.0, 0.0, 0.1, "2024-05-01")
    )


def test_integer_cast_accepts_only_exact_integers(spark):
    expected = {"7": 7, "7.00": 7, "1.5e1": 15, "100e-2": 1, "0e-9": 0, "-3.": -3}
    expected |= dict.fromkeys(
        ["1.00000000000000000001", "15e-1", "1e19", "1e999999999", " 7", "x"]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", cast_json_value(col("text"), LONG)).collect())
        == expected
    )


def test_numbers_coerce_to_booleans_and_timestamps_only_in_lenient_mode(
    spark, tables_of
):
    epochs = ("1704067200.5", '"1704067200500"', "1e30")
    bodies = [
        body(f'"is_new_city": 1, "is_new_merchant": "0", "timestamp": {t}')
        for t in epochs
    ]
    data_dir = tables_of(request_payloads=make_payloads(*bodies))
    columns = ("is_new_city", "is_new_merchant", "timestamp", "is_valid")
    strict_df = parse_request_payloads(spark, data_dir).select(*columns)
    assert_rows(strict_df, *[(None, None, None, False)] * 3)
    coerced_row = (True, False, datetime(2024, 1, 1, microsecond=500_000), True)
    lenient_df = parse_request_payloads(spark, data_dir, lenient=True).select(*columns)
    assert_rows(lenient_df, coerced_row, coerced_row, (True, False, None, False))
