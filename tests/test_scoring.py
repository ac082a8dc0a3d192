"""Tests for request parsing and validation, verdicts and scoring job outputs."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import alias_columns
from riskloom.functions.verdicts import verdict_columns
from riskloom.operators.history_digest import HistoryDigest
from riskloom.operators.payloads import parse_payloads
from riskloom.operators.requests import (
    NUMERIC_HINTS,
    build_imputed_features,
    filter_valid_requests,
)
from riskloom.plans.requests import validate_requests
from riskloom.schemas import REQUEST_PAYLOAD, REQUIRED_REQUEST_FIELDS, SCORING_REQUEST
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_records,
    make_df,
    request,
    sql_result,
    read_parquet_records,
)

SUNDAY_REQUEST = request(
    1, "2024-02-04 10:30:00", amount=15_000.0, balance_before=50_000.0
)
ZERO_HINTS = dict.fromkeys(["hour_of_day", *NUMERIC_HINTS], 0)


def read_json_lines(directory):
    return [
        json.loads(line) for file in directory.glob("*.json") for line in file.open()
    ]


def body(number=1, **overrides):
    fields = {name: request(number)[name] for name in REQUIRED_REQUEST_FIELDS.names}
    return fields | {"timestamp": "2024-01-10T12:00:00"} | overrides


@pytest.mark.parametrize(
    ("changes", "feature", "established", "aligned"),
    [
        ({}, "day_of_week", 7, 1),
        ({}, "is_large_withdrawal", 0, 0),
        ({"balance_before": 0.0}, "balance_impact_ratio", 1, 0),
        ({"merchant_category": "income"}, "category_risk_score", 0.2, 0.01),
        (ZERO_HINTS, "amount_sum_24h", 45_000, 0),
        (ZERO_HINTS, "is_night", 1, 1),
    ],
)
def test_aligned_mode_changes_only_features_with_training_serving_skew(
    spark, changes, feature, established, aligned
):
    requests = make_df(spark, [SUNDAY_REQUEST | changes], SCORING_REQUEST)
    assert build_imputed_features(requests).first()[feature] == established
    assert build_imputed_features(requests, aligned=True).first()[feature] == aligned


@pytest.mark.parametrize(
    ("probability", "verdict"),
    [
        (0.09999, (0.1, "LEGITIMATE", "LOW", 0.8)),
        (0.1, (0.1, "LEGITIMATE", "MEDIUM", 0.8)),
        (0.3, (0.3, "LEGITIMATE", "HIGH", 0.4)),
        (0.5, (0.5, "FRAUD", "HIGH", 0.0)),
        (0.7, (0.7, "FRAUD", "CRITICAL", 0.4)),
        (0.03125, (0.0312, "LEGITIMATE", "LOW", 0.9375)),
    ],
)
def test_verdicts_use_the_unrounded_probability(spark, probability, verdict):
    assert (
        spark.range(1).select(*alias_columns(verdict_columns(lit(probability)))).first()
        == verdict
    )


def test_json_fields_are_parsed_strictly(spark):
    naive_timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    cases = [
        ("amount", "12.5", 12.5, True),
        ("amount", "12d", None, False),
        ("amount", True, None, False),
        ("amount", -3, -3.0, False),
        ("customer_id", 17, None, False),
        ("city", " ", " ", True),
        ("txn_count_24h", 2.0, 2, True),
        ("txn_count_24h", 2.5, None, False),
        ("txn_count_24h", 2**53 + 1, 2**53 + 1, True),
        ("hour_of_day", None, None, True),
        ("hour_of_day", 2**40, None, False),
        ("is_new_city", "false", False, True),
        ("is_new_city", "yes", None, False),
        ("timestamp", "2024-03-10 02:30:00.25+05:30", naive_timestamp, True),
        ("timestamp", "2024-03-10", None, False),
        ("timestamp", "2023-02-29T00:00:00", None, False),
    ]
    payloads = [
        {
            "payload_id": payload_id,
            "kind": "single",
            "body": json.dumps(body(**{name: raw_value})),
        }
        for payload_id, (name, raw_value, *_) in enumerate(cases)
    ]
    items = index_by_key(
        parse_payloads(make_df(spark, payloads, REQUEST_PAYLOAD)), "payload_id"
    )
    actual = [
        (*case[:2], items[n][case[0]], items[n]["is_valid"])
        for n, case in enumerate(cases)
    ]
    assert actual == cases


def test_body_parses_if_and_only_if_it_is_a_single_json_object(spark):
    # Fuzz the parser with deliberately truncated and corrupted bodies.
    rng = random.Random(2)
    valid_body = json.dumps(body(city='é "x" \\ \n😀', extra=[1.5e3, {}, True]))
    bodies = [valid_body[:end] for end in range(len(valid_body) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_body) + 1)
        bodies.append(
            valid_body[:pos]
            + rng.choice('"{}[],: 0e-\\\n')
            + valid_body[pos + rng.randrange(2) :]
        )

    def parse_item_no_and_city(text):
        try:
            return 1, json.loads(text).get("city")
        except json.JSONDecodeError:
            return 0, None

    payloads = [
        {"payload_id": n, "kind": "single", "body": text}
        for n, text in enumerate(bodies)
    ]
    items = index_by_key(
        parse_payloads(make_df(spark, payloads, REQUEST_PAYLOAD)), "payload_id"
    )
    for payload_id, text in enumerate(bodies):
        item_no, city = parse_item_no_and_city(text)
        # An unpaired surrogate cannot be encoded as UTF-8.
        expected_city = city and city.encode(errors="replace").decode()
        assert (items[payload_id]["item_no"], items[payload_id]["city"]) == (
            item_no,
            expected_city,
        ), text


def test_validation_writes_valid_and_rejected_requests_separately(spark, tmp_path):
    append_records(
        tmp_path,
        "scoring_requests",
        [request(1), request(2, amount=0.0, device_id=None)],
    )
    validate_requests(spark, tmp_path, tmp_path / "out")
    valid, invalid = read_parquet_records(tmp_path, "scoring_requests")
    assert read_parquet_records(tmp_path / "out", "scoring_requests") == [valid]
    rejected = read_parquet_records(tmp_path / "out", "rejected_requests")
    assert rejected == [invalid | {"failed_fields": "amount,device_id"}]


@pytest.mark.parametrize("since", ["2024-03-20", "2024-04-25"])
def test_digest_features_match_full_history_features(
    spark, awkward_dir, tmp_path, since
):
    requests = filter_valid_requests(read_table(spark, awkward_dir, "scoring_requests"))
    recent_df = requests.filter(col("timestamp").cast("date") >= since)
    digest = HistoryDigest.of(
        read_table(spark, awkward_dir, "bank_transactions"), tmp_path
    )
    expected = index_by_key(
        sql_result("history_request_features", awkward_dir).to_pylist(), "request_id"
    )
    assert_same_rows(
        digest.features(recent_df),
        [expected[key] for key in index_by_key(recent_df, "request_id")],
    )
