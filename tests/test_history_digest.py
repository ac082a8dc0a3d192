"""Tests for the shuffle behavior of the history digest."""

import re

from riskloom.operators.history_digest import HistoryDigest
from riskloom.operators.request_history import build_history_features
from riskloom.operators.requests import filter_valid_requests
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, settings


def test_summaries_add_no_extra_shuffle_of_request_features(
    spark, awkward_dir, tmp_path, capsys
):
    transactions = read_table(spark, awkward_dir, "bank_transactions")
    requests = filter_valid_requests(read_table(spark, awkward_dir, "scoring_requests"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual_df = HistoryDigest.of(transactions, tmp_path).features(requests)
        actual_df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        assert sum("txn_count_7d" in columns for columns in exchange_inputs) == 1
        assert_same_rows(actual_df, build_history_features(requests, transactions))
