"""Tests for the daily transaction risk ranking, using synthetic scores."""

import random
from datetime import datetime

import pytest

from riskloom.operators.monitoring import get_daily_top_risks
from riskloom.schemas import DOUBLE, TEXT, TIME, record
from tests.support import assert_same_rows, make_df, settings

CUSTOMER_SCHEMA = record(customer_id=TEXT, customer_type=TEXT)
SCORED_SCHEMA = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    timestamp=TIME,
    amount=DOUBLE,
    probability=DOUBLE,
)
DAYS = [datetime(2024, 1, 1), datetime(2024, 1, 2), None]


def make_scored_duplicates(size: int) -> list[dict]:
    rng = random.Random(size)
    return [
        {
            "transaction_id": f"t{n}",
            "customer_id": "A",
            "timestamp": DAYS[n % len(DAYS)],
            "amount": 1.0,
            "probability": rng.randrange(50) / 50,
        }
        for n in (rng.randrange(rng.choice([3, 300])) for _ in range(size))
    ]


def test_deduplicates_across_partitions_keeping_highest_score(spark):
    records = make_scored_duplicates(1_500)
    expected = []
    sorted_records = sorted(
        records, key=lambda row: (-row["probability"], row["transaction_id"])
    )
    for day in DAYS:
        max_scores = {}
        for row in sorted_records:
            if row["timestamp"] == day:
                max_scores.setdefault(row["transaction_id"], row["probability"])
        expected += [
            {
                "queue_rank": rank,
                "transaction_id": txn_id,
                "probability": max_scores[txn_id],
            }
            for rank, txn_id in zip(range(1, 11), max_scores)
        ]
    scored_df = make_df(spark, records, SCORED_SCHEMA).repartition(5)
    with settings(spark, {"spark.riskloom.maxTaskRows": 200}):
        queue_df = get_daily_top_risks(scored_df, make_df(spark, [], CUSTOMER_SCHEMA))
        assert_same_rows(queue_df.select(*expected[0]), expected)


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_task_count_scales_with_input_size(spark, size):
    scored_df = make_df(spark, make_scored_duplicates(size), SCORED_SCHEMA).coalesce(4)
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    with settings(
        spark, {"spark.riskloom.maxTaskRows": 100, "spark.sql.shuffle.partitions": 2}
    ):
        assert (
            len(
                get_daily_top_risks(
                    scored_df, make_df(spark, [], CUSTOMER_SCHEMA)
                ).collect()
            )
            == 30
        )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= size / 100
