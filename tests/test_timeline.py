"""Test Timeline measures against a brute-force reference, with and without hot-key slicing."""

import math
import random
import statistics
from contextlib import nullcontext
from dataclasses import replace
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, spark_partition_id, when

from riskloom.operators.running import (
    KeyAggregates,
    LastSeen,
    RowNumber,
    PreviousRow,
    RunningMoments,
    RunningSums,
)
from riskloom.operators.timeline import SLICE_COLUMN, Timeline
from riskloom.operators.trailing import RollingDistinctCount, RollingAggregates
from riskloom.schemas import DOUBLE, LONG, TEXT, record
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    to_records,
    settings,
    force_skew_handling,
)

EVENT_SCHEMA = record(key=TEXT, second=LONG, id=LONG, value=DOUBLE, tag=TEXT)
ORDER_COLUMNS = ["second", "id"]
SHORT, LONGER = 3, 40


def random_events(seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot"] * 5 + [None] * 3 + ["a", "b"]),
            "second": rng.choice(
                [rng.randint(-60, 200)] * 3 + [50, rng.randint(900, 905)]
            ),
            "id": event_id,
            "value": rng.choice(
                [None, 0.0, 1e12, rng.uniform(1, 100), rng.uniform(1, 100)]
            ),
            "tag": rng.choice([None, "x", f"t{rng.randrange(25)}"]),
        }
        for event_id in range(400)
    ]


def brute_force_measures(events: list[dict], row: dict, whole_seconds: bool) -> dict:
    key_events = sorted(
        (e for e in events if e["key"] == row["key"]), key=itemgetter(*ORDER_COLUMNS)
    )
    preceding = key_events[: key_events.index(row)]
    frame = (
        [e for e in key_events if e["second"] <= row["second"]]
        if whole_seconds
        else [*preceding, row]
    )

    def get_window_values(seconds: float, field: str = "value") -> list:
        recent = (e[field] for e in frame if e["second"] >= row["second"] - seconds)
        return [value for value in recent if value is not None]

    values = get_window_values(math.inf)
    return {
        "id": row["id"],
        "place": len(preceding) + 1,
        "previous": {"id": preceding[-1]["id"]} if preceding else None,
        "seen": max(
            (e["second"] for e in preceding if e["tag"] == row["tag"]), default=None
        ),
        "size": len(key_events),
        "total": sum(values) if values else None,
        "m_size": len(values) or None,
        "m_squares": statistics.pvariance(values) * len(values) if values else None,
        "count_short": len(get_window_values(SHORT)),
        "sum_short": math.fsum(get_window_values(SHORT)),
        "sum_longer": math.fsum(get_window_values(LONGER)),
        "max_short": max(get_window_values(SHORT), default=None),
        "max_longer": max(get_window_values(LONGER), default=None),
        "tags_short": len(set(get_window_values(SHORT, "tag"))),
        "tags_longer": len(set(get_window_values(LONGER, "tag"))),
    }


@pytest.mark.parametrize("whole_seconds", [False, True])
@pytest.mark.parametrize("partitions", [None, 8, 40])
def test_measures_match_brute_force(spark, partitions, whole_seconds):
    events = random_events(seed=partitions or 0)
    expected = [brute_force_measures(events, row, whole_seconds) for row in events]
    with (
        force_skew_handling(spark) if partitions else nullcontext(),
        settings(spark, {"spark.sql.shuffle.partitions": partitions or 8}),
    ):
        df = make_df(spark, events, EVENT_SCHEMA)
        timeline = Timeline.of(df, ["key"], ORDER_COLUMNS, whole_seconds=whole_seconds)
        assert bool(timeline.cuts) == bool(partitions)
        result_df = timeline.measure(
            RowNumber("place"),
            PreviousRow("previous", ["id"]),
            LastSeen("seen", "tag"),
            KeyAggregates({"size": F.count("*")}),
            RunningSums({"total": col("value")}),
            RunningMoments("m", "value"),
            RollingAggregates(
                "value",
                counts={"count_short": SHORT},
                sums={"sum_short": SHORT, "sum_longer": LONGER},
                maxima={"max_short": SHORT, "max_longer": LONGER},
            ),
            RollingDistinctCount("tags_short", "tag", SHORT),
            RollingDistinctCount("tags_longer", "tag", LONGER),
        )
        assert not [name for name in result_df.columns if name.startswith("_")]
        assert_same_rows(result_df.select(*expected[0]), expected)


@pytest.mark.parametrize(
    ("second", "number"),
    [("id", "id"), ("7", "id"), ("7", "7")],
    ids=["spread-over-time", "all-in-one-second", "all-copies"],
)
def test_hot_key_slice_size_is_bounded(spark, sliced, second, number):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key",
        f"{second} AS second",
        f"{number} AS id",
    )
    timeline = Timeline.of(df, ["key"], ORDER_COLUMNS)
    max_slice_size = (
        timeline.rows.groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size < 30_000 / 8

    ranked_df = timeline.measure(RowNumber("place")).filter("key = 'hot'")
    assert sorted(index_by_key(ranked_df, "place")) == list(range(1, 10_001))


def test_table_without_hot_keys_is_not_sliced(spark, sliced):
    df = spark.range(10_000).selectExpr("id % 500 AS key", "id AS second", "id")
    assert Timeline.of(df, ["key"], ORDER_COLUMNS).cuts is None


def test_rolling_sum_keeps_precision_after_large_value(spark):
    amounts = [1e15, 1.01, 0.0, 333.33]
    events = [
        {"key": "a", "second": 100 * n, "id": n, "value": x}
        for n, x in enumerate(amounts)
    ]
    timeline = Timeline.of(make_df(spark, events, EVENT_SCHEMA), ["key"], ORDER_COLUMNS)
    result_df = timeline.measure(RollingAggregates("value", sums={"recent": 10}))
    assert [row["recent"] for row in to_records(result_df.orderBy("id"))] == amounts


def test_rolling_measures_on_hot_key_run_in_linear_time(spark):
    """Sliding window frames would need about ten billion operations for this input."""
    df = spark.range(200_000).selectExpr(
        "'hot' AS key",
        "id AS second",
        "id",
        "double(-id) AS value",
        "string(id % 70000) AS tag",
    )
    result_df = Timeline.of(df, ["key"], ORDER_COLUMNS, whole_seconds=True).measure(
        RollingAggregates("value", counts={"n": 100_000}, maxima={"peak": 100_000}),
        RollingDistinctCount("tags", "tag", 100_000),
    )
    is_mismatch = "n != least(id, 100000) + 1 OR peak != least(0, 100000 - id) OR tags != least(n, 70000)"
    assert result_df.filter(is_mismatch).isEmpty()


@pytest.mark.parametrize("size", [12_000, 48_000])
@pytest.mark.parametrize(
    ("key", "distinct"),
    [
        ("id div 10", False),
        ("id div 10", True),
        ("if(id % 3 = 0, -1, id div 10)", False),
    ],
    ids=["even", "distinct", "hot"],
)
def test_partition_size_stays_bounded_as_table_grows(
    spark, sliced, size, key, distinct
):
    df = spark.range(size).selectExpr(f"{key} AS key", "id AS second", "id")
    with settings(
        spark, {"spark.riskloom.maxTaskRows": 1_000, "spark.sql.shuffle.partitions": 2}
    ):
        result_df = Timeline.of(df, ["key"], ORDER_COLUMNS, distinct=distinct).measure(
            RowNumber("place")
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id()).agg(F.count("place")).collect()
        )
    row_counts = [count for _, count in partition_stats]
    assert sum(row_counts) == size and max(row_counts) < 3_500


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot key", "single order"])
def test_each_hot_key_slice_gets_dedicated_partition(spark, sliced, keys):
    df = spark.range(12_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS second", "id"
    )
    with settings(spark, {"spark.riskloom.maxTaskRows": 500}):
        timeline = Timeline.of(df, keys, ORDER_COLUMNS)
        slice_col = when(
            timeline.is_hot, timeline.slice_at(*map(col, ORDER_COLUMNS))
        ).otherwise(-1)
        by_partition = timeline.measure(RowNumber("place")).groupBy(
            spark_partition_id()
        )
        partition_stats = by_partition.agg(
            collect_set(slice_col), F.count("place")
        ).collect()
    assert sum(count for _, _, count in partition_stats) == 12_000
    hot_slices = sorted(slices for _, slices, _ in partition_stats if slices != [-1])
    assert len(hot_slices) > 10 and hot_slices == [
        [slice_id] for slice_id in range(len(hot_slices))
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot key", "single order"])
def test_long_window_is_not_shuffled_into_single_partition(
    spark, sliced, monkeypatch, keys
):
    row_counts = []
    original_shuffled = Timeline.shuffled

    def recording_shuffled(timeline, rows):
        shuffled_df = original_shuffled(timeline, rows)
        row_counts.extend(
            count
            for _, count in shuffled_df.groupBy(spark_partition_id()).count().collect()
        )
        return shuffled_df

    monkeypatch.setattr(Timeline, "shuffled", recording_shuffled)
    df = spark.range(12_000).selectExpr(
        "'hot' AS key", "id AS second", "id", "-1D * id AS value"
    )
    aggregates = RollingAggregates("value", counts={"n": 6_000}, maxima={"peak": 6_000})
    with settings(spark, {"spark.riskloom.maxTaskRows": 1_000}):
        result_df = (
            Timeline.of(df, keys, ORDER_COLUMNS)
            .measure(aggregates)
            .select("id", "n", "peak")
        )
    expected = [(n, min(n, 6_000) + 1, min(0, 6_000 - n)) for n in range(12_000)]
    assert sorted(result_df.collect()) == expected
    assert max(row_counts) < 2_000


@pytest.mark.parametrize("size", [4_000, 16_000])
def test_hot_key_window_context_is_spread_across_partitions(spark, sliced, size):
    df = spark.range(size).selectExpr(
        "'hot' AS key", "id AS second", "id", "1D AS value"
    )
    aggregates = RollingAggregates("value", counts={"n": 1_000})
    with settings(
        spark, {"spark.riskloom.maxTaskRows": 1_000, "spark.sql.shuffle.partitions": 2}
    ):
        timeline = Timeline.of(df, ["key"], ORDER_COLUMNS)
        timeline_with_inputs = replace(
            timeline, rows=timeline.rows.withColumns(aggregates.inputs(timeline))
        )
        partition_stats = (
            aggregates.context(timeline_with_inputs)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    row_counts = [count for _, count in partition_stats]
    assert sum(row_counts) >= size - 1_001 and max(row_counts) < 1_200
