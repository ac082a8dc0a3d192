"""Score calibration using exact isotonic regression of labels on scores.

The pool adjacent violators algorithm merges neighbouring scores whose fraud rates do not increase
into *blocks*. Pooling order does not affect the result, so each slice of a scorer's rows is pooled
independently, and only the few resulting blocks are merged in a final pass.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.operators.metrics import filter_labelled_scores
from riskloom.operators.running import PreviousRow
from riskloom.operators.timeline import Timeline
from riskloom.schemas import DOUBLE, LONG, TEXT, record
from riskloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

CALIBRATION_BLOCK_SCHEMA = record(
    scorer=TEXT, lowest=DOUBLE, highest=DOUBLE, fraud_count=LONG, row_count=LONG
)


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit each scorer's blocks: ``lowest`` to ``highest`` score, with fraud and row counts."""
    labelled = filter_labelled_scores(scores).withColumnRenamed("probability", "lowest")
    score_counts = labelled.groupBy("scorer", "lowest").agg(
        count_if("is_fraud").alias("fraud_count"), count("*").alias("row_count")
    )
    score_counts = score_counts.withColumn("highest", col("lowest"))
    timeline = Timeline.of(score_counts, ["scorer"], ["lowest"], source=labelled)
    slice_blocks = _pool_adjacent_violators(
        timeline.shuffled(timeline.rows), timeline.partition
    )
    return _pool_adjacent_violators(slice_blocks, ["scorer"])


def with_calibration(scores: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``probability``, adding ``calibrated_probability``.

    A score inside a block gets that block's fraud rate. Scores between blocks are linearly
    interpolated, and scores outside the fitted range get the rate of the nearest block. The result
    is null for a scorer without blocks.
    """
    block_window = Window.partitionBy("scorer").orderBy("lowest")
    rate = col("fraud_count") / col("row_count")
    segment = struct(
        "highest",
        rate.alias("rate"),
        lead("lowest").over(block_window).alias("next_lowest"),
        lead(rate).over(block_window).alias("next_rate"),
    )
    # The first segment starts at null, which sorts before every score.
    segment_start = when(row_number().over(block_window) > 1, col("lowest"))
    segments = blocks.select(
        "scorer", segment_start.alias("probability"), segment.alias("stretch")
    )

    scored = scores.where(col("probability").isNotNull())
    events = scored.unionByName(segments, allowMissingColumns=True)
    timeline = Timeline.of(events, ["scorer"], ["probability", "score_id"])
    with_segment = timeline.measure(
        PreviousRow("last", ["stretch"], among="stretch IS NOT NULL")
    )

    matched = col("last.stretch")
    offset = col("probability") - matched["highest"]
    rate_delta = (
        offset
        / (matched["next_lowest"] - matched["highest"])
        * (matched["next_rate"] - matched["rate"])
    )
    calibrated = matched["rate"] + coalesce(when(offset > 0, rate_delta), lit(0.0))
    return with_segment.where(col("stretch").isNull()).select(
        *scores.columns, calibrated.alias("calibrated_probability")
    )


def _pool_adjacent_violators(
    blocks: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Pool adjacent violators per ``partition_cols`` group, streaming blocks in score order."""
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("lowest")) == 1
    )
    sorted_blocks = blocks.withColumn("is_first", is_first).sortWithinPartitions(
        *partition_cols, "lowest"
    )
    schema = to_arrow_schema(CALIBRATION_BLOCK_SCHEMA)

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[dict] = []
        for batch in batches:
            for block in _pool_zero_fraud_blocks(batch).to_pylist():
                if block["is_first"] and stack:
                    yield pa.RecordBatch.from_pylist(stack, schema)
                    stack = []
                while stack and not _is_rate_increasing(stack[-1], block):
                    previous = stack.pop()
                    block["lowest"] = previous["lowest"]
                    block["fraud_count"] += previous["fraud_count"]
                    block["row_count"] += previous["row_count"]
                stack.append(block)
        yield pa.RecordBatch.from_pylist(stack, schema)

    return sorted_blocks.select(*CALIBRATION_BLOCK_SCHEMA.names, "is_first").mapInArrow(
        pool_partition, CALIBRATION_BLOCK_SCHEMA
    )


def _is_rate_increasing(previous: dict, current: dict) -> bool:
    return (
        previous["fraud_count"] * current["row_count"]
        < current["fraud_count"] * previous["row_count"]
    )


def _pool_zero_fraud_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each block with no fraud (the common case) into the preceding block of its group."""
    is_block_start = (batch["fraud_count"].to_numpy() > 0) | batch["is_first"].to_numpy(
        False
    )
    start_indices = np.union1d(np.flatnonzero(is_block_start), [0])
    columns = {name: batch[name].take(start_indices) for name in batch.schema.names}
    columns["highest"] = batch["highest"].take(
        np.append(start_indices[1:], len(batch)) - 1
    )
    columns["row_count"] = np.add.reduceat(batch["row_count"].to_numpy(), start_indices)
    return pa.record_batch(columns)
