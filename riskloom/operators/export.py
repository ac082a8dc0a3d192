"""Sort transactions for export and assign row numbers to files that are read back."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    regexp_extract,
    shiftleft,
    spark_partition_id,
)

from riskloom.session import register_pickle_by_value
from riskloom.sources.scratch import checkpoint

register_pickle_by_value(__name__)


def sort_by_time(transactions: DataFrame) -> DataFrame:
    """Sort ``transactions`` by timestamp and ID, checkpointing so repeated writes reuse the sort.

    The input partition ID is the last sort key, so many exact duplicates can span several files.
    """
    tagged_df = transactions.withColumn("origin", spark_partition_id())
    return checkpoint(
        tagged_df.orderBy("timestamp", "transaction_id", "origin").drop("origin")
    )


def with_row_number(df: DataFrame, parquet_copy: DataFrame) -> DataFrame:
    """Prepend a global ``row_no`` to rows read from unsplit files, without shuffling them.

    Rows are numbered within each file, then offset by the row count of the preceding files. Counts
    come from ``parquet_copy``, the same partitions written as Parquet, which avoids parsing.
    """

    @arrow_udf("long")
    def number_rows_in_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_file, rows_seen = -1, 0
        for file_ids in map(np.asarray, batches):
            row_idx = np.arange(len(file_ids))
            is_file_start = file_ids != np.append(current_file, file_ids[:-1])
            row_numbers = (
                row_idx
                + 1
                - np.maximum.accumulate(np.where(is_file_start, row_idx, -rows_seen))
            )
            current_file = file_ids[-1]
            rows_seen = row_numbers[-1]
            yield pa.array(row_numbers)

    # One row per file, so the unpartitioned window and the broadcast stay small.
    file_counts_df = parquet_copy.groupBy(_parse_file_index().alias("file")).count()
    preceding_count = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets_df = file_counts_df.select("file", preceding_count.alias("offset"))
    return (
        df.withColumn("file", _parse_file_index())
        .withColumn("place", number_rows_in_file.asNondeterministic()("file"))
        .join(broadcast(offsets_df), "file")
        .select((col("offset") + col("place")).alias("row_no"), *df.columns)
    )


def _parse_file_index() -> Column:
    """Build a numeric sort key from the file name's two counters, which can exceed their padding."""
    file_name = col("_metadata.file_name")
    partition_id, file_counter = (
        regexp_extract(file_name, r"^part-(\d+)-.*c(\d+)\.", group) for group in (1, 2)
    )
    return shiftleft(partition_id.cast("long"), 32) + file_counter.cast("long")
