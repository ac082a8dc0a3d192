"""Partitioning of stored history, so each micro-batch reads only the partitions it needs."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from riskloom.functions.clock import to_calendar_date
from riskloom.schemas import DATE, INT, record

PARTITION_SCHEMA = record(day=DATE, bucket=INT)
NUM_BUCKETS = 256

# Above this many distinct date ranges, the filter costs more than the pruning saves.
_MAX_RANGES = 32


def with_partition_columns(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add ``day``, the date of ``timestamp_col``, and ``bucket``, the customer's hash bucket."""
    bucket = pmod(F.hash("customer_id"), lit(NUM_BUCKETS))
    return df.withColumns({"day": to_calendar_date(timestamp_col), "bucket": bucket})


def partition_pruning_filter(
    df: DataFrame, days_before: int, days_after: int
) -> Column:
    """Build a predicate matching each bucket in ``df`` over that bucket's padded date range.

    A late row widens the date range of its own bucket only.
    """
    bounds_df = df.groupBy("bucket").agg(
        F.min("day") - days_before, F.max("day") + days_after
    )
    buckets_by_range = defaultdict(list)
    for bucket, start_day, end_day in bounds_df.collect():
        buckets_by_range[start_day, end_day].append(bucket)
    date_ranges = sorted(buckets_by_range)
    predicates = ["false"]
    group_size = len(date_ranges) // _MAX_RANGES + 1
    for range_group in (
        date_ranges[i : i + group_size] for i in range(0, len(date_ranges), group_size)
    ):
        buckets_sql = ", ".join(
            str(bucket)
            for date_range in range_group
            for bucket in buckets_by_range[date_range]
        )
        days_sql = f"DATE '{range_group[0][0]}' AND DATE '{max(end_day for _, end_day in range_group)}'"
        predicates.append(f"bucket IN ({buckets_sql}) AND day BETWEEN {days_sql}")
    return expr(" OR ".join(predicates))
