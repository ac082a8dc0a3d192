"""Hot key detection and skew-aware joins.

The unit of work is a *slice*: half of an evenly sized shuffle partition, but never fewer rows than
``spark.riskloom.minSliceRows``. The partition count is increased if a partition would exceed
``spark.riskloom.maxTaskRows`` rows. A table of any size has at most :data:`MAX_SLICES` slices,
which bounds the hot key metadata that is collected or broadcast.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

MIN_SLICE_ROWS_SETTING = "spark.riskloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 125_000
MAX_TASK_ROWS_SETTING = "spark.riskloom.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 200_000
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 2
SAMPLES_PER_SLICE = 64

# A key is hot if its rows would fill at least this many slices.
HOT_KEY_MIN_SLICES = 2

# Salts are cheap, and many small buckets hash to partitions more evenly than a few large ones.
_SALTS_PER_SLICE = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks that keeps ``row_count`` rows within the per-task limit."""
    max_task_rows = int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    return math.ceil(row_count / max_task_rows)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Repartition ``df`` by ``keys`` into at least ``tasks`` partitions.

    AQE only coalesces partitions, and does so by compressed size. That is a poor estimate of the
    memory needed by a task that then sorts its rows several times.
    """
    if tasks <= 1:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(math.ceil(tasks / cores) * cores, *keys)


def sample_for_slicing(
    df: DataFrame, row_count: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a bounded sample of ``df`` and the number of sampled rows that represent one slice.

    Return None if the whole input fits in one task. The sample only affects partitioning, never
    results. Pass ``row_count``, if known, to avoid a count.
    """
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    row_count = df.count() if row_count is None else row_count
    if row_count <= min_slice_rows * HOT_KEY_MIN_SLICES:
        return None
    num_partitions = max(
        get_shuffle_partitions(spark), required_task_count(spark, row_count)
    )
    num_slices = min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)
    slice_rows = max(min_slice_rows, row_count // num_slices)
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Return a 64-bit hash of ``keys``. A collision only causes a regular key to be treated as hot."""
    return xxhash64(lit(0), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's hash (``_hot_key``) and slice count (``_ways``), or None if no key is hot."""
    sample_result = sample_for_slicing(df.select(key_hash(keys).alias("_hot_key")))
    if sample_result is None:
        return None
    sample_df, samples_per_slice = sample_result
    key_sizes_df = sample_df.groupBy("_hot_key").agg(
        (count("*") / samples_per_slice).cast("int").alias("_ways")
    )
    hot_keys = key_sizes_df.filter(col("_ways") >= HOT_KEY_MIN_SLICES).toArrow()
    return df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch DataFrame by ``key`` only if it has fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    spark = df.sparkSession
    plan = spark.sql("EXPLAIN COST TABLE {rows}", rows=df).first().plan
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    return size_match is not None and _parse_size_bytes(
        size_match[1]
    ) <= _parse_size_bytes(threshold)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    source: DataFrame | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, spreading hot keys across tasks.

    The lookup table grows with the data. While it is within the broadcast threshold Spark
    broadcasts it, and skew does not matter. Above that, hot keys are salted, because AQE skew
    handling skips a join that reuses an aggregate's partitioning. The salt is derived from the
    row's input partition ID, which is stable across task retries.

    ``source`` is a cheaper DataFrame with the same key distribution, sampled instead of ``df``.
    A shuffle join uses at least ``tasks`` tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(lookup_df)
    hot_keys_df = (
        None if can_broadcast else find_hot_keys(df if source is None else source, keys)
    )

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if tasks > 1 and not can_broadcast:
            left = repartition_by_keys(left, join_keys, tasks)
            right = repartition_by_keys(right, join_keys, tasks)
        return left.join(right, join_keys, how)

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.join(
            broadcast(hot_keys_df), key_hash(keys) == col("_hot_key"), "left"
        )
        return tagged_df.select(*side_df.columns, salt.alias("_salt"))

    if hot_keys_df is None:
        joined_df = join(df, lookup_df, keys)
    else:
        num_salts = coalesce(col("_ways") * _SALTS_PER_SLICE, lit(1))
        salted_df = add_salt(df, spark_partition_id() % num_salts)
        replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
        joined_df = join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
    return joined_df.select(*dict.fromkeys(df.columns + joined_df.columns))


def _parse_size_bytes(size: str) -> float:
    """Parse a size from a Spark config or plan, such as ``-1``, ``10m`` or ``1.5 GiB``, into bytes."""
    number, unit = re.fullmatch(
        r"(.*?) ?([kmgtpe]?)i?b?", size.strip().lower()
    ).groups()
    return float(number) * 1024 ** "bkmgtpe".index(unit)
