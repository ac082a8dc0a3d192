"""Split labelled rows into train, validation and test sets of exact sizes."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    exists,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from riskloom.functions.clock import SECONDS_PER_HOUR, to_epoch_seconds
from riskloom.functions.columns import ColumnMap, alias_columns, is_at_or_before
from riskloom.functions.draws import Draws
from riskloom.functions.numeric import safe_divide
from riskloom.operators.running import KeyAggregates, RowNumber
from riskloom.operators.timeline import Timeline
from riskloom.rules import SEED
from riskloom.schemas import TEXT, TIME
from riskloom.sources.scratch import stage

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

_MIN_HOUR_SENTINEL = -(2**62)
_HASH_BUCKETS = 1024


@dataclass(frozen=True)
class SplitFractions:
    """Holdout fractions of all rows, stored as ``Fraction`` to keep sizes exact at any row count."""

    validation: Fraction = Fraction(1, 10)
    test: Fraction = Fraction(1, 5)

    def __post_init__(self) -> None:
        for name in (VALIDATION, TEST):
            object.__setattr__(self, name, Fraction(str(getattr(self, name))))
        if min(self.validation, self.test) < 0 or self.validation + self.test >= 1:
            raise ValueError(
                "Held-out shares must not be negative and must leave rows to train on"
            )

    def class_sizes(self, row_count: Column) -> dict[str, Column]:
        """Return the split sizes for one class. Test is allocated first, and sizes round half up."""
        test = _fraction_of_count(row_count, self.test, round_half_up=True)
        validation = _fraction_of_count(
            row_count - test, self.validation / (1 - self.test), round_half_up=True
        )
        return {
            TRAIN: row_count - test - validation,
            VALIDATION: validation,
            TEST: test,
        }


DEFAULT_SPLIT_FRACTIONS = SplitFractions()


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``is_fraud`` label."""
    return df.filter(col("is_fraud").isNotNull())


def with_stratified_split(
    df: DataFrame,
    fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
    seed: int = SEED,
    copy_number: str | None = None,
) -> DataFrame:
    """Return labelled rows with a random ``split`` that has exact fractions within each class.

    Duplicates of a transaction get the same random key, so they share a split unless a boundary
    falls between them. If the ``copy_number`` column distinguishes them, only rows near a boundary
    are ranked. All rows are then compared with each split's last row, which avoids shuffling them.
    """
    keyed_df = filter_labelled(df).withColumn("ticket", Draws(seed).uniform("split"))
    order_by = ["ticket", "transaction_id", *([copy_number] if copy_number else [])]
    sizes = fractions.class_sizes(col("size"))
    end_ranks = {TEST: sizes[TEST], VALIDATION: sizes[TEST] + sizes[VALIDATION]}
    split = _assign_split_by_rank(end_ranks, rest=TRAIN)
    if copy_number is None:
        ranked_df = _with_rank_and_size(Timeline.of(keyed_df, ["is_fraud"], order_by))
        return ranked_df.withColumn("split", split).select(*df.columns, "split")

    bucket = floor(col("ticket") * _HASH_BUCKETS)
    boundaries_df = _find_split_boundaries(
        keyed_df, ["is_fraud"], order_by, bucket, end_ranks
    ).withColumn("split", split)
    split_cases = (
        when(
            (col("is_fraud") == boundary.is_fraud)
            & is_at_or_before(boundary, order_by),
            boundary.split,
        )
        for boundary in sorted(
            boundaries_df.select("place", "is_fraud", "split", *order_by).collect()
        )
    )
    return keyed_df.select(
        *df.columns, coalesce(*split_cases, lit(TRAIN)).alias("split")
    )


def with_time_split(
    df: DataFrame,
    fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS,
    distinct: bool = False,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Return labelled rows with a chronological ``split``: train, then validation, then test.

    With ``distinct``, exact duplicates count once. If the ``row_key`` columns make the ordering
    unique, only the hours that contain a split boundary are ranked. All rows, including duplicates,
    are then compared with each split's last sort key, which avoids shuffling them.
    """
    end_ranks = {
        TRAIN: _fraction_of_count(
            col("size"), 1 - fractions.test - fractions.validation
        ),
        VALIDATION: _fraction_of_count(col("size"), 1 - fractions.test),
    }
    order_by = ["timestamp", "transaction_id", *row_key]
    split = _assign_split_by_rank(end_ranks, rest=TEST).alias("split")
    if not row_key:
        ranked_df = _with_rank_and_size(
            Timeline.of(filter_labelled(df), [], order_by, distinct=distinct)
        )
        return ranked_df.select(*df.columns, split)

    def is_within_boundary(boundary: Row) -> Column:
        boundary_key = {
            name: lit(boundary[name]).cast(df.schema[name].dataType)
            for name in order_by
        }
        return struct(*order_by) <= struct(*alias_columns(boundary_key))

    hour = coalesce(
        floor(to_epoch_seconds("timestamp") / SECONDS_PER_HOUR), lit(_MIN_HOUR_SENTINEL)
    )
    boundary_rows_df = _find_split_boundaries(
        filter_labelled(df), [], order_by, hour, end_ranks, distinct
    )
    # Collect as strings so that wall-clock timestamps avoid time zone conversion in Python.
    string_columns = (col(name).cast(TEXT) for name in order_by)
    boundaries_df = boundary_rows_df.select("place", split, *string_columns)
    split_cases = (
        when(is_within_boundary(boundary), boundary.split)
        for boundary in sorted(boundaries_df.collect())
    )
    return filter_labelled(df).withColumn("split", coalesce(*split_cases, lit(TEST)))


def time_split_train_predicate(
    df: DataFrame, fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS
) -> Column:
    """Return a predicate for the training rows of a time split of ``df``, including duplicates."""
    sort_key = struct("timestamp", "transaction_id")
    labels_df = df.select("transaction_id", "timestamp", "is_fraud")
    split_df = with_time_split(
        labels_df, fractions, distinct=True, row_key=["is_fraud"]
    )
    max_sort_key = F.max(sort_key).cast("struct<time string, id string>")
    last_time, last_id = split_df.filter(col("split") == TRAIN).agg(
        max_sort_key
    ).first()[0] or (None, None)
    boundary_key = {
        "timestamp": lit(last_time).cast(TIME),
        "transaction_id": lit(last_id).cast(TEXT),
    }
    return col("is_fraud").isNotNull() & (
        sort_key <= struct(*alias_columns(boundary_key))
    )


def stratified_split_sizes(
    df: DataFrame, fractions: SplitFractions = DEFAULT_SPLIT_FRACTIONS
) -> DataFrame:
    """Compute :func:`split_sizes` for a stratified split using only the two class counts."""
    class_counts_df = df.agg(
        count_if("is_fraud").alias("fraud"),
        count_if(~col("is_fraud")).alias("legitimate"),
    )
    fraud_sizes = fractions.class_sizes(col("fraud"))
    legitimate_sizes = fractions.class_sizes(col("legitimate"))
    split_structs = (
        struct(
            lit(name).alias("split"),
            (fraud_sizes[name] + legitimate_sizes[name]).alias("row_count"),
            fraud_sizes[name].alias("fraud_count"),
        )
        for name in SPLITS
    )
    return _with_fraud_weight(class_counts_df.select(inline(array(*split_structs))))


def split_sizes(df: DataFrame) -> DataFrame:
    """Return row and fraud counts per ``split``, with the class-balancing weight for training."""
    counts = [
        F.count("*").alias("row_count"),
        count_if("is_fraud").alias("fraud_count"),
    ]
    return _with_fraud_weight(df.groupBy("split").agg(*counts))


def with_class_weights(df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add an integer ``label`` and a class ``weight`` based on the split sizes in ``sizes_df``."""
    train_stats = sizes_df.filter(col("split") == TRAIN).first()
    is_train_fraud = col("is_fraud") & (col("split") == TRAIN)
    weight = when(
        is_train_fraud, train_stats.fraud_weight if train_stats else 1.0
    ).otherwise(1.0)
    return df.withColumns({"label": col("is_fraud").cast("int"), "weight": weight})


def _with_rank_and_size(timeline: Timeline) -> DataFrame:
    return timeline.measure(RowNumber("place"), KeyAggregates({"size": F.count("*")}))


def _find_split_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    end_ranks: ColumnMap,
    distinct: bool = False,
) -> DataFrame:
    """Return the rows whose rank (``place``) among their key's ``size`` rows is in ``end_ranks``.

    Rows are first counted by ``bucket``, and only buckets that contain a boundary are ranked.
    ``bucket`` must be non-null, non-decreasing along ``order_by``, and of low enough cardinality
    for one task to sum the bucket counts.
    """
    group_keys = [*keys, "bucket"]
    sort_keys_df = df.select(*dict.fromkeys([*keys, *order_by]))
    bucketed_df = (sort_keys_df.distinct() if distinct else sort_keys_df).withColumn(
        "bucket", bucket
    )
    key_window = Window.partitionBy(*keys)
    count_sum = F.sum("count")
    totals = {
        "size": count_sum.over(key_window),
        "last_place": count_sum.over(key_window.orderBy("bucket")),
    }
    bucket_counts_df = bucketed_df.groupBy(*group_keys).count().withColumns(totals)

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("last_place") - col("count") + 1, col("last_place"))

    boundary_buckets_df = bucket_counts_df.filter(
        exists(array(*end_ranks.values()), contains_rank)
    )
    boundary_buckets_df = boundary_buckets_df.select(
        *group_keys, "last_place", col("size").alias("key_size")
    )
    candidates_df = stage(
        sort_keys_df.withColumn("bucket", bucket).join(
            broadcast(boundary_buckets_df), group_keys
        ),
        "ends",
    )
    ranked_df = _with_rank_and_size(
        Timeline.of(candidates_df, group_keys, order_by, distinct=distinct)
    )
    key_level_columns = {
        "place": expr("last_place - size + place"),
        "size": col("key_size"),
    }
    return ranked_df.withColumns(key_level_columns).filter(
        col("place").isin(*end_ranks.values())
    )


def _assign_split_by_rank(end_ranks: ColumnMap, rest: str) -> Column:
    """Return the first split whose end rank is at least the row's ``place``, or else ``rest``."""
    split_cases = (
        when(col("place") <= end_rank, name) for name, end_rank in end_ranks.items()
    )
    return coalesce(*split_cases, lit(rest))


def _fraction_of_count(
    count: Column, fraction: Fraction, round_half_up: bool = False
) -> Column:
    scaled = count * (2 * fraction.numerator) + (
        fraction.denominator if round_half_up else 0
    )
    return call_function("div", scaled, lit(2 * fraction.denominator))


def _with_fraud_weight(sizes_df: DataFrame) -> DataFrame:
    fraud_count = col("fraud_count")
    imbalance_ratio = safe_divide(
        col("row_count") - fraud_count, fraud_count, otherwise=1.0
    )
    weight = when(col("split") == TRAIN, imbalance_ratio).otherwise(1.0)
    return sizes_df.withColumn("fraud_weight", weight)
