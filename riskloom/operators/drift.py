"""Monthly feature drift, measured by the population stability index (PSI)."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    rint,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from riskloom.functions.clock import truncate_to_month
from riskloom.functions.columns import alias_columns
from riskloom.functions.numeric import null_to_zero
from riskloom.operators.running import KeyAggregates, RunningSums
from riskloom.operators.timeline import Timeline
from riskloom.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FEATURE_NAMES,
    FEATURES,
    LONG,
    TEXT,
    record,
)
from riskloom.session import register_pickle_by_value
from riskloom.sources.scratch import stage

register_pickle_by_value(__name__)

DECIMALS = 6
MAX_CATEGORIES = 20
QUANTILES = 10
MIN_BIN_SHARE = 0.0001

_CHUNK_ROWS = 200_000
_N_RANGES = 256
_SPLIT_POINTS_PER_PACK = 64

# Binary layout of a pack: a feature's distinct values in a subset of rows, ascending, with counts.
_VALUE_COUNT_DTYPE = np.dtype([("value", "<f8"), ("count", "<i4")])


def compute_monthly_psi(features: DataFrame, is_training: Column) -> DataFrame:
    """Compute ``psi`` per feature and month, using rows matching ``is_training`` as the baseline.

    Features with low cardinality in training get one bin per value; others use exact deciles.
    ``features`` is scanned once and reduced to packed value counts, which are cheap to rescan.
    """
    rounded_cols = (
        (_fast_round(col(field.name)) if field.dataType == DOUBLE else col(field.name))
        .cast(DOUBLE)
        .alias(field.name)
        for field in FEATURES
    )
    group_exprs = {
        "month_start": truncate_to_month("timestamp"),
        "training": is_training.eqNullSafe(True),
    }
    packed = stage(
        _pack_feature_values(
            features.select(*alias_columns(group_exprs), *rounded_cols)
        ),
        "drift",
    )
    bin_counts = stage(
        _count_rows_per_bin(packed, _compute_bin_edges(packed.where("training"))),
        "drift-bins",
    )

    def build_histogram_aggs(
        count_col: str, histogram_col: str, total_col: str
    ) -> list[Column]:
        entries = collect_list(struct("bin", count_col))
        return [
            map_from_entries(entries).alias(histogram_col),
            F.sum(count_col).alias(total_col),
        ]

    actual = bin_counts.groupBy("feature", "month_start").agg(
        *build_histogram_aggs("all_rows", "now", "row_count")
    )
    expected = (
        bin_counts.groupBy("feature", "bin")
        .agg(F.sum("training_rows").alias("training_rows"))
        .groupBy("feature")
        .agg(*build_histogram_aggs("training_rows", "then", "train_count"))
    )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        actual_share, expected_share = (
            greatest(
                null_to_zero(col(histogram_col)[bin_index]) / col(total_col),
                lit(MIN_BIN_SHARE),
            )
            for histogram_col, total_col in (
                ("now", "row_count"),
                ("then", "train_count"),
            )
        )
        return acc + (actual_share - expected_share) * log(
            actual_share / expected_share
        )

    psi = aggregate(sequence(lit(0), lit(MAX_CATEGORIES)), lit(0.0), add_psi_term)
    return actual.join(expected, "feature").select(
        "feature",
        "month_start",
        "row_count",
        "train_count",
        when(col("train_count") > 0, psi).alias("psi"),
    )


def _fast_round(value: Column) -> Column:
    """Compute ``round(value, DECIMALS)``, using slow decimal arithmetic only near rounding ties."""
    scaled = value * 10.0**DECIMALS
    nearest = rint(scaled)
    is_unambiguous = F.abs(scaled - nearest) + F.abs(scaled) * 2.0**-49 < 0.5
    return when(is_unambiguous, nearest / 10.0**DECIMALS + 0.0).otherwise(
        F.round(value, DECIMALS)
    )


def _pack_feature_values(rows: DataFrame) -> DataFrame:
    """Pack each chunk's value counts per ``feature``, ``month_start`` and ``training``."""

    def pack_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        group_cols = ["month_start", "training"]
        indexed = chunk.select(group_cols).append_column(
            "row", pa.array(np.arange(len(chunk)))
        )
        groups = indexed.group_by(group_cols, use_threads=False).aggregate(
            [("row", "list")]
        )
        for group_key, row_indices in zip(
            groups.select(group_cols).to_pylist(), groups["row_list"]
        ):
            group_rows = chunk.take(row_indices.values)
            packed_rows = []
            for name in FEATURE_NAMES:
                value_counts = np.unique(
                    group_rows[name].to_numpy(), return_counts=True
                )
                packed_counts = np.rec.fromarrays(
                    value_counts, _VALUE_COUNT_DTYPE
                ).tobytes()
                packed_rows.append(
                    group_key | {"feature": name, "counted": packed_counts}
                )
            yield pa.RecordBatch.from_pylist(packed_rows, arrow_schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _CHUNK_ROWS:
                yield from pack_chunk(pa.Table.from_batches(buffer).combine_chunks())
                buffer = []
        if buffer:
            yield from pack_chunk(pa.Table.from_batches(buffer).combine_chunks())

    schema = record(
        month_start=DATE, training=BOOLEAN, feature=TEXT, counted=BinaryType()
    )
    arrow_schema = to_arrow_schema(schema)
    return rows.mapInArrow(pack_partition, schema)


def _count_bucketed_values(
    packed: DataFrame, bucket_fn: Callable[[str, np.ndarray], np.ndarray]
) -> DataFrame:
    """Bucket each pack's values with ``bucket_fn``; return the ``count`` per bucket ``value``."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = [], []
            for name, packed_counts in zip(
                batch["feature"].to_pylist(), batch["counted"]
            ):
                value_counts = np.frombuffer(packed_counts.as_py(), _VALUE_COUNT_DTYPE)
                buckets, start_indices = np.unique(
                    bucket_fn(name, value_counts["value"]), return_index=True
                )
                values.append(buckets.astype(np.float64))
                counts.append(
                    np.add.reduceat(
                        value_counts["count"], start_indices, dtype=np.int64
                    )
                )
            yield (
                batch.drop_columns("counted")
                .append_column("value", pa.array(values, pa.list_(pa.float64())))
                .append_column("count", pa.array(counts, pa.list_(pa.int64())))
            )

    key_schema = packed.drop("counted").schema
    bucketed = packed.mapInArrow(
        count_buckets,
        record(key_schema, value=ArrayType(DOUBLE), count=ArrayType(LONG)),
    )
    return bucketed.select(*key_schema.names, inline(arrays_zip("value", "count")))


def _count_rows_per_bin(
    packed: DataFrame, bin_edges: dict[str, list[float]]
) -> DataFrame:
    """Count ``all_rows`` and ``training_rows`` per ``feature``, ``month_start`` and ``bin``."""
    binned = _count_bucketed_values(
        packed, lambda name, values: np.searchsorted(bin_edges[name], values)
    )
    return binned.groupBy(
        "feature", "month_start", col("value").cast("int").alias("bin")
    ).agg(
        F.sum("count").alias("all_rows"),
        F.sum(col("count") * col("training").cast("int")).alias("training_rows"),
    )


def _compute_bin_edges(training: DataFrame) -> dict[str, list[float]]:
    """Compute up to :data:`MAX_CATEGORIES` exact bin edges per feature, in ascending order.

    The first pass counts rows per value range to find the few ranges that contain an edge. The
    second counts individual values in those ranges only, and collapses each other range into a
    single value.
    """
    range_starts = _estimate_range_starts(training)

    def bucket_by_range(name: str, values: np.ndarray) -> np.ndarray:
        return range_starts[name][
            np.searchsorted(range_starts[name], values, "right") - 1
        ]

    totals = {"n_values": count("*"), "n_rows": F.sum("count")}
    feature_window = Window.partitionBy("feature")
    range_counts = _sum_value_counts(
        _count_bucketed_values(training, bucket_by_range)
    ).withColumns(
        {name: total.over(feature_window) for name, total in totals.items()}
        | {"last_place": F.sum("count").over(feature_window.orderBy("value"))}
    )
    edge_ranges = _select_bin_edges(range_counts)

    def bucket_non_edge_ranges(name: str, values: np.ndarray) -> np.ndarray:
        buckets = bucket_by_range(name, values)
        return np.where(np.isin(buckets, edge_ranges[name]), values, buckets)

    value_counts = stage(
        _sum_value_counts(_count_bucketed_values(training, bucket_non_edge_ranges)),
        "drift-values",
    )
    timeline = Timeline.of(value_counts, ["feature"], ["value"])
    return _select_bin_edges(
        timeline.measure(
            RunningSums({"last_place": col("count")}), KeyAggregates(totals)
        )
    )


def _estimate_range_starts(training: DataFrame) -> dict[str, np.ndarray]:
    """Estimate lower bounds that split each feature into ranges with similar numbers of values.

    The ranges only divide the work and do not affect the final bin edges.
    """

    def bucket_by_split_point(_: str, values: np.ndarray) -> np.ndarray:
        step = len(values) // _SPLIT_POINTS_PER_PACK + 1
        return values[::step].repeat(step)[: len(values)]

    quantiles = expr(
        f"array({', '.join(f'{i / _N_RANGES!r}D' for i in range(_N_RANGES))})"
    )
    split_points = _count_bucketed_values(training, bucket_by_split_point)
    range_starts = split_points.groupBy("feature").agg(
        percentile_approx("value", quantiles, 4 * _N_RANGES)
    )
    return {
        name: np.unique([-np.inf, *starts]) for name, starts in range_starts.collect()
    }


def _sum_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feature", "value").agg(F.sum("count").alias("count"))


def _select_bin_edges(cumulative_counts: DataFrame) -> dict[str, list[float]]:
    """Select all values of low-cardinality features, and the decile values of other features."""

    def count_quantiles_up_to(rank_expr: str) -> Column:
        return expr(f"least(({rank_expr}) * {QUANTILES} div n_rows, {QUANTILES - 1})")

    contains_quantile = count_quantiles_up_to("last_place") > count_quantiles_up_to(
        "last_place - count"
    )
    edges = cumulative_counts.where(
        (col("n_values") <= MAX_CATEGORIES) | contains_quantile
    )
    edges_by_feature = edges.groupBy("feature").agg(sort_array(collect_list("value")))
    return defaultdict(list, edges_by_feature.collect())
