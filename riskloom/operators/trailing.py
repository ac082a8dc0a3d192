"""Linear-time rolling aggregates over the last ``n`` seconds, with inclusive bounds.

Spark recomputes a sliding window frame for every row, so its cost is quadratic in an account's
activity. Cumulative frames (unbounded preceding) are updated incrementally instead, so every
aggregate in this module is built from them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    last,
    lead,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from riskloom.functions.columns import ColumnMap, alias_columns
from riskloom.functions.numeric import to_indicator, null_to_zero
from riskloom.operators.skew import key_hash
from riskloom.operators.timeline import SLICE_COLUMN, WindowMeasure, Timeline

_COUNT, _PEAK = "_count", "_peak"
_SUM_PARTS = ("_fine", "_coarse", "_whole")
_COARSE_SCALE = float(2**26)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RollingAggregates(WindowMeasure):
    """Rolling counts, sums and maxima of the non-null values in the ``value`` column.

    ``counts``, ``sums`` and ``maxima`` map output column names to window lengths in seconds.

    A count or sum is the cumulative total minus the total of the expired rows. Subtracting large
    floating-point totals would lose precision, so each value is split into an integer part and
    two 26-bit fractions. For monetary amounts, the totals of these parts are exact.

    For a maximum, time is divided into blocks of the window length. The window then covers a
    prefix of the current block and a suffix of the previous one, and both have a running maximum
    (van Herk, 1992).

    A ``measure`` call accepts at most one instance of this class.
    """

    value: str
    counts: Mapping[str, int] = field(default_factory=dict)
    sums: Mapping[str, int] = field(default_factory=dict)
    maxima: Mapping[str, int] = field(default_factory=dict)

    def inputs(self, timeline: Timeline) -> ColumnMap:
        value = col(self.value)
        integer_part = rint(value)
        coarse_part = rint((value - integer_part) * _COARSE_SCALE) / _COARSE_SCALE
        parts = dict(
            zip(
                _SUM_PARTS,
                (value - integer_part - coarse_part, coarse_part, integer_part),
            )
        )
        return {_COUNT: value.isNotNull().cast("long"), _PEAK: value, **parts}

    def context(self, timeline: Timeline) -> DataFrame:
        """Return the totals that each slice needs from other slices, pre-aggregated where possible.

        A per-second total is replicated as is to the slices in which it expires from a window. In
        the other slices it affects, its window membership is constant, so seconds that expire in
        the same slices are first merged into one interval. Seconds still inside a window at the
        key's last timestamp never expire, which avoids sending a full window of per-second rows
        to the last slice.
        """
        keys = timeline.keys
        event_time = col(timeline.clock)
        source_slice = col(SLICE_COLUMN)
        agg_exprs = {name: F.sum(name) for name in (_COUNT, *_SUM_PARTS)} | {
            _PEAK: F.max(_PEAK)
        }
        durations = sorted(
            {*self.counts.values(), *self.sums.values(), *self.maxima.values()}
        )
        per_second_df = timeline.per_second(agg_exprs).withColumns(
            {
                "_enters": (
                    timeline.slice_at(event_time)
                    if timeline.whole_seconds
                    else source_slice
                ),
                "_leaves": array(
                    *(
                        timeline.slice_at(event_time + duration + 1)
                        for duration in durations
                    )
                ),
            }
        )
        # Safe to broadcast: there is one end time per hot key, and the number of hot keys is bounded.
        by_key = timeline.hot_rows.groupBy(key_hash(keys).alias("_hot_key"))
        end_times_df = broadcast(by_key.agg(F.max(event_time).alias("_end")))
        num_expiries = sum(
            to_indicator(event_time + duration < col("_end")) for duration in durations
        )
        per_second_df = (
            per_second_df.join(end_times_df, key_hash(keys) == col("_hot_key"))
            .withColumn("_reaches", array_max("_leaves"))
            .withColumn("_leaves", F.slice("_leaves", 1, num_expiries))
            .drop(*end_times_df.columns)
        )
        expiring_df = per_second_df.withColumn(
            SLICE_COLUMN, explode(array_except("_leaves", array(source_slice)))
        )

        intervals_df = per_second_df.groupBy(
            *keys, SLICE_COLUMN, "_enters", "_leaves", "_reaches"
        ).agg(F.min(event_time).alias(timeline.clock), *alias_columns(agg_exprs))
        affected_slices = sequence("_enters", "_reaches")
        constant_slices = array_except(
            affected_slices, array_append("_leaves", source_slice)
        )
        constant_df = intervals_df.withColumn(SLICE_COLUMN, explode(constant_slices))
        return expiring_df.unionByName(constant_df).drop(
            "_enters", "_leaves", "_reaches"
        )

    def marks(self, timeline: Timeline) -> ColumnMap:
        descending_window = timeline.whole_slice.orderBy(desc(timeline.clock))
        return {
            f"_{name}_tail": _latest_block_max(-_block_index(timeline, duration)).over(
                descending_window.rangeBetween(Window.unboundedPreceding, duration)
            )
            for name, duration in self.maxima.items()
        }

    def windows(self, timeline: Timeline) -> ColumnMap:
        totals = {part: F.sum(part) for part in (_COUNT, *_SUM_PARTS)}
        columns = {
            f"{part}_so_far": total.over(timeline.so_far)
            for part, total in totals.items()
        }
        for parts, durations in (((_COUNT,), self.counts), (_SUM_PARTS, self.sums)):
            for duration in durations.values():
                expired_window = timeline.at_least_seconds_ago(duration + 1)
                columns |= {
                    f"{part}_gone_{duration}": totals[part].over(expired_window)
                    for part in parts
                }
        for name, duration in self.maxima.items():
            prefix_max = _latest_block_max(_block_index(timeline, duration))
            columns[f"_{name}_head"] = prefix_max.over(timeline.so_far)
        return columns

    def results(self, timeline: Timeline) -> ColumnMap:
        def window_total(duration: int, *parts: str) -> Column:
            terms = (
                f"(nvl({part}_so_far, 0) - nvl({part}_gone_{duration}, 0))"
                for part in parts
            )
            return expr(" + ".join(terms))

        columns = {
            name: window_total(duration, _COUNT)
            for name, duration in self.counts.items()
        }
        columns |= {
            name: window_total(duration, *_SUM_PARTS)
            for name, duration in self.sums.items()
        }
        for name, duration in self.maxima.items():
            suffix_max = col(f"_{name}_tail")
            prefix_max = col(f"_{name}_head")
            is_previous_block = -suffix_max["block"] < _block_index(timeline, duration)
            columns[name] = greatest(
                prefix_max[_PEAK], when(is_previous_block, suffix_max[_PEAK])
            )
        return columns


@dataclass(frozen=True)
class RollingDistinctCount(WindowMeasure):
    """Exact distinct count of the non-null values of ``value`` over the last ``seconds``.

    The occurrences of each value are sessionized. A session opens at an occurrence that follows a
    gap longer than the window, and closes when its last occurrence expires from the window. The
    count is sessions opened minus sessions closed, so no set of values is ever materialized. Only
    rows that match the ``among`` SQL predicate count as occurrences.
    """

    name: str
    value: str
    seconds: int
    among: str = "true"

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return {self.name: lit(None).cast("long")}

    def context(self, timeline: Timeline) -> DataFrame:
        """Return each hot key's count at the start of each slice, and the deltas within the slice."""
        keys, time_col = timeline.keys, timeline.clock
        order_cols = [time_col] if timeline.whole_seconds else timeline.order
        occurrences_df = (
            timeline.hot_rows.filter(self._is_sighting)
            .groupBy(*keys, self.value, _block_index(timeline, self.seconds))
            .agg(
                F.min(struct(*order_cols)).alias("_first"),
                F.max(time_col).alias("_last"),
            )
        )
        value_window = Window.partitionBy(*keys, self.value).orderBy("_last")
        is_start, is_end = self._spell_edges(
            f"_first.{time_col}", "_last", value_window
        )
        boundaries_df = occurrences_df.withColumn(
            "_steps", array(when(is_start, 1), when(is_end, -1))
        )
        events_df = boundaries_df.withColumn(
            self.name, explode(array_compact("_steps"))
        )

        is_increment = col(self.name) > 0
        position_exprs = {
            col_name: when(is_increment, col("_first")[col_name])
            for col_name in order_cols
        }
        position_exprs[time_col] = position_exprs[time_col].otherwise(
            col("_last") + self.seconds + 1
        )
        total = F.sum(self.name)
        deltas_df = events_df.groupBy(*keys, *alias_columns(position_exprs)).agg(
            total.alias(self.name)
        )
        deltas_df = deltas_df.withColumn(
            SLICE_COLUMN, timeline.slice_at(*map(col, order_cols))
        )

        # Forward-fill: a slice with no deltas starts from the count of the last slice that had any.
        slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        target_slices = sequence(
            col(SLICE_COLUMN) + 1, lead(SLICE_COLUMN).over(slice_window)
        )
        initial_counts_df = (
            deltas_df.groupBy(*keys, SLICE_COLUMN)
            .agg(total.alias(self.name))
            .withColumns(
                {self.name: total.over(slice_window), SLICE_COLUMN: target_slices}
            )
            .withColumn(SLICE_COLUMN, explode(SLICE_COLUMN))
        )
        return deltas_df.unionByName(initial_counts_df, allowMissingColumns=True)

    def marks(self, timeline: Timeline) -> ColumnMap:
        seen_at = f"if({self.among}, {timeline.clock}, NULL)"
        is_start, is_end = self._spell_edges(
            seen_at, seen_at, timeline.same_value(self.value)
        )
        is_counted = self._is_sighting & ~timeline.is_hot
        return {
            f"_{self.name}_opens": when(is_counted & is_start, 1).otherwise(
                col(self.name)
            ),
            f"_{self.name}_closes": when(is_counted & is_end, 1),
        }

    def windows(self, timeline: Timeline) -> ColumnMap:
        opened_count = F.sum(f"_{self.name}_opens").over(timeline.so_far)
        closed_count = F.sum(f"_{self.name}_closes").over(
            timeline.at_least_seconds_ago(self.seconds + 1)
        )
        return {self.name: null_to_zero(opened_count) - null_to_zero(closed_count)}

    @property
    def _is_sighting(self) -> Column:
        return col(self.value).isNotNull() & expr(self.among)

    def _spell_edges(
        self, first_seen: str, last_seen: str, window: WindowSpec
    ) -> tuple[Column, Column]:
        """Return session start and end flags for occurrences from ``first_seen`` to ``last_seen``."""
        gaps = (
            expr(first_seen)
            - last(expr(last_seen), True).over(window.rowsBetween(*_PRECEDING_FRAME)),
            expr(f"lead({first_seen}) IGNORE NULLS").over(window) - expr(last_seen),
        )
        is_start, is_end = (coalesce(gap > self.seconds, lit(True)) for gap in gaps)
        return is_start, is_end


def _block_index(timeline: Timeline, duration: int) -> Column:
    return floor(col(timeline.clock) / duration)


def _latest_block_max(block: Column) -> Column:
    return F.max(struct(block.alias("block"), _PEAK))
