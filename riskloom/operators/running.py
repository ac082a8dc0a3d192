"""Window measures computed over all preceding rows or over all rows of a key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    first,
    last,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from riskloom.functions.columns import ColumnMap, alias_columns
from riskloom.functions.numeric import Moments
from riskloom.operators.timeline import SLICE_COLUMN, WindowMeasure, Timeline


@dataclass(frozen=True)
class RowNumber(WindowMeasure):
    """The 1-based row number within each key. Tied rows get consecutive numbers."""

    name: str

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return {self.name: lit(1).cast("long")}

    def context(self, timeline: Timeline) -> DataFrame:
        slice_counts = timeline.per_slice({self.name: F.count("*")})
        return slice_counts.withColumn(
            self.name, F.sum(self.name).over(timeline.earlier_slices())
        )

    def windows(self, timeline: Timeline) -> ColumnMap:
        running_frame = timeline.in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {self.name: F.sum(self.name).over(running_frame)}


@dataclass(frozen=True)
class PreviousRow(WindowMeasure):
    """A struct of ``columns`` from the nearest preceding row that matches the ``among`` predicate."""

    name: str
    columns: Sequence[str]
    among: str = "true"

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return {self.name: when(expr(self.among), struct(*self.columns))}

    def context(self, timeline: Timeline) -> DataFrame:
        sort_key = when(expr(self.among), struct(*timeline.order))
        last_rows = timeline.per_slice({self.name: max_by(self.name, sort_key)})
        return last_rows.withColumns(self._latest(timeline.earlier_slices()))

    def windows(self, timeline: Timeline) -> ColumnMap:
        return self._latest(
            timeline.in_order.rowsBetween(Window.unboundedPreceding, -1)
        )

    def _latest(self, frame: WindowSpec) -> ColumnMap:
        return {self.name: last(self.name, ignorenulls=True).over(frame)}


@dataclass(frozen=True)
class LastSeen(WindowMeasure):
    """The time of the key's latest preceding row that has the same ``value`` and matches ``among``.

    Null on the first occurrence. Values are compared with null-safe equality.
    """

    name: str
    value: str
    among: str = "true"

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return {self._sighting: when(expr(self.among), col(timeline.clock))}

    def context(self, timeline: Timeline) -> DataFrame:
        latest_time = F.max(self._sighting)
        preceding_slices = timeline.earlier_slices(self.value)
        slice_last_seen = timeline.per_slice({self._sighting: latest_time}, self.value)
        prior_last_seen = slice_last_seen.withColumn(
            self._sighting, latest_time.over(preceding_slices)
        )
        return prior_last_seen.dropna(subset=self._sighting)

    def marks(self, timeline: Timeline) -> ColumnMap:
        preceding_frame = timeline.same_value(self.value).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {self.name: F.max(self._sighting).over(preceding_frame)}

    @property
    def _sighting(self) -> str:
        return f"_{self.name}_at"


@dataclass(frozen=True)
class KeyAggregates(WindowMeasure):
    """``aggregates`` over all rows of each key, added to every row without a join."""

    aggregates: Mapping[str, Column]

    def context(self, timeline: Timeline) -> DataFrame:
        totals = timeline.hot_rows.groupBy(*timeline.keys).agg(
            *alias_columns(self.aggregates)
        )
        return totals.withColumn(SLICE_COLUMN, explode(timeline.cuts.all_slices()))

    def windows(self, timeline: Timeline) -> ColumnMap:
        full_frame = timeline.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            name: aggregate.over(full_frame)
            for name, aggregate in self.aggregates.items()
        }
        if timeline.cuts is None:
            return totals
        return {
            name: when(timeline.is_hot, F.max(name).over(full_frame)).otherwise(total)
            for name, total in totals.items()
        }


@dataclass(frozen=True)
class RunningSums(WindowMeasure):
    """The cumulative sum of each of ``values``; null until the first non-null value."""

    values: Mapping[str, Column]

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return dict(self.values)

    def context(self, timeline: Timeline) -> DataFrame:
        sums = {name: F.sum(name) for name in self.values}
        prior_sums = timeline.per_slice(sums).withColumns(
            self._sums(timeline.earlier_slices())
        )
        return _with_boundary_second_context(prior_sums, timeline, sums)

    def windows(self, timeline: Timeline) -> ColumnMap:
        return self._sums(timeline.so_far)

    def _sums(self, frame: WindowSpec) -> ColumnMap:
        return {name: F.sum(name).over(frame) for name in self.values}


@dataclass(frozen=True)
class RunningMoments(WindowMeasure):
    """The cumulative moments of ``value``; read them with ``Moments.stored_as(name)``.

    Values are shifted by the first value before summing, for numerical stability. This keeps the
    standard deviation accurate for large, nearly equal amounts, and exactly 0 for equal amounts.
    """

    name: str
    value: str

    def inputs(self, timeline: Timeline) -> ColumnMap:
        return Moments.of_value(col(self.value)).columns(self.name)

    def context(self, timeline: Timeline) -> DataFrame:
        moments = Moments.of_group(col(self.value)).columns(self.name)
        prior_moments = self.pooled(
            timeline.per_slice(moments), timeline.earlier_slices()
        )
        prior_moments = prior_moments.select(*timeline.keys, SLICE_COLUMN, *moments)
        return _with_boundary_second_context(prior_moments, timeline, moments)

    def marks(self, timeline: Timeline) -> ColumnMap:
        return self._origin(replace(timeline, tie_break=()).in_order)

    def windows(self, timeline: Timeline) -> ColumnMap:
        return self._sums(timeline.so_far)

    def results(self, timeline: Timeline) -> ColumnMap:
        return self._moments()

    def pooled(self, group_moments: DataFrame, frame: WindowSpec) -> DataFrame:
        """Replace each group's moments with those pooled over ``frame``, which starts at the first group."""
        summed = group_moments.withColumns(self._origin(frame)).withColumns(
            self._sums(frame)
        )
        return summed.withColumns(self._moments()).select(*group_moments.columns)

    def _moments(self) -> ColumnMap:
        origin, count, shifted_sum, shifted_sum_sq = (
            col(f"_{self.name}_{suffix}")
            for suffix in ("origin", "size", "first", "second")
        )
        sum_sq_dev = F.abs(shifted_sum_sq - shifted_sum * shifted_sum / count)
        return Moments(count, origin + shifted_sum / count, sum_sq_dev).columns(
            self.name
        )

    def _origin(self, ordered_window: WindowSpec) -> ColumnMap:
        mean = Moments.stored_as(self.name).mean
        frame = ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return {f"_{self.name}_origin": first(mean, ignorenulls=True).over(frame)}

    def _sums(self, frame: WindowSpec) -> ColumnMap:
        count, mean, sum_sq_dev = Moments.stored_as(self.name)
        offset = mean - col(f"_{self.name}_origin")
        terms = {
            "size": count,
            "first": count * offset,
            "second": sum_sq_dev + count * offset * offset,
        }
        return {
            f"_{self.name}_{suffix}": F.sum(term).over(frame)
            for suffix, term in terms.items()
        }


def _with_boundary_second_context(
    context: DataFrame, timeline: Timeline, aggregates: ColumnMap
) -> DataFrame:
    """When a second spans several slices, add its aggregates from later slices to the earlier ones."""
    if not timeline.whole_seconds:
        return context
    start_slice = timeline.slice_at(col(timeline.clock))
    rows_after_boundary = timeline.hot_rows.filter(start_slice < col(SLICE_COLUMN))
    partial_aggregates = rows_after_boundary.groupBy(
        *timeline.keys, SLICE_COLUMN, timeline.clock
    ).agg(*alias_columns(aggregates))
    replicated = partial_aggregates.withColumn(
        SLICE_COLUMN, explode(sequence(start_slice, col(SLICE_COLUMN) - 1))
    )
    return context.unionByName(replicated, allowMissingColumns=True)
