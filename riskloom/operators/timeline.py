"""Skew-aware window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, which does not scale when a pooled
account or a popular merchant makes up a third of a table. A :class:`Timeline` range-partitions each
hot key into slices of consecutive rows and evaluates its windows per slice. State from the key's
other slices is supplied as a few pre-aggregated *context rows*, which are shuffled together with
the slice's data rows and dropped afterwards. Results are exact regardless of slice boundaries.

Regular keys form a single slice with no context, so a table without hot keys gets the standard
plan: one shuffle, shared by all measures. For example::

    Timeline.of(payments, ["customer_id"], ["second", "transaction_id"]).measure(
        RowNumber("payment_no"), TrailingTotals("amount", sums={"spent_last_hour": 3600})
    )
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lit, pmod, rand, struct, when

from riskloom.functions.columns import ColumnMap, alias_columns
from riskloom.operators.cuts import Cuts
from riskloom.operators.skew import (
    key_hash,
    repartition_by_keys,
    get_shuffle_partitions,
    required_task_count,
)
from riskloom.sources.scratch import stage

SLICE_COLUMN = "_slice"
_OWN = "_own"


class WindowMeasure:
    """Base class for window computations over a timeline.

    The five steps run in the order below, each for all measures at once, so that windows with the
    same ordering share a sort. Columns whose names start with ``_`` are dropped at the end.
    """

    def inputs(self, timeline: "Timeline") -> ColumnMap:
        """Return the per-row input columns, which are null on other measures' context rows."""
        return {}

    def context(self, timeline: "Timeline") -> DataFrame:
        """Return context rows, by key and slice, that summarize a hot key's other slices."""
        raise NotImplementedError

    def marks(self, timeline: "Timeline") -> ColumnMap:
        """Return helper window columns that need their own ordering or feed the main windows."""
        return {}

    def windows(self, timeline: "Timeline") -> ColumnMap:
        """Return the window columns evaluated in timeline order."""
        return {}

    def results(self, timeline: "Timeline") -> ColumnMap:
        """Return the output columns computed row by row from the window columns."""
        return {}


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key in a fixed sort order. Create instances with :meth:`of`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None = None
    whole_seconds: bool = False
    tie_break: Sequence[str] = ()
    tasks: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        source: DataFrame | None = None,
        distinct: bool = False,
        whole_seconds: bool = False,
        tie_break: Sequence[str] = (),
    ) -> "Timeline":
        """Build a timeline. Hot key detection triggers a count and, on large tables, a sample.

        :param keys: partition columns; empty for a global ordering over the whole table.
        :param order_by: columns to sort by, ascending. Time-based measures require the first to be
            a time in whole seconds.
        :param source: the upstream DataFrame, for when ``df`` is expensive to compute. It is
            sampled instead of ``df``, and ``df`` is staged if it must be read more than once.
        :param distinct: drop exact duplicates. Without hot keys this adds no extra shuffle.
        :param whole_seconds: include all rows from the current row's second in running and trailing
            measures, rather than only those up to the current row.
        :param tie_break: columns from :meth:`WindowMeasure.marks` that break ties in the ordering,
            to keep measures consistent.
        """
        source_df = df if source is None else source
        row_count = source_df.count()
        cuts = Cuts.find(source_df, keys, order_by, row_count)
        tasks = required_task_count(df.sparkSession, row_count)
        if distinct:
            df = (
                repartition_by_keys(df, keys, tasks) if keys and not cuts else df
            ).distinct()
        if cuts and (distinct or source is not None):
            df = stage(df, "timeline")
            cuts = Cuts.find(df, keys, order_by) if cuts.coincide else cuts
        if cuts and cuts.coincide:
            # Materialize the random tiebreaker so exact duplicates sort the same way on every read.
            tiebreaker = "_".join(["_copy", *keys])
            df = stage(df.withColumn(tiebreaker, rand()), "copies")
            order_by = [*order_by, tiebreaker]
            cuts = Cuts.find(df, keys, order_by)
        timeline = cls(df, keys, order_by, cuts, whole_seconds, tie_break, tasks)
        return replace(timeline, rows=timeline._placed(df))

    def measure(
        self,
        *measures: WindowMeasure,
        widen: Callable[[DataFrame], DataFrame] | None = None,
        reading: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the input rows with the output columns of ``measures`` added.

        ``widen`` adds columns before the shuffle, without adding to the cost of the context rows.

        ``reading`` lists the columns that the measures read besides the key and sort columns. This
        projection is staged once for the hot keys, so that each measure need not rescan the input.
        """
        data_df = (
            self.rows
            if widen is None
            else self._placed(widen(self.rows.drop(SLICE_COLUMN)))
        )
        df, inputs = data_df.withColumn(_OWN, lit(True)), [
            measure.inputs(self) for measure in measures
        ]
        if self.cuts:
            df, inputs = self._with_context(df, measures, inputs, reading)
        df = self.shuffled(df)
        helper_windows = [measure.marks(self) for measure in measures]
        if any(helper_windows):
            df = _add_column_groups(_add_column_groups(df, inputs), helper_windows)
        # Recompute the inputs here so they are not carried through the helper windows' sorts.
        df = _add_column_groups(
            _add_column_groups(df, inputs),
            [measure.windows(self) for measure in measures],
        )
        df = _add_column_groups(
            df.filter(_OWN), [measure.results(self) for measure in measures]
        )
        preserved_columns = set(data_df.columns) - {SLICE_COLUMN, *self.order}
        return df.drop(
            *(
                name
                for name in df.columns
                if name[0] == "_" and name not in preserved_columns
            )
        )

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each slice is contained in a single partition.

        A hot slice and its context fill a whole task, and hash partitioning could put several of
        them in a partition that also holds regular keys. The slice ID is therefore used as the
        partition ID, and is shared only where one hot key ends and the next begins. Regular keys
        are hashed into the partitions after those reserved for hot slices.
        """
        if self.cuts is None:
            return repartition_by_keys(df, self.keys, self.tasks) if self.keys else df
        num_reserved = len(self.cuts.points) + 1
        if not self.keys:
            return df.repartitionById(num_reserved, SLICE_COLUMN)
        num_shared = max(get_shuffle_partitions(df.sparkSession), self.tasks)
        hashed_id = num_reserved + pmod(key_hash(self.keys), lit(num_shared)).cast(
            "int"
        )
        assigned_df = df.withColumn(
            SLICE_COLUMN, when(self.is_hot, col(SLICE_COLUMN)).otherwise(hashed_id)
        )
        return assigned_df.repartitionById(num_reserved + num_shared, SLICE_COLUMN)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SLICE_COLUMN, self.slice_at(*map(col, self.order)))

    def _with_context(
        self,
        df: DataFrame,
        measures: Sequence[WindowMeasure],
        inputs: Sequence[ColumnMap],
        reading: Sequence[str] | None,
    ) -> tuple[DataFrame, list[ColumnMap]]:
        """Return the union of data and context rows, and input columns that work on both."""
        context_source_df = self.rows
        if reading is not None:
            context_source_df = stage(
                self.hot_rows.select(*self.partition, *self.order, *reading), "hot-rows"
            )
        input_timeline = replace(
            self, rows=_add_column_groups(context_source_df, inputs)
        )
        base_columns = set(self.rows.columns)
        merged_inputs = []
        for index, (measure, measure_inputs) in enumerate(zip(measures, inputs)):
            context_df, struct_name = (
                measure.context(input_timeline),
                f"_context_{index}",
            )
            value_columns = [
                name for name in context_df.columns if name not in base_columns
            ]
            packed_df = context_df.withColumn(struct_name, struct(*value_columns)).drop(
                *value_columns
            )
            df = df.unionByName(packed_df, allowMissingColumns=True)
            merged_inputs.append(
                {
                    name: when(col(_OWN), measure_inputs.get(name)).otherwise(
                        col(struct_name)[name]
                    )
                    for name in value_columns
                }
            )
        return df, merged_inputs

    @property
    def partition(self) -> list[str]:
        """The partition columns that identify a slice."""
        return [*self.keys, SLICE_COLUMN] if self.cuts else list(self.keys)

    @property
    def clock(self) -> str:
        """The first ordering column."""
        return self.order[0]

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key that is split into slices."""
        return self.cuts.is_hot if self.cuts else lit(False)

    @cached_property
    def hot_rows(self) -> DataFrame:
        """The rows of hot keys, from which context rows are computed."""
        return self.rows.filter(self.is_hot)

    def slice_at(self, *position: Column) -> Column:
        """Return the ID of the key's slice in which ``position``, a sort key prefix, begins."""
        if self.cuts is None:
            return lit(0)
        return when(self.is_hot, self.cuts.slice_at(position)).otherwise(0)

    def per_slice(
        self, aggregates: Mapping[str, Column], *group_by: str | Column
    ) -> DataFrame:
        """Compute ``aggregates`` per hot key, slice and any additional ``group_by`` columns."""
        return self.hot_rows.groupBy(*self.keys, SLICE_COLUMN, *group_by).agg(
            *alias_columns(aggregates)
        )

    def per_second(self, aggregates: Mapping[str, Column]) -> DataFrame:
        """Compute ``aggregates`` for each second of each hot slice, using one task per slice.

        There can be as many seconds as rows, but they compress so well that AQE would coalesce
        millions of them into one task.
        """
        partitioned_df = self.hot_rows.repartitionById(
            len(self.cuts.points) + 1, SLICE_COLUMN
        )
        return partitioned_df.groupBy(*self.partition, self.clock).agg(
            *alias_columns(aggregates)
        )

    def earlier_slices(self, *group_by: str) -> WindowSpec:
        """Return a window over the key's preceding slices, for use on :meth:`per_slice` output."""
        slice_window = Window.partitionBy(*self.keys, *group_by).orderBy(SLICE_COLUMN)
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole_slice(self) -> WindowSpec:
        """An unordered window over the row's entire slice."""
        return Window.partitionBy(*self.partition)

    def same_value(self, column: str) -> WindowSpec:
        """Return an ordered window over the slice's rows with the same value in ``column``."""
        return Window.partitionBy(*self.partition, column).orderBy(*self.order)

    @cached_property
    def in_order(self) -> WindowSpec:
        """An ordered window over the row's slice. Context rows sort before data rows on ties."""
        return self.whole_slice.orderBy(*self.order, _OWN, *self.tie_break)

    @cached_property
    def so_far(self) -> WindowSpec:
        """A cumulative window through the current row, or its whole second with ``whole_seconds``."""
        if self.whole_seconds:
            return self.at_least_seconds_ago(0)
        return self.in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def at_least_seconds_ago(self, seconds: int) -> WindowSpec:
        """Return a range window over the rows at least ``seconds`` before the current row."""
        time_window = self.whole_slice.orderBy(self.clock)
        return time_window.rangeBetween(Window.unboundedPreceding, -seconds)


def _add_column_groups(df: DataFrame, groups: Sequence[ColumnMap]) -> DataFrame:
    """Add columns in the given order, which determines the order of Spark's window sorts."""
    columns = {name: column for group in groups for name, column in group.items()}
    if not columns:
        return df
    return df.select(
        *(name for name in df.columns if name not in columns), *alias_columns(columns)
    )
