"""Choose split points that range-partition hot keys into slices, and assign rows to slices."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    count,
    from_json,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.clock import MICROSECOND_TIMESTAMP_FORMAT
from riskloom.operators.skew import HOT_KEY_MIN_SLICES, key_hash, sample_for_slicing

_KEY_COLUMN = "_key"
_JSON_OPTIONS = {"timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT}


@dataclass(frozen=True)
class Cuts:
    """Split points for hot keys, about one per slice. Each is a key hash and a sort position.

    The points are fixed once computed, so slice assignment is deterministic across reads and task
    retries. They are serialised as JSON so that thousands of points form a single literal.
    """

    keys: Sequence[str]
    schema: StructType
    points: Sequence[str]
    hot_hashes: frozenset[int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        total_rows: int | None = None,
    ) -> "Cuts | None":
        """Pick evenly spaced split points per hot key from a bounded sample; None if none is hot."""
        sample_result = sample_for_slicing(
            df.select(key_hash(keys).alias(_KEY_COLUMN), *order_cols), total_rows
        )
        if sample_result is None:
            return None
        sample, samples_per_slice = sample_result
        key_window = Window.partitionBy(_KEY_COLUMN)
        is_hot = count("*").over(key_window) >= HOT_KEY_MIN_SLICES * samples_per_slice
        is_slice_end = (
            row_number().over(key_window.orderBy(*order_cols)) % samples_per_slice == 0
        )
        split_rows = (
            sample.withColumn("_is_cut", is_slice_end & is_hot)
            .filter("_is_cut")
            .select(
                to_json(struct(_KEY_COLUMN, *order_cols), _JSON_OPTIONS), _KEY_COLUMN
            )
            .collect()
        )
        if not split_rows:
            return None
        points, hashes = zip(*split_rows)
        return cls(keys, sample.schema, points, frozenset(hashes))

    @property
    def coincide(self) -> bool:
        """Whether any split points are duplicates, meaning tied rows would fill a whole slice."""
        return len(set(self.points)) < len(self.points)

    @cached_property
    def is_hot(self) -> Column:
        """Whether the row has a hot key, which is split into slices."""
        return key_hash(self.keys).isin(*self.hot_hashes)

    def slice_at(self, position: Sequence[Column]) -> Column:
        """Return the slice index for ``position`` in the row's key, using binary search.

        The index is the number of split points at or before that key and position. Missing
        trailing values in ``position`` are treated as null, which sorts first.
        """
        col_field_pairs = zip_longest(
            [key_hash(self.keys), *position], self.schema, fillvalue=lit(None)
        )
        target = struct(
            *(
                col.cast(field.dataType).alias(field.name)
                for col, field in col_field_pairs
            )
        )
        strides = [1 << bit for bit in reversed(range(len(self.points).bit_length()))]

        def bisect(search_key: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                next_point = try_element_at(self._sorted_points, index + stride)
                return when(next_point <= search_key, index + stride).otherwise(index)

            return aggregate(lit(strides), lit(0), advance)

        # Wrap the target in a one-element array so it is evaluated once rather than at every step.
        return transform(array(target), bisect)[0]

    def all_slices(self) -> Column:
        """Return an array of all slice indices for the row's key."""
        key_points = F.filter(
            self._sorted_points, lambda point: point[_KEY_COLUMN] == key_hash(self.keys)
        )
        first_slice = self.slice_at([])
        return sequence(first_slice, first_slice + size(key_points))

    @cached_property
    def _sorted_points(self) -> Column:
        points_json = lit(f"[{','.join(self.points)}]")
        return sort_array(from_json(points_json, ArrayType(self.schema), _JSON_OPTIONS))
