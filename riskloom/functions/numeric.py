"""Safe arithmetic and summary statistics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    sqrt,
    stddev_samp,
    var_pop,
    when,
)

_ZSCORE_EPSILON = 1e-9


def to_indicator(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float | None = None
) -> Column:
    """Return the quotient if ``denominator`` is positive, else ``otherwise``."""
    return when(denominator > 0, numerator / denominator).otherwise(otherwise)


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or 0 if there is no variance or the score is within rounding error."""
    score = safe_divide(value - mean, std)
    return when(F.abs(score) > _ZSCORE_EPSILON, score).otherwise(0.0)


def stabilize_std(
    std: Column, min_value: Column, max_value: Column, default: float | None = 1.0
) -> Column:
    """Return the sample ``std``, using ``default`` for one value and 0 for several equal values.

    Merging partial aggregates can leave a floating-point error near 1e-13 where the standard
    deviation should be exactly 0, and a z-score would then divide by it.
    """
    return when(std.isNull(), default).when(min_value == max_value, 0.0).otherwise(std)


def sample_std(value: Column | str, default: float | None = 1.0) -> Column:
    """Compute the sample standard deviation of a group, corrected by :func:`stabilize_std`."""
    return stabilize_std(stddev_samp(value), F.min(value), F.max(value), default)


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations of a group; all null for an empty group."""

    size: Column
    mean: Column
    squares: Column

    @classmethod
    def of_value(cls, value: Column) -> "Moments":
        """Return the moments of a single value."""
        is_not_null = value.isNotNull()
        return cls(when(is_not_null, 1).cast("long"), value, when(is_not_null, 0.0))

    @classmethod
    def of_group(cls, value: Column) -> "Moments":
        """Aggregate ``value`` into moments. The result is exact when all values are equal."""
        count = F.count(value)
        is_constant = F.min(value) == F.max(value)
        return cls(
            when(count > 0, count),
            when(is_constant, F.min(value)).otherwise(avg(value)),
            when(is_constant, 0.0).otherwise(var_pop(value) * count),
        )

    @classmethod
    def stored_as(cls, prefix: str) -> "Moments":
        """Read moments from the prefixed columns produced by :meth:`columns`."""
        return cls(*(col(f"{prefix}_{field}") for field in cls._fields))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the fields as ``prefix_size``, ``prefix_mean`` and ``prefix_squares`` columns."""
        return {f"{prefix}_{field}": value for field, value in zip(self._fields, self)}

    def merge(self, other: "Moments") -> "Moments":
        """Merge the moments of two groups (Chan, Golub and LeVeque, 1979)."""
        count = self.size + other.size
        delta = other.mean - self.mean
        weight = other.size / count
        merged = Moments(
            count,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * weight * self.size,
        )
        return Moments(*map(coalesce, merged, self, other))

    @property
    def std(self) -> Column:
        """The sample standard deviation, or 1 for a single value."""
        return sqrt(safe_divide(self.squares, self.size - 1, otherwise=1.0))
