"""Array expressions that run in near-linear time in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array. Unlike ``sequence``, it never counts down."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of ``values`` using an associative ``combine`` function.

    The stride doubles on each pass (Hillis-Steele). Appending to an accumulator instead would copy
    the array once per element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        n_passes = ceil(log2(greatest(size(items), lit(1)))).cast("int")
        strides = transform(
            indices(n_passes), lambda exponent: F.pow(2, exponent).cast("int")
        )
        return aggregate(strides, items, scan_step)

    return bind_once(values, scan)
