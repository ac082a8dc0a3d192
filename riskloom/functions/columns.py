"""Helpers for named column expressions and literal map lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Row
from pyspark.sql.functions import coalesce, col, create_map, lit, struct, try_element_at
from pyspark.sql.types import StructType

ColumnMap = dict[str, Column]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def build_cast_exprs(schema: StructType) -> list[str]:
    """Build ``selectExpr`` arguments that select and cast columns to match ``schema``."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]


def is_at_or_before(cutoff_row: Row, order_cols: Sequence[str]) -> Column:
    """Check whether a row sorts at or before ``cutoff_row`` when ordered by ``order_cols``."""
    return struct(*order_cols) <= struct(
        *(lit(cutoff_row[name]).alias(name) for name in order_cols)
    )


def map_lookup(key_col: str, mapping: Mapping[str, float], default: float) -> Column:
    """Look up ``key_col`` in ``mapping`` by exact match; missing or null keys get ``default``."""
    literal_map = create_map(
        *(lit(item) for entry in mapping.items() for item in entry)
    )
    return coalesce(try_element_at(literal_map, col(key_col)), lit(default))
