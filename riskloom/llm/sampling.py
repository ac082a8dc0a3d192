"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

_HASH_RANGE = 1 << 52

# Oversample in the pre-filter so that the final sample is unlikely to be too small.
_OVERSAMPLING_FACTOR = 1.5


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, independently of partitioning."""
    return (
        _presample(df, max_rows, lit(df.count()))
        .orderBy(_hash_to_unit_interval(df))
        .limit(max_rows)
    )


def bounded_sample_by(
    df: DataFrame, label_col: str, class_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Stratified :func:`bounded_sample`. ``class_counts`` maps ``label_col`` values to row counts."""
    class_count = create_map(
        *(lit(item) for entry in class_counts.items() for item in entry)
    )[col(label_col)]
    row_num = row_number().over(
        Window.partitionBy(label_col).orderBy(_hash_to_unit_interval(df))
    )
    ranked = _presample(df, max_rows, class_count).select(
        struct("*").alias("row"), row_num.alias("place")
    )
    return ranked.filter(col("place") <= max_rows).select("row.*")


def _hash_to_unit_interval(df: DataFrame) -> Column:
    return pmod(xxhash64(*df.columns), lit(_HASH_RANGE)) / _HASH_RANGE


def _presample(df: DataFrame, max_rows: int, total_rows: Column) -> DataFrame:
    """Filter ``total_rows`` rows down to somewhat more than ``max_rows`` before any shuffle."""
    return df.filter(
        _hash_to_unit_interval(df) * total_rows < _OVERSAMPLING_FACTOR * max_rows
    ).distinct()
