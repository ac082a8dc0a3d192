"""Strict JSON parsing using ``variant``, which preserves each value's JSON type.

All parsers return null for invalid values instead of raising an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    lit,
    make_dt_interval,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from riskloom.schemas import BOOLEAN, DOUBLE, INT, LONG, TIME

_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)
_EXCESS_PRECISION_PATTERN = r"\.\d{19,}[1-9]"

# Epoch values above this threshold are interpreted as milliseconds rather than seconds.
_MAX_EPOCH_SECONDS = 20_000_000_000


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to use the last value when a JSON object has duplicate keys.

    By default Spark rejects the whole document. The only way to change that is this session
    setting, which is read at query execution time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one complete JSON value.

    ``try_parse_json`` ignores trailing content. To detect it, the text is wrapped in an array with
    its own hash as a sentinel: the hash is the second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    valid_pairs = F.filter(
        array(try_parse_json(wrapped)),
        lambda pair: try_variant_get(pair, "$[1]", "long") == sentinel,
    )
    return try_variant_get(get(valid_pairs, 0), "$[0]", "variant")


def extract_array(value: Column, key: str) -> Column:
    """Extract the JSON array at the top-level ``key`` as an array of variants."""
    return try_variant_get(value, f"$.{key}", "array<variant>")


def extract_fields(
    value: Column, keys: Sequence[str], field_type: str = "variant"
) -> Column:
    """Extract the top-level ``keys`` into a struct, or return null if ``value`` is not an object.

    With ``field_type="string"``, JSON strings are unquoted and other values become their JSON text.
    """
    return try_variant_get(
        value, "$", f"struct<{','.join(f'{key}:{field_type}' for key in keys)}>"
    )


def is_object(value: Column) -> Column:
    """Check whether ``value`` is a JSON object."""
    return extract_fields(value, []).isNotNull()


def is_string(value: Column) -> Column:
    """Check whether ``value`` is a JSON string."""
    return schema_of_variant(value) == "STRING"


def cast_json_value(text: Column, data_type: DataType, lenient: bool = False) -> Column:
    """Cast a JSON value's string form to ``data_type``, accepting quoted numbers and booleans.

    Integers must have no fractional part. Timestamps must be ISO 8601; the wall-clock value is
    kept and any UTC offset is ignored. With ``lenient``, 0 and 1 are also accepted as booleans,
    and epoch numbers as UTC timestamps.
    """
    if data_type == BOOLEAN:
        true_values, false_values = (
            (["true", "1"], ["false", "0"]) if lenient else (["true"], ["false"])
        )
        return when(text.isin(true_values), True).when(text.isin(false_values), False)
    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast(DOUBLE))
    if data_type == TIME:
        iso_timestamp = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(TIME)
        return (
            coalesce(iso_timestamp, _epoch_to_timestamp(number))
            if lenient
            else iso_timestamp
        )
    if data_type == DOUBLE:
        return number
    if data_type in (INT, LONG):
        # Check both types: doubles lose precision on long fractions, and decimals on tiny numbers.
        decimal_value = text.try_cast("decimal(38, 19)")
        is_integer = (
            (number % 1 == 0)
            & (decimal_value % 1 == 0)
            & ~text.rlike(_EXCESS_PRECISION_PATTERN)
        )
        return when(is_integer, decimal_value.try_cast(data_type))
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def _epoch_to_timestamp(epoch: Column) -> Column:
    seconds = when(F.abs(epoch) > _MAX_EPOCH_SECONDS, epoch / 1000).otherwise(epoch)
    valid_seconds = when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, seconds).cast(
        "decimal(18, 6)"
    )
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        secs=valid_seconds
    )
