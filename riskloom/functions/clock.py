"""Wall-clock arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, extract, hour, lit, make_dt_interval, trunc

MICROSECONDS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Trailing window durations in seconds, keyed by feature name suffix.
WINDOW_SECONDS = {
    "1h": SECONDS_PER_HOUR,
    "6h": 6 * SECONDS_PER_HOUR,
    "24h": SECONDS_PER_DAY,
    "7d": 7 * SECONDS_PER_DAY,
    "30d": 30 * SECONDS_PER_DAY,
}

# Timestamp format with microsecond precision.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Return seconds since the Unix epoch, rounded down, treating every day as 86,400 seconds."""
    # Measuring from year one keeps the interval positive, so the cast always rounds down.
    elapsed = col(timestamp_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("long") - _SECONDS_FROM_YEAR_ONE_TO_1970


def to_epoch_microseconds(timestamp_col: str) -> Column:
    """Return microseconds since the Unix epoch, consistent with :func:`to_epoch_seconds`."""
    fraction = extract(lit("SECOND"), col(timestamp_col)) % 1
    return to_epoch_seconds(timestamp_col) * MICROSECONDS_PER_SECOND + (
        fraction * MICROSECONDS_PER_SECOND
    ).cast("long")


def to_calendar_date(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return col(timestamp_col).cast("date")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift timestamps in a DST gap."""
    midnight = to_calendar_date(timestamp_col).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_calendar_date(timestamp_col), "month")
