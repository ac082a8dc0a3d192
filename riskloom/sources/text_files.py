"""CSV and JSON readers and writers that round-trip data losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.clock import MICROSECOND_TIMESTAMP_FORMAT

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without this option, the parser drops NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": MICROSECOND_TIMESTAMP_FORMAT,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files with a header, overwriting existing output."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output, failing on any row that does not match ``schema``."""
    # The parser substitutes nullValue for empty fields, then converts matching values to null.
    # With the default nullValue, empty strings would also become null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def write_json(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as JSON Lines, overwriting existing output."""
    rows.write.mode("overwrite").option(
        "timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT
    ).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_json` output, failing on any line that does not match ``schema``."""
    reader = spark.read.schema(schema).option(
        "timestampNTZFormat", MICROSECOND_TIMESTAMP_FORMAT
    )
    return reader.json(path, mode="FAILFAST")
