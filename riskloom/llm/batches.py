"""Memory-efficient conversion between Arrow batches and Python values."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MB, unless a size is already configured.

    Several copies of each batch are held outside the JVM heap, so with text data Spark's default
    size uses hundreds of megabytes per executor core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of about ``target_bytes`` without copying data."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty."""
    return (text.as_py() or "" for text in texts)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def batch_rows(
    rows: Iterable[dict],
    schema: pa.Schema,
    size_fn: Callable[[dict], int],
    flush_size: int = 1 << 19,
) -> Iterator[pa.RecordBatch]:
    """Group ``rows`` into record batches, flushing once their total size reaches ``flush_size``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += size_fn(row) + 1
        if buffer_size >= flush_size:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
