"""Build and parse WARC 1.1 records as binary columns, and read and write WARC files.

A record consists of a *head*, a payload and :data:`RECORD_END`. The head is the WARC header plus
the HTTP header, if the record contains an HTTP message.
"""

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    get,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from riskloom.llm.arrays import bind_once
from riskloom.llm.batches import batch_rows

LINE_END = "\r\n"
RECORD_END = b"\r\n\r\n"

_BLANK_LINE = LINE_END * 2
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_GZIP_MAGIC = b"\x1f\x8b"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_head(
    page_id: Column,
    url: Column,
    payload_size: Column,
    sha1: Column,
    refers_to: Column,
    date: str,
) -> Column:
    """Build the head of a page's response record, or of a revisit if ``refers_to`` is not null."""
    is_revisit = refers_to.isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": coalesce(
            _format_page_uri(page_id), concat(lit("<urn:sha1:"), sha1, lit(">"))
        ),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _escape_url_whitespace(coalesce(url, lit("about:blank"))),
        "WARC-Refers-To": _format_page_uri(refers_to),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def parse_page_id(uri: Column) -> Column:
    """Extract the page id from a record id written by :func:`build_page_head`; null if absent."""
    return regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def get_header_field(head: Column, name: str) -> Column:
    """Return a WARC header field's value, matching ``name`` case-insensitively; null if absent."""
    return _extract_field(substring_index(head.cast("string"), _BLANK_LINE, 1), name)


def get_head_length(record: Column) -> Column:
    """Return the number of bytes before the payload in a complete record."""

    def compute_length(parts: Column) -> Column:
        warc_header_length = length(parts[0]) + len(_BLANK_LINE)
        is_http = lower(_extract_field(parts[0], "Content-Type")).startswith(
            "application/http"
        )
        length_with_http = warc_header_length + length(get(parts, 1)) + len(_BLANK_LINE)
        block_end = length(record) - len(RECORD_END)
        return least(
            when(is_http, length_with_http).otherwise(warc_header_length), block_end
        )

    return bind_once(
        split(decode(record, _BYTE_PRESERVING_CHARSET), _BLANK_LINE, 3), compute_length
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per partition."""
    record = col("record")
    without_terminator = substring(record, 1, length(record) - len(RECORD_END)).cast(
        "string"
    )
    records.select(without_terminator).write.text(
        output_dir, compression="gzip", lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record`` from the plain or gzipped WARC files at ``path``.

    A task holds one file in memory as stored and decompresses it incrementally. A corrupt file
    raises an error.
    """
    schema = pa.schema([("record", pa.binary())])

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                records = (
                    {"record": record}
                    for record in _parse_records(file_path.as_py(), content.as_py())
                )
                yield from batch_rows(
                    records, schema, lambda row: len(row["record"]), 1 << 22
                )

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(parse_files, "record binary")


def _parse_records(file_path: str, content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    while first_line := stream.readline():
        header_lines, content_length = [first_line], None
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
            key, _, value = header_lines[-1].partition(b":")
            if key.lower() == b"content-length" and value.strip().isdigit():
                content_length = int(value)
        if not first_line.startswith(b"WARC/") or content_length is None:
            raise ValueError(f"{file_path} holds something that is no WARC record")
        block = stream.read(content_length)
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{file_path} holds a record that is cut off or of another length"
            )
        yield b"".join([*header_lines, block, RECORD_END])


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(_BLANK_LINE))


def _extract_field(header: Column, name: str) -> Column:
    values = regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1)
    return get(values, 0)


def _format_page_uri(page_id: Column) -> Column:
    return concat(lit("<urn:page:"), page_id.cast("string"), lit(">"))


def _escape_url_whitespace(url: Column) -> Column:
    """Percent-encode whitespace in ``url`` to prevent header injection."""
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return url
