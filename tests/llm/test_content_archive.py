"""Tests for the content archive, using synthetic pages and records (some deliberately corrupt)."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.llm import warc
from riskloom.llm.content_archive import archive_pages, archive_records, restore_records
from riskloom.llm.jobs import archive_web_pages
from riskloom.llm.tables import CORPUS_TABLES
from tests.llm.support import run_corpus_sql_definition, table
from tests.support import assert_same_rows, physical_plan, settings

LARGE, SMALL = "é" * 500, "x" * 999


def record(kind: str, block: bytes, content_type: str = "text/plain") -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  {kind}\r\nContent-Type: {content_type}\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def parse_archive_record(raw_record: bytes) -> tuple[dict, bytes]:
    header, _, rest = raw_record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert len(rest) == int(fields["Content-Length"]) + 4
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def test_job_matches_sql_definition(spark, small_dir):
    expected = run_corpus_sql_definition("archive_web_pages", small_dir)
    assert_same_rows(archive_web_pages(spark, small_dir), expected)


def test_duplicate_payloads_are_stored_once_with_revisit_records(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", LARGE) for n in range(-3, 9)]
    rows += [(None, None, LARGE), (20, "b", SMALL), (21, "c", SMALL), (21, "c", SMALL)]
    rows += [
        (30, "d\r\nWARC-Type: revisit", None),
        (31, "", ""),
        (32, "e", "\r\n\r\n" * 200_000),
    ]
    archive_pages(table(spark, CORPUS_TABLES["pages"], rows), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 4

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        restored_df = restore_records(spark, str(tmp_path), records_per_task=4)
        assert "Bucketed: true" in physical_plan(restored_df)
        actual = restored_df.collect()
    assert len(actual) == len(rows)
    html_by_record_id = {
        f"<urn:page:{page_id}>": html or "" for page_id, _, html in rows
    }
    for row in actual:
        fields, body = parse_archive_record(row.record)
        html = html_by_record_id.get(fields["WARC-Record-ID"], LARGE)
        is_revisit = html == LARGE and fields["WARC-Record-ID"] != "<urn:page:8>"
        assert fields["WARC-Type"] == ("revisit" if is_revisit else "response")
        assert fields.get("WARC-Refers-To") == ("<urn:page:8>" if is_revisit else None)
        assert row.payload == html.encode() and body == (
            b"" if is_revisit else row.payload
        )


def test_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    originals = [
        record("resource", body),
        record(
            "response", b"HTTP/1.1 200 OK\r\nX: \xff\r\n\r\n" + body, "application/http"
        ),
        record("request", b"GET / HTTP/1.1\r\n", "application/http"),
        record("revisit", b"", "application/http"),
        *[record("warcinfo", b"")] * 2,
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive_path = str(tmp_path / "archive")
    export_path = str(tmp_path / "out")
    archive_records(
        warc.read_warc_files(spark, str(tmp_path / "in.warc.gz")), archive_path
    )
    payloads = spark.read.parquet(f"{archive_path}/payloads").collect()
    assert sorted(row.payload for row in payloads) == [b"", body]
    warc.write_warc_files(restore_records(spark, archive_path), export_path)
    exported_rows = warc.read_warc_files(spark, export_path).collect()
    assert sorted(row.record for row in exported_rows) == sorted(originals)


def test_corrupt_payload_and_truncated_record_raise(spark, tmp_path):
    archive_pages(
        table(spark, CORPUS_TABLES["pages"], [(1, "a", "intact")]), str(tmp_path / "a")
    )
    (file,) = (tmp_path / "a" / "payloads").glob("*.parquet")
    corrupt_table = pq.read_table(file).set_column(1, "payload", pa.array([b"changed"]))
    pq.write_table(corrupt_table, file.with_name(f"damaged-{file.name}"))
    with pytest.raises(Exception, match="damaged or missing"):
        restore_records(spark, str(tmp_path / "a")).collect()

    (tmp_path / "cut.warc").write_bytes(record("resource", b"whole")[:-6])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    pages_df = table(spark, CORPUS_TABLES["pages"], [])
    archive_pages(pages_df, str(tmp_path))
    assert restore_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        archive_pages(pages_df, str(tmp_path))
