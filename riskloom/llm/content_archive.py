"""A content-addressed store of WARC records.

An archive is a folder of three tables. ``payloads`` holds each distinct payload once, keyed by its
SHA-256 content address. ``heads`` holds the exact head of every record, with that address.
``layout`` holds the bucket count of ``payloads``: reads shuffle the heads into those buckets, so
payload bytes are shuffled only once, on write.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    length,
    lit,
    lower,
    pmod,
    raise_error,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from riskloom.llm import warc
from riskloom.operators.skew import lookup_join, get_shuffle_partitions
from riskloom.sources.folders import join_path, list_names
from riskloom.sources.scratch import stage

DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"

_HEADS_SCHEMA = "head binary, address binary, holds_payload boolean, n_records long"
_PAYLOADS_SCHEMA = "address binary, payload binary, n_records long"
_MAX_BUCKETS = 100_000


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 1000,
    date: str = DEFAULT_WARC_DATE,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the largest id gets a response
    record and the others get revisit records that refer to it. All other pages get a response
    record, including those tied for the largest id.

    Null html becomes an empty payload and a null url becomes ``about:blank``. A page with a null id
    ranks last, and its record id is derived from its payload. Duplicate rows produce duplicate
    records, and empty input produces an empty archive. Payloads are never truncated, and other
    columns are ignored.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    df = pages_df.select("page_id", "url", payload.alias("payload"))
    metadata_df = _write_payloads(
        df, archive_dir, F.max("page_id").alias("response_id")
    )
    page_id = col("page_id")
    size = col("size")
    response_id = col("response_id")
    refers_to = when(
        (size >= min_revisit_bytes) & ~page_id.eqNullSafe(response_id), response_id
    )
    head = warc.build_page_head(
        page_id, col("url"), size, lower(F.hex("sha1")), refers_to, date
    )
    _write_heads(metadata_df, head, refers_to.isNull(), archive_dir)


def archive_records(records_df: DataFrame, archive_dir: str) -> None:
    """Write complete WARC records of any type from the ``record`` column to a new archive.

    Null records are skipped and duplicates are kept. A missing record terminator raises an error.
    """
    record = col("record")
    head_length = col("head_length")
    block_end = length(record) - len(warc.RECORD_END)
    is_terminated = substring(record, block_end + 1, len(warc.RECORD_END)) == lit(
        warc.RECORD_END
    )
    checked_length = _check_or_raise(
        warc.get_head_length(record), is_terminated, lit("A record lacks its end")
    )
    with_length_df = records_df.filter(record.isNotNull()).select(
        record, checked_length.alias("head_length")
    )
    split_df = with_length_df.select(
        substring(record, 1, head_length).alias("head"),
        substring(record, head_length + 1, block_end - head_length).alias("payload"),
    )
    _write_heads(
        _write_payloads(split_df, archive_dir), col("head"), lit(True), archive_dir
    )


def restore_records(
    spark: SparkSession, archive_dir: str, records_per_task: int = 500
) -> DataFrame:
    """Restore every archived ``record`` byte for byte, with its ``head`` and full ``payload``.

    Raises an error if a payload is missing or no longer matches its content address. To avoid skew,
    a payload shared by more than ``records_per_task`` records is salted and replicated across as
    many tasks as those records need.
    """
    heads_df = spark.read.schema(_HEADS_SCHEMA).parquet(join_path(archive_dir, "heads"))
    payloads_df = _read_bucketed_payloads(spark, archive_dir)
    address = col("address")
    payload = col("payload")
    error_message = concat(lit("Payload is damaged or missing: "), F.hex(address))
    verified_payload = _check_or_raise(
        payload, _address(payload) == address, error_message
    ).alias("payload")

    n_salts = ceil(col("n_records") / records_per_task)
    is_hot_key = col("n_records") > records_per_task
    unsalted_df = heads_df.filter(~is_hot_key).join(
        payloads_df.filter(~is_hot_key).select(address, verified_payload),
        "address",
        "left",
    )
    salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    salted_df = (
        heads_df.filter(is_hot_key)
        .withColumn("salt", pmod(xxhash64("head"), n_salts))
        .join(
            payloads_df.filter(is_hot_key).select(address, verified_payload, salts),
            ["address", "salt"],
            "left",
        )
    )
    non_null_payload = _check_or_raise(payload, payload.isNotNull(), error_message)
    block = when(col("holds_payload"), non_null_payload).otherwise(lit(b""))
    record = concat("head", block, lit(warc.RECORD_END))
    joined_df = unsalted_df.unionByName(salted_df.drop("salt"))
    return joined_df.select(
        record.alias("record"), "head", non_null_payload.alias("payload")
    )


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _check_or_raise(value: Column, condition: Column, error_message: Column) -> Column:
    return when(condition, value).otherwise(raise_error(error_message))


def _write_payloads(
    df: DataFrame, archive_dir: str, *duplicate_aggs: Column
) -> DataFrame:
    """Write the deduplicated payloads and return ``df`` with each payload replaced by its address.

    Rows also get ``n_records`` and, if their payload is shared, the ``duplicate_aggs`` aggregates.
    To detect hash collisions, payloads with the same address must match in length and SHA-1.
    """
    spark = df.sparkSession
    if list_names(spark, archive_dir):
        raise ValueError(
            f"{archive_dir} is not empty; an archive needs a folder of its own"
        )
    hashed_df = df.withColumn("address", _address(col("payload")))
    metadata_cols = {"size": length("payload"), "sha1": unhex(sha1("payload"))}
    metadata_df = stage(
        hashed_df.withColumns(metadata_cols).drop("payload"), "archive-records"
    )

    signature = struct("size", "sha1")
    collision_message = concat(
        lit("Different payloads have the address "), F.hex("address")
    )
    checked_count = _check_or_raise(
        count("*"), F.min(signature) == F.max(signature), collision_message
    )
    counts_df = metadata_df.groupBy("address").agg(
        checked_count.alias("n_records"), *duplicate_aggs
    )
    duplicates_df = stage(counts_df.filter(col("n_records") > 1), "archive-shared")

    n_buckets = min(get_shuffle_partitions(spark), _MAX_BUCKETS)
    payloads_df = hashed_df.groupBy("address").agg(
        first("payload").alias("payload"), count("*").alias("n_records")
    )
    table_name = _make_temp_table_name()
    payloads_df.write.bucketBy(n_buckets, "address").saveAsTable(
        table_name,
        "parquet",
        path=join_path(archive_dir, "payloads"),
        compression="zstd",
    )
    spark.sql(f"DROP TABLE {table_name}")
    layout_df = spark.range(1, numPartitions=1).select(lit(n_buckets).alias("buckets"))
    layout_df.write.json(join_path(archive_dir, "layout"))
    return lookup_join(metadata_df, duplicates_df, "address").fillna({"n_records": 1})


def _write_heads(
    df: DataFrame, head: Column, holds_payload: Column, archive_dir: str
) -> None:
    columns = (
        head.alias("head"),
        "address",
        holds_payload.alias("holds_payload"),
        "n_records",
    )
    df.select(*columns).write.parquet(
        join_path(archive_dir, "heads"), compression="zstd"
    )


def _read_bucketed_payloads(spark: SparkSession, archive_dir: str) -> DataFrame:
    n_buckets = (
        spark.read.schema("buckets int")
        .json(join_path(archive_dir, "layout"))
        .first()["buckets"]
    )
    location = (
        join_path(archive_dir, "payloads").replace("\\", "\\\\").replace("'", "\\'")
    )
    table_name = _make_temp_table_name()
    spark.sql(
        f"CREATE TABLE {table_name} ({_PAYLOADS_SCHEMA}) USING parquet "
        f"CLUSTERED BY (address) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    payloads_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return payloads_df


def _make_temp_table_name() -> str:
    """Return a unique name for a temporary external table.

    Spark reads bucketing metadata only from the catalog. Dropping an external table keeps its files.
    """
    return f"riskloom_payloads_{uuid.uuid4().hex}"
