"""Test helpers for building small tables and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.operators.skew import MIN_SLICE_ROWS_SETTING
from riskloom.sources.tables import TABLE_SCHEMAS
from riskloom.sql_definitions import sql_definition

Record = Mapping[str, object]


def transaction(
    transaction_id: str, time: str = "2024-01-10 12:00:00", **changes: object
) -> dict:
    """Build a synthetic debit transaction, overriding the defaults with ``changes``."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "A",
        "timestamp": datetime.fromisoformat(time),
        "amount": 100.0,
        "transaction_type": "UPI",
        "merchant_name": "M1",
        "merchant_category": "grocery",
        "mcc_code": "MCC_5411",
        "city": "Mumbai",
        "is_credit": False,
        "balance_before": 20_000.0,
        "balance_after": 19_900.0,
        "status": "SUCCESS",
        "device_id": "D1",
        "is_fraud": False,
        "fraud_type": None,
    } | changes


def request(
    request_id: int, time: str = "2024-01-10 12:00:00", **changes: object
) -> dict:
    """Build a valid synthetic request without hints, overriding the defaults with ``changes``."""
    request_fields = {
        "request_id": request_id,
        "received_at": datetime.fromisoformat(time),
    }
    return transaction(f"R{request_id}", time) | request_fields | changes


def make_score_record(
    score_id: int, probability: float | None, is_fraud: bool | None, **changes: object
) -> dict:
    """Build a synthetic score log record, overriding the defaults with ``changes``."""
    return {
        "score_id": score_id,
        "scorer": "s",
        "transaction_id": f"t{score_id}",
        "scored_at": datetime(2024, 1, 10),
        "probability": probability,
        "is_fraud": is_fraud,
    } | changes


def make_stump_nodes(
    feature: str = "amount",
    threshold: float = 500.0,
    name: str = "live",
    tree_no: int = 1,
) -> list[dict]:
    """Build the nodes of a decision stump: probability 0.2 below ``threshold``, otherwise 0.8."""
    leaf = {
        "model_name": name,
        "tree_no": tree_no,
        "is_leaf": True,
        "feature": "",
        "gain": 0.0,
    }
    leaf |= {"threshold": 0.0, "left_no": -1, "right_no": -1}
    split = {"is_leaf": False, "feature": feature, "threshold": threshold, "gain": 1.0}
    return [
        leaf | split | {"node_no": 0, "left_no": 1, "right_no": 2, "leaf_value": 0.0},
        leaf | {"node_no": 1, "leaf_value": -math.log(4)},
        leaf | {"node_no": 2, "leaf_value": math.log(4)},
    ]


def to_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    """Convert ``records`` to an Arrow table with ``schema``; missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def append_records(folder: Path, name: str, records: Iterable[Record]) -> None:
    """Append ``records`` as a new Parquet part file to the table ``name`` in ``folder``."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(to_arrow_table(records, TABLE_SCHEMAS[name]), part_file)


def read_parquet_records(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the CSV files in ``folder`` in filename order using Python's ``csv`` module."""
    texts = (file.read_bytes().decode() for file in sorted(folder.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def to_records(rows: DataFrame | Iterable[Record]) -> list[dict]:
    return (
        rows.toArrow().to_pylist()
        if isinstance(rows, DataFrame)
        else list(map(dict, rows))
    )


def index_by_key(
    rows: DataFrame | Iterable[Record], key: str = "transaction_id"
) -> dict[object, dict]:
    records = to_records(rows)
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


@cache
def sql_result(name: str, folder: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql_definition(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: DataFrame | Iterable[Record]
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(right)
        mismatches = {
            name: right[name]
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"expected {mismatches} in {left}"


def assert_rows(actual: DataFrame, *expected: tuple) -> None:
    """Like :func:`assert_same_rows`, with the expected rows given as tuples."""
    assert_same_rows(
        actual, [dict(zip(actual.columns, row, strict=True)) for row in expected]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(record: Record) -> tuple:
    non_floats = [
        repr(value) for value in record.values() if not isinstance(value, float)
    ]
    floats = [
        f"{value + 0.0:.7g}" for value in record.values() if isinstance(value, float)
    ]
    return non_floats, floats


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_skew_handling(spark: SparkSession) -> AbstractContextManager[None]:
    """Simulate large tables by splitting hot keys and disabling automatic broadcast joins."""
    return settings(
        spark, {MIN_SLICE_ROWS_SETTING: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
