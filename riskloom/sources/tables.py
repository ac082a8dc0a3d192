"""Parquet table I/O by name. Table ``name`` is stored as the file or directory ``name.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.sources.folders import join_path

TABLE_SCHEMAS = {
    "bank_transactions": schemas.TRANSACTION,
    "bank_customers": schemas.CUSTOMER,
    "transaction_updates": schemas.TRANSACTION_UPDATE,
    "ledger_entries": schemas.LEDGER_ENTRY,
    "scoring_requests": schemas.SCORING_REQUEST,
    "request_payloads": schemas.REQUEST_PAYLOAD,
    "score_log": schemas.SCORE_LOG,
    "model_nodes": schemas.MODEL_NODE,
    "saved_models": schemas.SAVED_MODEL,
    "features": schemas.FEATURE_TABLE,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema declared in :data:`TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite table ``name`` with ``df`` and return a DataFrame that reads the written files."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from ``rows`` via Arrow, so reading it starts no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
