"""Helpers for reading tables as streams and running checkpointed streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import join_path, exists
from riskloom.sources.scratch import scratch_scope
from riskloom.sources.tables import TABLE_SCHEMAS, table_path

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes all available files and exits. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int = 1_000


AVAILABLE_NOW = TriggerConfig()


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=trigger_config.files_per_batch
    )
    # A single-alternative glob lets the path be either a file or a directory.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``write_batch`` on each micro-batch's new or updated rows until the query terminates.

    The last uncommitted batch is replayed after a restart, so ``write_batch`` must be idempotent.
    State is kept on disk in RocksDB unless the session configures a state store provider.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with scratch_scope(spark):
                write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(output_dir, "checkpoint"))
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        query = writer.start()
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_SETTING)
    query.awaitTermination()


def batch_partition_path(table_dir: str, batch_id: int) -> str:
    """Return a micro-batch's partition path in an append-only table; a replay overwrites it."""
    return join_path(table_dir, f"batch_id={batch_id}")
