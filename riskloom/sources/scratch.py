"""Scratch space in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import join_path, hadoop_path, make_folder

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_unique_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder under the shared folder."""
    return make_folder(
        spark,
        join_path(get_shared_folder(spark), f"riskloom-{label}-{uuid.uuid4().hex}"),
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder with :func:`create_unique_folder`.

    It is deleted when the enclosing scratch scope exits, or at application exit if there is none.
    """
    folder = create_unique_folder(spark, label)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        fs, fs_path = hadoop_path(spark, folder)
        fs.deleteOnExit(fs_path)
    else:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, fs_path = hadoop_path(spark, folder)
            fs.delete(fs_path, True)


def stage(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark, label), "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like :func:`stage`, but preserve its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
