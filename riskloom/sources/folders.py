"""File system helpers for any Hadoop URI, for operations Spark's readers and writers lack."""

import hashlib
import os

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a short hash of the names, sizes and modification times of the files at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    file_metadata = sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(fs_path)
    )
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical form of ``path``, resolving local symlinks."""
    fs, fs_path = hadoop_path(spark, path)
    uri = fs.makeQualified(fs_path).toUri()
    return (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.toString()
    )
