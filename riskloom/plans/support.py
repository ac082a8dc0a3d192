"""Shared job helpers for output folder resolution and logging."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.folders import canonicalize_path
from riskloom.sources.scratch import create_unique_folder

log = logging.getLogger("riskloom")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise create a folder under the shared folder."""
    folder = (
        create_unique_folder(spark, job_name) if output_dir is None else str(output_dir)
    )
    log.info("Output goes to %s", folder)
    return folder


def resolve_separate_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> str:
    """Like :func:`resolve_output_folder`, but reject ``data_dir`` to avoid overwriting inputs."""
    folder = resolve_output_folder(spark, output_dir, job_name)
    if canonicalize_path(spark, folder) == canonicalize_path(spark, data_dir):
        raise ValueError(
            f"Writing to {folder} would replace input tables; choose another folder"
        )
    return folder


def log_summary(title: str, summary_df: DataFrame) -> None:
    """Log one line per row of ``summary_df``, fetching one partition at a time to the driver."""
    for row in summary_df.toLocalIterator():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={row[name]}" for name in summary_df.columns),
        )
