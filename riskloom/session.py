"""Spark session setup. The settings are optional tuning; the library works in any session."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SPARK_TUNING_CONFIG = {
    # A feature query plan generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Without cleanup, checkpointed training input would remain in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with :data:`SPARK_TUNING_CONFIG` applied.

    The master and resources are left to ``spark-submit``.
    """
    return SparkSession.builder.appName(app_name).config(map=SPARK_TUNING_CONFIG)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
