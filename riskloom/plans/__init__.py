"""Batch jobs and reports.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
output also take ``output_dir``; if it is omitted, they create a new directory under
``spark.checkpoint.dir`` and log its path.
"""
