"""Structured Streaming jobs.

Each job monitors one table's directory for new Parquet files and writes its results and checkpoint
under ``output_dir``. Restarting with the same ``output_dir`` resumes from the checkpoint.
"""
