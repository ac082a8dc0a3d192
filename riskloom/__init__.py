"""Fraud analytics for bank transactions on Apache Spark."""

__version__ = "0.1.0"
