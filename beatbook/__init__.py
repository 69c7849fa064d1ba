"""Beatbook: loading, validating and analysing police incident reports on Apache Spark."""

__version__ = "0.1.0"
