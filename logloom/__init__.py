"""Synthetic access logs, word dictionaries and text statistics on Apache Spark."""

__version__ = "0.1.0"
