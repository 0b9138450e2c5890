"""Tablón: Apache Spark pipelines that turn raw search responses and classified adverts into market analytics."""

__version__ = "0.1.0"
