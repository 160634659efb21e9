"""Readers for the stored tables.

Each table is a Parquet dataset named ``<root>/<name>.parquet`` (a file or a
folder of files). Reads go through ``spark.read.parquet`` so that filters and
column selections downstream are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.session import ensure_utc

TABLES = ("ticks", "bar_messages", "vendor_responses", "ohlc_table", "watchlist", "splits")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root``; the session is pinned to UTC first."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def ohlc_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ohlc_table")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def bar_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_messages")


def vendor_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_responses")


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def splits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "splits")
