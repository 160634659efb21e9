"""Validation, retention and table-maintenance jobs over the stored tables under ``root``.

The replay instants below are the defaults used when no scheduler passes an
``as_of``: the hourly checks at 20:00 UTC on the last full trading day of the
stored span, and the fetch at half past midnight of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.functions.exprs import utc_date
from barwatch.operators import filters as FL
from barwatch.operators import quality as Q
from barwatch.plans.store import BarTable
from barwatch.session import new_run_dir
from barwatch.sources import tables
from barwatch.sources.watchlist import watched_tickers, watchlist_load as _watchlist_load

CHECK_AS_OF = "2026-03-27 20:00:00"
FETCH_AS_OF = "2026-03-27 00:30:00"
SCAN_LOWER = "2026-03-20 20:00:00"
SLOTS_START = "2026-03-02 00:00:00"
SLOTS_END = "2026-03-27 23:00:00"
RETENTION_DAYS = 7


def _table(spark: SparkSession, root: str) -> DataFrame:
    return tables.ohlc_table(spark, root)


def _watched(spark: SparkSession, root: str) -> DataFrame:
    return watched_tickers(tables.watchlist(spark, root))


def market_hours(spark: SparkSession, root: str) -> DataFrame:
    """Each stored bar labelled market_open, weekend or outside_hours in US Eastern time."""
    return FL.market_hours(_table(spark, root))


def trailing_window(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF, hours: float = 2) -> DataFrame:
    """Stored bars at or after ``as_of`` minus ``hours``."""
    return FL.trailing_window(_table(spark, root), as_of, hours)


def fetch_window(spark: SparkSession, root: str, as_of: str = FETCH_AS_OF) -> DataFrame:
    """The whole UTC dates an hourly fetch at ``as_of`` asks the vendor for."""
    return FL.fetch_window(_table(spark, root), as_of)


def invalid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars that break OHLC integrity, with the names of the failed tests."""
    return Q.invalid_bars(_table(spark, root))


def recency_count(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Bars stored in the two hours before ``as_of``; zero fails the freshness check."""
    return Q.recency_count(_table(spark, root), as_of)


def ticker_counts(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Bars per ticker in the hour before ``as_of``."""
    return Q.ticker_counts(_table(spark, root), as_of)


def invalid_count(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Bars of the last two hours that break OHLC integrity; any fails the integrity check."""
    return Q.invalid_count(_table(spark, root), as_of)


def processed_count(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Bars of the last hour with a positive volume or close."""
    return Q.processed_count(_table(spark, root), as_of)


def found_tickers(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Distinct tickers stored in the last hour, watched or not."""
    return Q.found_tickers(_table(spark, root), as_of)


def missing_tickers(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Watched tickers with no bar in the last hour; any fails the completeness check."""
    return Q.missing_tickers(_table(spark, root), _watched(spark, root), as_of)


def quality_report(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF) -> DataFrame:
    """Freshness, completeness and integrity as one report row, with the first failing check."""
    return Q.quality_report(_table(spark, root), _watched(spark, root), as_of)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the stored table that repeat or are null."""
    return Q.key_violations(_table(spark, root))


def ticker_day_quality(spark: SparkSession, root: str) -> DataFrame:
    """Daily quality per ticker: rows, repeated keys, integrity failures, missing prices and missing market hours."""
    return Q.ticker_day_quality(_table(spark, root))


def slot_completeness(spark: SparkSession, root: str, start: str = SLOTS_START, end: str = SLOTS_END) -> DataFrame:
    """For every scheduled market-hours slot, the watched tickers the completeness check finds missing."""
    return Q.slot_completeness(_table(spark, root), _watched(spark, root), start, end)


def backfill_plan(spark: SparkSession, root: str, start: str = SLOTS_START, end: str = SLOTS_END) -> DataFrame:
    """The vendor requests that would fill the table's missing market hours, four calls a minute."""
    return Q.backfill_plan(_table(spark, root), _watched(spark, root), start, end)


def watchlist_load(spark: SparkSession, root: str) -> DataFrame:
    """The watchlist as a clean set of expected tickers."""
    return _watchlist_load(tables.watchlist(spark, root))


def watchlist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars of watched tickers only."""
    return FL.watchlist_filter(_table(spark, root), _watched(spark, root))


def table_scan(spark: SparkSession, root: str, lower: str = SCAN_LOWER) -> DataFrame:
    """Rows at or after ``lower`` with their UTC date partition column.

    On the partitioned store the date predicate prunes partitions; on a plain
    Parquet file the time predicate is pushed into the scan.
    """
    return FL.trailing_window(_table(spark, root), lower, 0).withColumn("bar_date", utc_date("time_stamp"))


def retention_purge(spark: SparkSession, root: str, as_of: str = CHECK_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Copy the stored table into a date-partitioned store, then purge rows older than ``days``."""
    store = BarTable.create(spark, new_run_dir(spark, "retention") + "/bars", _table(spark, root))
    deleted, remaining = store.purge(as_of, days)
    return spark.createDataFrame([(deleted, remaining)], "deleted_records bigint, remaining_records bigint")
