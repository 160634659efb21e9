"""Row filters and labels over stored bars: time windows, market hours, watchlist.

The time filters compare ``time_stamp`` with literals, so they reach the
Parquet scan as pushed filters (row-group pruning) and, on the partitioned
bar table, also as a ``bar_date`` partition filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import hours_before, local_time, ts_literal

MARKET_OPEN_HOUR = 9
MARKET_CLOSE_HOUR = 16


def market_state(ts="time_stamp") -> Column:
    """'weekend' (tested first), 'market_open' for 9 <= local hour < 16, else 'outside_hours'."""
    local = local_time(ts)
    hour = F.hour(local)
    return (
        F.when(F.weekday(local) >= 5, F.lit("weekend"))
        .when((hour >= MARKET_OPEN_HOUR) & (hour < MARKET_CLOSE_HOUR), F.lit("market_open"))
        .otherwise(F.lit("outside_hours"))
    )


def market_hours(bars: DataFrame, ts: str = "time_stamp") -> DataFrame:
    """Label every row with its market state in US Eastern time."""
    return bars.select("ticker", ts, market_state(ts).alias("market_state"))


def trailing_window(bars: DataFrame, as_of: str, hours: float) -> DataFrame:
    """Rows with time_stamp >= as_of - hours; no upper bound, so later rows stay."""
    return bars.filter(F.col("time_stamp") >= hours_before(as_of, hours))


def fetch_window_bounds(as_of: str) -> tuple[Column, Column]:
    """[start, end) covering the whole UTC dates from date(as_of - 1 h) to date(as_of)."""
    first = F.to_date(hours_before(as_of, 1))
    last = F.to_date(ts_literal(as_of))
    return F.to_timestamp(first), F.to_timestamp(F.date_add(last, 1))


def fetch_window(bars: DataFrame, as_of: str) -> DataFrame:
    """Rows on the UTC dates an hourly fetch at ``as_of`` requests."""
    start, end = fetch_window_bounds(as_of)
    return bars.filter((F.col("time_stamp") >= start) & (F.col("time_stamp") < end))


def fetch_window_dates(as_of: str) -> Column:
    """The requested dates as an array of 'YYYY-MM-DD' strings."""
    first = F.to_date(hours_before(as_of, 1))
    last = F.to_date(ts_literal(as_of))
    return F.transform(F.sequence(first, last), lambda d: F.date_format(d, "yyyy-MM-dd"))


def watchlist_filter(bars: DataFrame, watched: DataFrame) -> DataFrame:
    """Rows whose ticker is watched (exact match); the watched set is de-duplicated first."""
    return bars.join(watched.select("ticker"), "ticker", "left_semi")
