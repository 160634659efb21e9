"""Column expressions shared by the operators; all stay inside Spark codegen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MARKET_ZONE = "America/New_York"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """num / den, NULL on a NULL operand or a zero divisor."""
    return F.try_divide(col(num), col(den))


def rel_change(new, base) -> Column:
    """(new - base) / base, NULL on a NULL operand or a zero base."""
    return F.try_divide(col(new) - col(base), col(base))


def event_micros(ts="time_stamp") -> Column:
    """Microseconds since the epoch, the ordering key for time-range frames."""
    return F.unix_micros(col(ts))


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor infinite (NULL stays NULL)."""
    c = col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_away(c) -> Column:
    """Round a double to a BIGINT, halves away from zero; NULL if it is out of range."""
    return F.round(col(c)).try_cast("bigint")


def local_time(ts="time_stamp", zone: str = MARKET_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving applied) of a UTC instant."""
    return F.from_utc_timestamp(col(ts), zone)


def local_date(ts="time_stamp", zone: str = MARKET_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def utc_date(ts="time_stamp") -> Column:
    """UTC calendar date; the session zone is pinned to UTC by the readers."""
    return F.to_date(col(ts))


def ts_literal(text: str) -> Column:
    """A UTC instant given as 'YYYY-MM-DD HH:MM:SS'."""
    return F.to_timestamp(F.lit(text))


def hours_before(as_of: str, hours: float) -> Column:
    return ts_literal(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def normalized_ticker(c="ticker") -> Column:
    """Ticker as typed, trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


# The ten OHLC integrity tests of the stored table, in reporting order.
INTEGRITY_TESTS = [
    ("high_lt_low", lambda: F.col("high") < F.col("low")),
    ("high_lt_open", lambda: F.col("high") < F.col("open")),
    ("high_lt_close", lambda: F.col("high") < F.col("close")),
    ("low_gt_open", lambda: F.col("low") > F.col("open")),
    ("low_gt_close", lambda: F.col("low") > F.col("close")),
    ("open_nonpos", lambda: F.col("open") <= 0),
    ("high_nonpos", lambda: F.col("high") <= 0),
    ("low_nonpos", lambda: F.col("low") <= 0),
    ("close_nonpos", lambda: F.col("close") <= 0),
    ("volume_neg", lambda: F.col("volume") < 0),
]


def integrity_failed() -> Column:
    """True when any integrity test is true; a test with a NULL operand is not true."""
    out = F.lit(False)
    for _, test in INTEGRITY_TESTS:
        out = out | F.coalesce(test(), F.lit(False))
    return out


def integrity_reasons() -> Column:
    """Names of the integrity tests that are true, in reporting order."""
    return F.filter(
        F.array(*[F.when(F.coalesce(test(), F.lit(False)), F.lit(name)) for name, test in INTEGRITY_TESTS]),
        lambda x: x.isNotNull(),
    )


def computed_once(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are worked out once per row, however many later columns and filters read them.

    Spark copies the expression of a plain column into each filter and column that reads it. As the one row of an
    array, it stays where it is.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
