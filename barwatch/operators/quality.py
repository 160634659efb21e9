"""Data-quality checks on the stored bar table: freshness, completeness, integrity, keys.

The hourly checks (``quality_report``) run as a single aggregate over one
pruned scan: every count is a conditional aggregate, so the table is read once
and combined map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import hours_before, integrity_failed, integrity_reasons, local_date, local_time, ts_literal
from barwatch.operators.filters import MARKET_CLOSE_HOUR, MARKET_OPEN_HOUR, market_state
from barwatch.schemas import BAR_COLUMNS, BAR_KEY

RECENCY_HOURS = 2
COMPLETENESS_HOURS = 1
INTEGRITY_HOURS = 2
# Groups of tickers whose vendor calls are numbered apart.
CALL_GROUPS = 256


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Rows failing at least one integrity test, with the names of the tests they fail."""
    return bars.select(*BAR_COLUMNS, integrity_reasons().alias("reasons")).filter(F.size("reasons") > 0)


def recency_count(bars: DataFrame, as_of: str, hours: float = RECENCY_HOURS) -> DataFrame:
    n = bars.filter(F.col("time_stamp") >= hours_before(as_of, hours)).agg(F.count(F.lit(1)).alias("recent_count"))
    return n.withColumn("passed", F.col("recent_count") > 0)


def ticker_counts(bars: DataFrame, as_of: str, hours: float = COMPLETENESS_HOURS) -> DataFrame:
    recent = bars.filter(F.col("time_stamp") >= hours_before(as_of, hours))
    return recent.groupBy("ticker").agg(F.count(F.lit(1)).alias("record_count"))


def invalid_count(bars: DataFrame, as_of: str, hours: float = INTEGRITY_HOURS) -> DataFrame:
    recent = bars.filter(F.col("time_stamp") >= hours_before(as_of, hours))
    n = recent.agg(F.count_if(integrity_failed()).alias("invalid_ohlc"))
    return n.withColumn("passed", F.col("invalid_ohlc") == 0)


def processed_count(bars: DataFrame, as_of: str, hours: float = COMPLETENESS_HOURS) -> DataFrame:
    """Rows of the last hour with positive volume or positive close (three-valued logic)."""
    recent = bars.filter(F.col("time_stamp") >= hours_before(as_of, hours))
    looks_processed = F.coalesce((F.col("volume") > 0) | (F.col("close") > 0), F.lit(False))
    return recent.agg(F.count_if(looks_processed).alias("processed_records"))


def found_tickers(bars: DataFrame, as_of: str, hours: float = COMPLETENESS_HOURS) -> DataFrame:
    return bars.filter(F.col("time_stamp") >= hours_before(as_of, hours)).select("ticker").distinct()


def missing_tickers(bars: DataFrame, watched: DataFrame, as_of: str, hours: float = COMPLETENESS_HOURS) -> DataFrame:
    """Watched tickers with no row in the last hour (exact, case-sensitive)."""
    return watched.select("ticker").distinct().join(found_tickers(bars, as_of, hours), "ticker", "left_anti")


def quality_report(bars: DataFrame, watched: DataFrame, as_of: str) -> DataFrame:
    """Freshness, completeness and integrity as one row with the first failing check.

    The table is scanned once, pruned to the widest window (2 h); the watched
    set is appended to that scan and every measure is a conditional aggregate
    of one global aggregation.
    """
    widest = max(RECENCY_HOURS, COMPLETENESS_HOURS, INTEGRITY_HOURS)
    stored = bars.filter(F.col("time_stamp") >= hours_before(as_of, widest)).select(
        "ticker", "time_stamp", integrity_failed().alias("_bad"), F.lit(False).alias("_watched")
    )
    expected_rows = watched.select(
        "ticker", F.lit(None).cast("timestamp").alias("time_stamp"), F.lit(False).alias("_bad"), F.lit(True).alias("_watched")
    )
    table_row = ~F.col("_watched")
    in_recency = table_row & (F.col("time_stamp") >= hours_before(as_of, RECENCY_HOURS))
    in_completeness = table_row & (F.col("time_stamp") >= hours_before(as_of, COMPLETENESS_HOURS))
    in_integrity = table_row & (F.col("time_stamp") >= hours_before(as_of, INTEGRITY_HOURS))
    report = stored.unionByName(expected_rows).agg(
        F.count_if(in_recency).alias("recent_count"),
        F.array_sort(F.collect_set(F.when(F.col("_watched"), F.col("ticker")))).alias("expected_tickers"),
        F.array_sort(F.collect_set(F.when(in_completeness, F.col("ticker")))).alias("found_tickers"),
        F.count_if(in_integrity & F.col("_bad")).alias("invalid_count"),
    )
    missing = F.array_sort(F.array_except("expected_tickers", "found_tickers"))
    failed = (
        F.when(F.col("recent_count") == 0, F.lit("recency"))
        .when(F.size("missing_tickers") > 0, F.lit("completeness"))
        .when(F.col("invalid_count") > 0, F.lit("integrity"))
    )
    return (
        report.withColumn("missing_tickers", missing)
        .withColumn("failed_check", failed)
        .select(
            "recent_count",
            "expected_tickers",
            "found_tickers",
            "missing_tickers",
            "invalid_count",
            F.col("failed_check").isNull().alias("passed"),
            "failed_check",
        )
    )


def key_violations(bars: DataFrame) -> DataFrame:
    """Keys occurring more than once or with a NULL part, with row and distinct-row counts."""
    counted = bars.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*BAR_COLUMNS)).alias("distinct_rows"),
    )
    broken = (F.col("row_count") > 1) | F.col("ticker").isNull() | F.col("time_stamp").isNull()
    return counted.filter(broken)


def ticker_day_quality(bars: DataFrame) -> DataFrame:
    """Daily quality per ticker and US Eastern date.

    Two aggregates: first per (ticker, date, time_stamp), which folds repeats and
    marks whether that instant is a market-hour start, then per (ticker, date).
    """
    local = local_time("time_stamp")
    hour = F.hour(local)
    on_market_hour = (
        (F.col("time_stamp") == F.date_trunc("hour", F.col("time_stamp")))
        & (hour >= MARKET_OPEN_HOUR)
        & (hour < MARKET_CLOSE_HOUR)
    )
    null_price = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()
    per_instant = (
        bars.withColumn("bar_date", local_date("time_stamp"))
        .groupBy("ticker", "bar_date", "time_stamp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(integrity_failed()).alias("invalid"),
            F.count_if(null_price).alias("null_price"),
            F.first(on_market_hour).alias("market_hour"),
        )
    )
    per_day = per_instant.groupBy("ticker", "bar_date").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("key_count"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.sum("invalid").alias("invalid_rows"),
        F.sum("null_price").alias("null_price_rows"),
        F.count_if(F.col("market_hour")).alias("_hours_present"),
    )
    weekend = F.dayofweek("bar_date").isin(1, 7)
    hours_expected = MARKET_CLOSE_HOUR - MARKET_OPEN_HOUR
    return per_day.select(
        "ticker",
        "bar_date",
        "row_count",
        "key_count",
        "repeated_keys",
        F.col("invalid_rows").cast("bigint").alias("invalid_rows"),
        F.col("null_price_rows").cast("bigint").alias("null_price_rows"),
        F.when(weekend, F.lit(0))
        .otherwise(F.lit(hours_expected) - F.col("_hours_present"))
        .cast("int")
        .alias("missing_market_hours"),
    )


def slot_completeness(bars: DataFrame, watched: DataFrame, start: str, end: str) -> DataFrame:
    """(ticker, slot) pairs where a watched ticker has no row in [slot - 1 h, slot].

    Slots are the whole UTC hours in [start, end] that fall in market hours. Each
    watched ticker expands to its own slot sequence; each stored row covers the
    (at most two) slots within an hour after it, and the missing pairs are an
    anti join on (ticker, slot), which spreads evenly over the cluster.
    """
    slots = F.sequence(ts_literal(start), ts_literal(end), F.expr("INTERVAL 1 HOUR"))
    expected = (
        watched.select("ticker", F.explode(slots).alias("slot"))
        .filter(market_state("slot") == "market_open")
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    # The first whole hour at or after the row; a row exactly on an hour also covers the next one.
    first_slot = F.date_trunc("hour", F.col("time_stamp") + one_hour - F.expr("INTERVAL 1 MICROSECOND"))
    reached = (F.col("time_stamp") >= ts_literal(start) - one_hour) & (F.col("time_stamp") <= ts_literal(end))
    covered = (
        bars.select("ticker", "time_stamp")
        .filter(reached)
        .withColumn("first", first_slot)
        .select(
            "ticker",
            F.explode(
                F.array(F.col("first"), F.when(F.col("first") == F.col("time_stamp"), F.col("first") + one_hour))
            ).alias("slot"),
        )
        .filter(F.col("slot").isNotNull())
    )
    return expected.join(covered, ["ticker", "slot"], "left_anti")


def backfill_plan(bars: DataFrame, watched: DataFrame, start: str, end: str, calls_per_minute: int = 4) -> DataFrame:
    """Vendor requests that cover every missing market hour of the watched tickers in [start, end].

    A request is for one ticker and an unbroken run of weekdays that each miss an hour; Monday follows Friday.
    ``call_minute`` numbers the minutes in which the calls can be made. Calls are numbered within groups of tickers
    first, and the groups are then put behind each other, so that no task sorts them all.
    """
    hours = F.sequence(ts_literal(start), ts_literal(end), F.expr("INTERVAL 1 HOUR"))
    expected = watched.select("ticker", F.explode(hours).alias("time_stamp")).filter(market_state("time_stamp") == "market_open")
    span = (F.col("time_stamp") >= ts_literal(start)) & (F.col("time_stamp") <= ts_literal(end))
    missing = expected.join(bars.filter(span), ["ticker", "time_stamp"], "left_anti")
    days = missing.groupBy("ticker", F.to_date("time_stamp").alias("day")).agg(F.count(F.lit(1)).alias("hours"))
    since_monday = F.datediff("day", F.lit("1970-01-05"))
    weekday = F.floor(since_monday / 7) * 5 + since_monday % 7  # counts weekdays only
    run = weekday - F.row_number().over(Window.partitionBy("ticker").orderBy("day"))
    requests = (
        days.withColumn("_run", run)
        .groupBy("ticker", "_run")
        .agg(F.min("day").alias("from_date"), F.max("day").alias("to_date"), F.sum("hours").alias("missing_hours"))
        .withColumn("_group", F.pmod(F.xxhash64("ticker"), F.lit(CALL_GROUPS)))
    )
    sizes = requests.groupBy("_group").agg(F.count(F.lit(1)).alias("_calls"))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)  # one row per group
    offsets = sizes.select("_group", F.coalesce(F.sum("_calls").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy("ticker", "from_date")) - 1
    numbered = requests.withColumn("_place", place).join(offsets, "_group")
    minute = F.floor((F.col("_before") + F.col("_place")) / calls_per_minute)
    return numbered.select("ticker", "from_date", "to_date", "missing_hours", minute.alias("call_minute"))
