"""Bar building and bar-table hygiene.

``distinct_bars`` is the entry point of every analytic over the stored table:
Parquet enforces no key, so exact repeats are folded and keys whose rows
disagree are set aside. It is one hash aggregate on the key with map-side
partial aggregation, so a hot ticker is combined before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import MARKET_ZONE, event_micros, local_date, ratio, round_half_away
from barwatch.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES


def folded_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, time_stamp) with ``agrees``: whether all rows of the key are equal.

    Rows of a key agree when each value has one minimum and maximum and is null in all of them or in none. These are
    aggregates of fixed width, so they are hashed and not sorted.
    """
    folded = bars.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(c).alias(c) for c in BAR_VALUES],
        *[F.max(c).alias(f"_max_{c}") for c in BAR_VALUES],
        *[F.count(c).alias(f"_n_{c}") for c in BAR_VALUES],
    )
    agree = [(F.col(f"_n_{c}") == 0) | ((F.col(f"_n_{c}") == F.col("_rows")) & (F.col(c) == F.col(f"_max_{c}"))) for c in BAR_VALUES]
    return folded.select(*BAR_COLUMNS, reduce(Column.__and__, agree).alias("agrees"))


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, time_stamp): exact repeats once, conflicting keys left out."""
    return folded_bars(bars).filter("agrees").drop("agrees")


TRADE_COLUMNS = ["tick_id", "ticker", "ts", "price", "size"]


def distinct_trades(ticks: DataFrame, *more: str, order: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ticks that bars need, and ``more``, with one row per tick_id; copies of a trade are exact.

    The shuffle is on whole rows, which spreads a hot ticker evenly. Where the next step sorts trades anyway, ``order``
    names its columns: copies are then dropped from that sort, and trades dealt out by one of them are not shuffled.
    """
    trades = ticks.select(*[c for c in (*TRADE_COLUMNS, *more) if c in ticks.columns])
    if not order:
        return trades.distinct()
    copies = Window.partitionBy(*order, *[c for c in trades.columns if c not in order]).orderBy("tick_id")
    return trades.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")


def bucket_start(ts, width_seconds: int):
    """Start of the epoch-aligned bucket of ``width_seconds`` that holds ``ts``."""
    width = width_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / width).cast("bigint") * width)


_TIMESPAN_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def trade_order(ts="ts") -> Column:
    """One number that orders trades by time and, at the same time, by tick_id."""
    whole = "decimal(19,0)"
    return F.unix_micros(F.col(ts)).cast(whole) * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("tick_id").cast(whole)


def bar_states(trades: DataFrame, *keys: str, price: str = "price", size: str = "size", ts: str = "ts") -> DataFrame:
    """What a bar over all trades of each key needs, in a form that can be merged into wider bars.

    Besides the keys: the order and price of the first and last trade, the extreme prices, the number of trades, the
    size of those that have one and the money they moved. Partial before the shuffle and of fixed width.
    """
    order, sized = trade_order(ts), F.col(size).isNotNull()
    return trades.groupBy(*keys).agg(
        F.min(order).alias("first_order"),
        F.max(order).alias("last_order"),
        F.min_by(F.col(price), order).alias("open"),
        F.max_by(F.col(price), order).alias("close"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.count(F.lit(1)).alias("number_transactions"),
        F.sum(size).alias("traded"),
        F.sum(F.when(sized, F.col(price) * F.col(size))).alias("paid"),
    )


def merged_states(states: DataFrame, *keys: str) -> DataFrame:
    """The states of wider bars from those of the narrower bars that they consist of."""
    return states.groupBy(*keys).agg(
        F.min_by("open", "first_order").alias("open"),
        F.max_by("close", "last_order").alias("close"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("number_transactions").alias("number_transactions"),
        F.sum("traded").alias("traded"),
        F.sum("paid").alias("paid"),
    )


def bars_of_states(states: DataFrame, *keys: str) -> DataFrame:
    """Finished bars: volume is 0 and VWAP null where no trade has a size.

    Whole sizes add up exactly; split-adjusted ones are rounded at the end, halves away from zero.
    """
    return states.select(
        *keys,
        "open",
        "close",
        "high",
        "low",
        "number_transactions",
        round_half_away(F.coalesce(F.col("traded"), F.lit(0))).alias("volume"),
        ratio("paid", F.when(F.col("traded") != 0, F.col("traded"))).alias("volume_weighted_avg"),
    )


def ohlcv_bars(
    trades: DataFrame,
    multiplier: int = 1,
    timespan: str = "hour",
    price: str = "price",
    size: str = "size",
    ts: str = "ts",
) -> DataFrame:
    """OHLCV bars of ``multiplier`` x ``timespan`` from de-duplicated trades.

    open/close are the prices of the first/last trade by (ts, tick_id). Empty buckets give no row. A ticker that holds
    a large share of the trades costs one row per bucket and map task on the wire.
    """
    width = multiplier * _TIMESPAN_SECONDS[timespan]
    dealt = trades.withColumn("time_stamp", bucket_start(ts, width))
    return bars_of_states(bar_states(dealt, *BAR_KEY, price=price, size=size, ts=ts), *BAR_KEY)


CALENDAR_TIMESPANS = ["week", "month", "quarter", "year"]


def calendar_bars(trades: DataFrame, timespans: list[str] = CALENDAR_TIMESPANS, zone: str = MARKET_ZONE) -> DataFrame:
    """Bars over calendar periods of ``zone``, from de-duplicated trades; ``bar_start`` is a period's first date.

    A trade belongs to the period of its local date; weeks start on Monday. Trades are combined once, into one state
    per ticker and local date, and all widths are merged from these.
    """
    days = bar_states(trades.withColumn("day", local_date("ts", zone)), "ticker", "day")
    starts = F.array(*[F.struct(F.lit(t).alias("timespan"), F.trunc("day", t).alias("bar_start")) for t in timespans])
    keys = ["timespan", "ticker", "bar_start"]
    return bars_of_states(merged_states(days.select("*", F.inline(starts)), *keys), *keys)


def daily_bars(bars: DataFrame) -> DataFrame:
    """Roll distinct hourly bars up to one bar per ticker and US Eastern date."""
    weighted = F.col("volume_weighted_avg").isNotNull() & (F.col("volume") > 0)
    return (
        bars.withColumn("bar_date", local_date("time_stamp"))
        .groupBy("ticker", "bar_date")
        .agg(
            F.min_by("open", "time_stamp").alias("open"),
            F.max_by("close", "time_stamp").alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("number_transactions").alias("number_transactions"),
            F.sum("volume").alias("volume"),
            F.sum(F.when(weighted, F.col("volume_weighted_avg") * F.col("volume"))).alias("_pv"),
            F.sum(F.when(weighted, F.col("volume"))).alias("_wv"),
        )
        .select(
            "ticker",
            "bar_date",
            "open",
            "close",
            "high",
            "low",
            "number_transactions",
            "volume",
            ratio("_pv", "_wv").alias("volume_weighted_avg"),
        )
    )


def bars_newest_first(bars: DataFrame) -> DataFrame:
    """Rank each ticker's bars from the latest (1) back, without gaps."""
    w = Window.partitionBy("ticker").orderBy(F.col("time_stamp").desc())
    return bars.select("ticker", "time_stamp", F.row_number().over(w).cast("int").alias("bar_rank"))


def bar_order_window():
    """The per-ticker time order shared by every bar-level window."""
    return Window.partitionBy("ticker").orderBy(event_micros("time_stamp"))


def project_bars(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)
