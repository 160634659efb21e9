"""Hourly bars from the trade stream with a two-hour lateness limit.

Two forms of one rule:

* ``live_bars`` is the Structured Streaming operator: a watermark of two hours
  on ``ts``, repeats of a ``tick_id`` dropped within it, hourly windows in
  append mode. A bar is emitted once, when the watermark passes its hour's
  end, and its state is then dropped; trades behind the watermark are dropped
  and counted by Spark (``numRowsDroppedByWatermark`` in the query progress).
  Spark moves the watermark between micro-batches.

* ``replay_bars`` applies the rule to a stored trade log record by record in
  arrival order (``received_at``, then ``tick_id``): a trade is late when its
  ``ts`` is more than the limit behind the largest ``ts`` of trades received
  strictly earlier. That running maximum is a prefix maximum over arrival
  order, computed in three levels so no step puts the whole log in one task:
  within one second of arrival (window per second), across the seconds of a
  day (window per day, one row per second), and across days (one row per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import is_finite
from barwatch.operators.bars import bar_states, bucket_start, distinct_trades, merged_states, ohlcv_bars
from barwatch.schemas import BAR_KEY

LATENESS_HOURS = 2
BAR_HOURS = 1

LIMIT_MINUTES = (1, 5, 15, 60, 120, 360, 1440)
NEVER = 2**31 - 1  # stands for the limit of trades that are late under all

_SECOND = 1_000_000
_DAY_SECONDS = 86_400


def live_bars(trades: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Append-only hourly bars of a trade stream; same columns as ``ohlcv_bars``."""
    watermarked = trades.withWatermark("ts", f"{lateness_hours} hours").dropDuplicates(["tick_id", "ts"])
    order = F.struct(F.col("ts"), F.col("tick_id"))
    sized = F.col("size").isNotNull()
    agg = watermarked.groupBy("ticker", F.window("ts", f"{BAR_HOURS} hour").alias("w")).agg(
        F.min(F.struct(order.alias("o"), F.col("price").alias("p"))).alias("_first"),
        F.max(F.struct(order.alias("o"), F.col("price").alias("p"))).alias("_last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("number_transactions"),
        F.sum("size").alias("_vol"),
        F.sum(F.when(sized, F.col("price") * F.col("size"))).alias("_pv"),
    )
    return agg.select(
        "ticker",
        F.col("w.start").alias("time_stamp"),
        F.col("_first.p").alias("open"),
        F.col("_last.p").alias("close"),
        "high",
        "low",
        "number_transactions",
        F.coalesce(F.col("_vol"), F.lit(0)).cast("bigint").alias("volume"),
        (F.col("_pv") / F.when(F.col("_vol") != 0, F.col("_vol"))).alias("volume_weighted_avg"),
    )


def with_prior_max(ticks: DataFrame) -> DataFrame:
    """Distinct trades with ``prior_max_ts``: the largest ``ts`` among trades received strictly earlier.

    Trades are dealt out once, by the second in which they were received: copies of a trade then meet in one task, and
    so do the trades of a second and the largest ``ts`` before it.
    """
    arrivals = ticks.withColumn("_sec", F.floor(F.unix_micros("received_at") / _SECOND).cast("bigint"))
    t = distinct_trades(arrivals.repartition("_sec"), "received_at", "_sec", order=("_sec", "received_at"))
    # Level 1: earlier arrivals within the same second.
    earlier = "ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
    t = t.withColumn("_p1", F.expr(f"max(ts) OVER (PARTITION BY _sec {earlier})"))
    # Level 2: earlier seconds of the same day, one row per second. Copies don't change a maximum.
    seconds = arrivals.groupBy("_sec").agg(F.max("ts").alias("_m")).withColumn("_day", F.floor(F.col("_sec") / _DAY_SECONDS))
    in_day = Window.partitionBy("_day").orderBy("_sec").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_p2", F.max("_m").over(in_day))
    # Level 3: earlier days, one row per day.
    days = seconds.groupBy("_day").agg(F.max("_m").alias("_dm"))
    before_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_p3", F.max("_dm").over(before_day)).select("_day", "_p3")
    prefix = seconds.join(days, "_day", "left").select(
        "_sec", F.greatest("_p2", "_p3").alias("_p23")
    )
    joined = t.join(prefix, "_sec", "left")
    return joined.withColumn("prior_max_ts", F.greatest("_p1", "_p23")).drop("_sec", "_p1", "_p23")


def flag_late(trades: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Distinct trades with ``late``: ts more than the limit behind ``prior_max_ts``."""
    flagged = with_prior_max(trades)
    limit = F.col("prior_max_ts") - F.expr(f"INTERVAL {lateness_hours} HOURS")
    return flagged.withColumn("late", F.coalesce(F.col("ts") < limit, F.lit(False)))


def final_limit(trades: DataFrame, lateness_hours: int = LATENESS_HOURS):
    """The event-time limit after the whole log (largest ts minus the lateness), as a scalar subquery."""
    return trades.agg((F.max("ts") - F.expr(f"INTERVAL {lateness_hours} HOURS")).alias("limit")).scalar()


def replay_bars(ticks: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Bars the stream emits over the whole log, with per-record lateness."""
    flagged = flag_late(ticks, lateness_hours)
    bars = ohlcv_bars(flagged.filter(~F.col("late")))
    closed = F.col("time_stamp") + F.expr(f"INTERVAL {BAR_HOURS} HOURS") <= final_limit(ticks, lateness_hours)
    return bars.filter(closed)


def late_trade_count(ticks: DataFrame, lateness_hours: int = LATENESS_HOURS) -> int:
    """How many distinct trades the replay drops as late."""
    return flag_late(ticks, lateness_hours).filter(F.col("late")).count()


def lateness_limits(trades: DataFrame, minutes: tuple[int, ...] = LIMIT_MINUTES) -> DataFrame:
    """What each lateness limit costs: late trades, bars that lack some, and bars with a wrong or no price for it.

    The trades of a bar are first combined by the smallest limit that keeps them, which is the same one for most. From
    these few states a bar is built with all trades, and without the late ones for each limit that drops any. The
    states are dealt out by bar to find these limits, so the versions of a bar are built and compared where they lie.
    """
    priced = with_prior_max(trades.filter(is_finite("price")))
    behind = F.coalesce(F.unix_micros("prior_max_ts") - F.unix_micros("ts"), F.lit(0))
    kept_by = F.least(*[F.when(behind <= m * 60 * _SECOND, F.lit(m)) for m in minutes], F.lit(NEVER))
    states = bar_states(priced.withColumn("time_stamp", bucket_start("ts", 3600)).withColumn("kept_by", kept_by), *BAR_KEY, "kept_by")
    states = states.withColumn("whole_by", F.max("kept_by").over(Window.partitionBy(*BAR_KEY)))
    dropping = F.filter(F.array(*map(F.lit, minutes)), lambda m: (m >= F.col("kept_by")) & (m < F.col("whole_by")))
    limits = F.concat(F.array(F.lit(None).cast("int")), dropping)
    versions = merged_states(states.select("*", F.explode(limits).alias("limit_minutes")), *BAR_KEY, "whole_by", "limit_minutes")
    prices = F.struct("open", "close", "high", "low")
    bars = versions.groupBy(*BAR_KEY, "whole_by").agg(
        F.max(F.when(F.col("limit_minutes").isNull(), F.col("number_transactions"))).alias("trades"),
        F.max(F.when(F.col("limit_minutes").isNull(), prices)).alias("prices"),
        F.collect_list(F.struct("limit_minutes", F.col("number_transactions").alias("trades"), prices.alias("prices"))).alias("versions"),
    )
    each = bars.select("*", F.explode(F.array(*map(F.lit, minutes))).alias("limit_minutes"))
    left = F.get(F.filter("versions", lambda v: v["limit_minutes"] == F.col("limit_minutes")), F.lit(0))
    late = F.when(F.col("limit_minutes") < F.col("whole_by"), F.col("trades") - F.coalesce(F.col("left.trades"), F.lit(0))).otherwise(0)
    return (
        each.withColumn("left", left)
        .groupBy("limit_minutes")
        .agg(
            F.sum(late).alias("late_trades"),
            F.count_if(late > 0).alias("short_bars"),
            F.count_if((late > 0) & ~F.col("prices").eqNullSafe(F.col("left.prices"))).alias("wrong_bars"),
        )
    )
