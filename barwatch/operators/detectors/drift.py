"""Day-over-week drift of each ticker's return distribution.

For a ticker and UTC day d, sample A is the returns on d and sample B the
returns on d-7 .. d-1. Each return is sent to the eight comparisons it belongs
to (its own day as A, the next seven days as B), ties are counted together per
(ticker, day, value), and both empirical distribution functions are running
sums over the pooled values of one (ticker, day). A comparison holds at most
eight days of one ticker's bars, so the shuffle by (ticker, day) spreads a busy
ticker over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.detectors.inputs import bar_returns

HISTORY_DAYS = 7
MIN_SAMPLE = 5
EMD_THRESHOLD = 0.01
# Two-sample Kolmogorov-Smirnov coefficient at the 5% level.
KS_COEFFICIENT = 1.358


def pooled_ecdfs(bars: DataFrame, history_days: int = HISTORY_DAYS, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Per (ticker, day, distinct pooled value): F_A, F_B, the next value, n_a and n_b."""
    rets = bar_returns(bars).select("ticker", F.to_date("time_stamp").alias("_d"), "ret")
    routed = rets.select(
        "ticker", "ret", F.explode(F.sequence(F.lit(0), F.lit(history_days))).alias("_off"), "_d"
    ).select(
        "ticker",
        F.date_add("_d", F.col("_off")).alias("day"),
        "ret",
        (F.col("_off") == 0).alias("_a"),
    )
    tallies = routed.groupBy("ticker", "day", "ret").agg(
        F.sum(F.col("_a").cast("bigint")).alias("_ca"),
        F.sum((~F.col("_a")).cast("bigint")).alias("_cb"),
    )
    whole = Window.partitionBy("ticker", "day")
    running = whole.orderBy("ret").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        tallies.withColumn("n_a", F.sum("_ca").over(whole))
        .withColumn("n_b", F.sum("_cb").over(whole))
        .filter((F.col("n_a") >= min_sample) & (F.col("n_b") >= min_sample))
        .withColumn("f_a", F.sum("_ca").over(running) / F.col("n_a"))
        .withColumn("f_b", F.sum("_cb").over(running) / F.col("n_b"))
        .withColumn("next_ret", F.lead("ret").over(whole.orderBy("ret")))
    )


def emd_drift(bars: DataFrame, threshold: float = EMD_THRESHOLD) -> DataFrame:
    """Earth mover's distance between a day's returns and the previous week's."""
    gap = F.abs(F.col("f_a") - F.col("f_b")) * (F.col("next_ret") - F.col("ret"))
    return (
        pooled_ecdfs(bars)
        .groupBy("ticker", "day", "n_a", "n_b")
        .agg(F.coalesce(F.sum(gap), F.lit(0.0)).alias("distance"))
        .withColumn("is_drift", F.col("distance") > threshold)
    )


def ks_drift(bars: DataFrame, coefficient: float = KS_COEFFICIENT) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of a day's returns against the previous week's."""
    n, m = F.col("n_a"), F.col("n_b")
    return (
        pooled_ecdfs(bars)
        .groupBy("ticker", "day", "n_a", "n_b")
        .agg(F.max(F.abs(F.col("f_a") - F.col("f_b"))).alias("distance"))
        .withColumn("critical", coefficient * F.sqrt((n + m) / (n * m)))
        .withColumn("is_drift", F.col("distance") > F.col("critical"))
    )
