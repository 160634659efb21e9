"""Per-bar indicators over each ticker's time series.

All frames share ``partitionBy(ticker).orderBy(unix_micros(time_stamp))`` so Spark
plans one exchange and one sort for the whole feature set. Frames are time
ranges, not row counts, because series have holes (nights, weekends, missing
hours):

* INCL(h):  t - h <  time_stamp <= t   -> ``rangeBetween(-(h - 1us), 0)``
* PRIOR(h): t - h <= time_stamp <  t   -> ``rangeBetween(-h, -1us)``

A rolling statistic needs 5 non-null values; a zero denominator gives NULL.
A ticker's hourly series is bounded by its time span, not by data volume, so
one ticker per window partition stays small even for the busiest symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.exprs import MICROS_PER_DAY, MICROS_PER_HOUR, ratio, rel_change
from barwatch.operators.bars import bar_order_window

MIN_OBSERVATIONS = 5
H24 = 24 * MICROS_PER_HOUR
D7 = 7 * MICROS_PER_DAY


def incl(h_micros: int):
    return bar_order_window().rangeBetween(-(h_micros - 1), 0)


def prior(h_micros: int):
    return bar_order_window().rangeBetween(-h_micros, -1)


def _gated(n: Column, value: Column) -> Column:
    return F.when(n >= MIN_OBSERVATIONS, value)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add prev_close, ret, gap, move, hl_ratio and vwap_dev; bars that have them already stay as they are."""
    if "prev_close" in bars.columns:
        return bars
    w = bar_order_window()
    return (
        bars.withColumn("prev_close", F.lag("close").over(w))
        .withColumn("ret", rel_change("close", "prev_close"))
        .withColumn("gap", rel_change("open", "prev_close"))
        .withColumn("move", rel_change("close", "open"))
        .withColumn("hl_ratio", ratio(F.col("high") - F.col("low"), "low"))
        .withColumn("vwap_dev", rel_change("close", "volume_weighted_avg"))
    )


def rolling_moments(c: str, frame) -> tuple[Column, Column, Column]:
    """(n, mean, sample sd) of the non-null values of ``c`` over ``frame``; mean/sd need 5."""
    x = F.col(c).cast("double")
    n = F.count(x).over(frame)
    return n, _gated(n, F.avg(x).over(frame)), _gated(n, F.stddev_samp(x).over(frame))


def zscore(value: str, frame) -> Column:
    n, mean, sd = rolling_moments(value, frame)
    return _gated(n, ratio(F.col(value).cast("double") - mean, F.when(sd != 0, sd)))


def pearson(x: str, y: str, frame) -> Column:
    """Correlation of the (x, y) pairs with both present; NULL if either deviation is 0."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    n = F.count(xs).over(frame)
    sx = F.stddev_samp(xs).over(frame)
    sy = F.stddev_samp(ys).over(frame)
    cov = F.covar_samp(xs, ys).over(frame)
    return _gated(n, F.when((sx != 0) & (sy != 0), cov / (sx * sy)))


def feature_table(bars: DataFrame) -> DataFrame:
    """The indicator set the anomaly rules read, one row per distinct bar."""
    r = with_returns(bars)
    _, _, vol_sd = rolling_moments("ret", incl(H24))
    everything = bar_order_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return r.select(
        "*",
        vol_sd.alias("volatility_24h"),
        zscore("volume", prior(H24)).alias("volume_z_24h"),
        zscore("volume", prior(D7)).alias("volume_z_7d"),
        pearson("close", "volume", incl(H24)).alias("pv_corr_24h"),
        F.sum(F.coalesce(F.col("volume") * F.col("ret"), F.lit(0.0))).over(everything).alias("vpt"),
    )


FEATURE_COLUMNS = [
    "ticker",
    "time_stamp",
    "ret",
    "gap",
    "move",
    "hl_ratio",
    "vwap_dev",
    "volatility_24h",
    "volume_z_24h",
    "volume_z_7d",
    "pv_corr_24h",
    "vpt",
]


def rolling_context(bars: DataFrame) -> DataFrame:
    """Count, mean and sample sd of close and volume over PRIOR(24 h) and PRIOR(7 d)."""
    out = [F.col("ticker"), F.col("time_stamp")]
    for label, frame in (("24h", prior(H24)), ("7d", prior(D7))):
        for c in ("close", "volume"):
            n, mean, sd = rolling_moments(c, frame)
            out += [n.alias(f"{c}_n_{label}"), mean.alias(f"{c}_mean_{label}"), sd.alias(f"{c}_sd_{label}")]
    return bars.select(*out)


def volume_price_trend(bars: DataFrame) -> DataFrame:
    """Running sum of volume x return per ticker; the first bar is 0."""
    return feature_table(bars).select("ticker", "time_stamp", "ret", "vpt")
