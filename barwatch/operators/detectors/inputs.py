"""The per-bar inputs the detectors score: return, range and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators.features import with_returns

VECTOR = ["ret", "hl_ratio", "vol"]


def bar_returns(bars: DataFrame) -> DataFrame:
    """(ticker, time_stamp, ret) for bars whose return is defined."""
    return with_returns(bars).select("ticker", "time_stamp", "ret").filter(F.col("ret").isNotNull())


def bar_vectors(bars: DataFrame) -> DataFrame:
    """(ticker, time_stamp, ret, hl_ratio, vol) for bars with all three features defined."""
    r = with_returns(bars).select("ticker", "time_stamp", "ret", "hl_ratio", F.col("volume").cast("double").alias("vol"))
    return r.filter(F.col("ret").isNotNull() & F.col("hl_ratio").isNotNull() & F.col("vol").isNotNull())
