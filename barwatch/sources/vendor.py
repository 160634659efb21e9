"""Landed vendor responses: one row per request with a ``results`` array of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import is_finite, round_half_away
from barwatch.schemas import MAX_TICKER_LENGTH

RESULT_FIELDS = ["ticker", "o", "h", "l", "c", "v", "vw", "t", "n"]
LOADABLE_STATUS = ("OK", "DELAYED")


def vendor_scan(responses: DataFrame) -> DataFrame:
    """One row per results element with its 0-based position and the response context."""
    return responses.select(
        "response_id", "request_ticker", "fetched_at", "status", F.posexplode("results").alias("elem_pos", "r")
    ).select(
        "response_id",
        F.col("elem_pos").cast("int").alias("elem_pos"),
        "request_ticker",
        "fetched_at",
        "status",
        *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS],
    )


def normalize_bars(elements: DataFrame) -> DataFrame:
    """Vendor keys renamed to message fields, bar time from ``t``, fetch time from the response."""
    return elements.select(
        "ticker",
        F.timestamp_millis("t").alias("time_stamp"),
        F.col("o").alias("open"),
        F.col("h").alias("high"),
        F.col("l").alias("low"),
        F.col("c").alias("close"),
        F.col("v").alias("volume"),
        F.col("vw").alias("vwap"),
        F.col("n").alias("number_transactions"),
        F.col("fetched_at").alias("fetch_time"),
    )


def element_reason(prices=("o", "h", "l", "c", "v"), check_ticker: bool = True):
    """First reason an element cannot become a bar, NULL when it can."""
    bad_number = F.lit(False)
    for f in prices:
        bad_number = bad_number | F.col(f).isNull() | ~is_finite(f)
    reason = F.when(F.lit(False), F.lit(None))
    if check_ticker:
        ticker_len = F.length("ticker")
        reason = reason.when(F.col("ticker").isNull() | (ticker_len == 0) | (ticker_len > MAX_TICKER_LENGTH), "bad_ticker")
    return reason.when(F.col("t").isNull(), "missing_time").when(bad_number, "bad_number")


def backfill_candidates(responses: DataFrame) -> DataFrame:
    """Elements of loadable responses, each with its quarantine ``reason`` (NULL = loadable)."""
    loadable = responses.filter(F.col("status").isin(*LOADABLE_STATUS))
    return vendor_scan(loadable).withColumn("reason", element_reason())


def backfill_bars(candidates: DataFrame) -> DataFrame:
    """One bar per (ticker, time_stamp): latest fetch, then larger response_id, then later element."""
    good = candidates.filter(F.col("reason").isNull()).withColumn("time_stamp", F.timestamp_millis("t"))
    rank = F.struct("fetched_at", "response_id", "elem_pos")
    row = F.struct(
        F.col("o").alias("open"),
        F.col("c").alias("close"),
        F.col("h").alias("high"),
        F.col("l").alias("low"),
        F.col("n").alias("number_transactions"),
        round_half_away("v").alias("volume"),
        F.col("vw").alias("volume_weighted_avg"),
    )
    return good.groupBy("ticker", "time_stamp").agg(F.max_by(row, rank).alias("b")).select("ticker", "time_stamp", "b.*")
