"""Deviation of each close from the exponential moving average of earlier closes.

The recursion ema_i = a * close_i + (1 - a) * ema_(i-1) is linear, so it is
evaluated as a blocked scan instead of a row-by-row loop:

* rows are numbered per ticker and cut into blocks of ``B`` rows;
* inside a block, ``L_j = (1-a)^j * sum_{m<=j} a (1-a)^(-m) close_m`` is a
  windowed running sum (``B`` keeps ``(1-a)^(-B)`` far from overflow);
* the carry into each block is folded over the per-ticker list of block
  summaries (one entry per ``B`` bars), then joined back.

All arithmetic stays in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.bars import bar_order_window

SPAN = 24
THRESHOLD = 0.05


def block_length(alpha: float, log_range: float = 30.0) -> int:
    """Rows per block so that (1 - alpha)^(-B) stays below e^log_range."""
    return max(1, int(log_range / -math.log1p(-alpha)))


def ema(bars: DataFrame, span: int = SPAN, value: str = "close") -> DataFrame:
    """Add ``ema`` (ema of the first row = its value) over each ticker's rows in time order."""
    a = 2.0 / (span + 1.0)
    keep = 1.0 - a
    size = block_length(a)
    w = bar_order_window()
    numbered = (
        bars.withColumn("_r", F.row_number().over(w) - 1)
        .withColumn("_blk", (F.col("_r") / size).cast("bigint"))
        .withColumn("_j", F.col("_r") % size)
    )
    in_block = Window.partitionBy("ticker", "_blk").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    weighted = F.lit(a) * F.col(value) * F.pow(F.lit(keep), -F.col("_j"))
    local = numbered.withColumn("_L", F.pow(F.lit(keep), F.col("_j")) * F.sum(weighted).over(in_block))
    summaries = local.groupBy("ticker", "_blk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("_L", "_j").alias("last"),
        F.min_by(value, "_j").alias("first"),
    )
    # Fold blocks in order: carry_b is the ema just before block b; the first
    # block's carry is the first value, which makes ema_1 equal to it.
    per_ticker = summaries.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct("_blk", "n", "last", "first"))).alias("blocks")
    )
    start = F.struct(
        F.lit(None).cast("double").alias("e"),
        F.array().cast("array<struct<_blk:bigint,carry:double>>").alias("carries"),
    )

    def step(acc, b):
        carry = F.coalesce(acc["e"], b["first"])
        return F.struct(
            (F.pow(F.lit(keep), b["n"]) * carry + b["last"]).alias("e"),
            F.array_append(acc["carries"], F.struct(b["_blk"].alias("_blk"), carry.alias("carry"))).alias("carries"),
        )

    carries = per_ticker.select(
        F.col("ticker").alias("_t"), F.inline(F.aggregate("blocks", start, step)["carries"])
    )
    carries = carries.withColumnRenamed("_blk", "_cb")
    joined = local.join(carries, (F.col("ticker") == F.col("_t")) & (F.col("_blk") == F.col("_cb")))
    return joined.withColumn("ema", F.pow(F.lit(keep), F.col("_j") + 1) * F.col("carry") + F.col("_L")).drop(
        "_r", "_blk", "_j", "_L", "_t", "_cb", "carry"
    )


def ema_deviation(bars: DataFrame, span: int = SPAN, threshold: float = THRESHOLD) -> DataFrame:
    """Bars with their ema, score = abs(close / previous ema - 1) and the flag."""
    with_ema = ema(bars.filter(F.col("close").isNotNull()).select("ticker", "time_stamp", "close"), span)
    prev = F.lag("ema").over(bar_order_window())
    score = F.abs(F.try_divide(F.col("close"), F.when(F.col("_prev") != 0, F.col("_prev"))) - 1)
    return (
        with_ema.withColumn("_prev", prev)
        .withColumn("score", score)
        .select(
            "ticker",
            "time_stamp",
            "ema",
            "score",
            F.coalesce(F.col("score") > threshold, F.lit(False)).alias("is_anomaly"),
        )
    )
