"""Local outlier factor of bar vectors, compared within a ticker and calendar month.

The features are z-scored per ticker with whole-partition window aggregates
on the partitioning the return window already made. Neighbours are searched
only inside a (ticker, UTC month) block: the bar table is keyed by ticker and
hour, so a block holds at most 744 bars however large the table grows, and
each block is scored by one ``applyInPandas`` call whose distance matrix stays
a few megabytes. No pairs are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.detectors.inputs import VECTOR, bar_vectors

LOF_K = 20
LOF_THRESHOLD = 1.5
# Added to the mean reachability so a point with duplicate neighbours has a finite density.
LRD_EPS = 1e-10
# Query rows per distance chunk; bounds the matrix held at once.
CHUNK_ROWS = 1024

LOF_SCHEMA = "ticker string, time_stamp timestamp, lof double, is_anomaly boolean"


def standardized_vectors(bars: DataFrame) -> DataFrame:
    """(ticker, time_stamp, z_ret, z_hl_ratio, z_vol): features z-scored per ticker, sample deviation.

    A feature whose deviation is 0 (or undefined for one bar) scores 0. The
    per-ticker moments are whole-partition window aggregates: the returns are
    already hash-partitioned by ticker, so this adds no exchange and no second
    pass over the bars.
    """
    vectors = bar_vectors(bars)
    whole = Window.partitionBy("ticker")
    z = []
    for c in VECTOR:
        mean, sd = F.avg(c).over(whole), F.stddev_samp(c).over(whole)
        z.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)).alias(f"z_{c}"))
    return vectors.select("ticker", "time_stamp", *z)


def knn(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and distances of each row's ``k`` nearest other rows.

    Rows must be in time order: a stable sort of each distance row then breaks
    ties toward the earlier bar.
    """
    n = len(x)
    idx = np.empty((n, k), dtype=np.int64)
    dist = np.empty((n, k), dtype=np.float64)
    for lo in range(0, n, CHUNK_ROWS):
        hi = min(n, lo + CHUNK_ROWS)
        diff = x[lo:hi, None, :] - x[None, :, :]
        d = np.sqrt(diff[..., 0] ** 2 + diff[..., 1] ** 2 + diff[..., 2] ** 2)
        d[np.arange(hi - lo), np.arange(lo, hi)] = np.inf
        order = np.argsort(d, axis=1, kind="stable")[:, :k]
        idx[lo:hi] = order
        dist[lo:hi] = np.take_along_axis(d, order, axis=1)
    return idx, dist


def lof_scores(x: np.ndarray, k: int = LOF_K) -> np.ndarray:
    """Local outlier factor of each row of ``x`` (rows in time order); NaN when there are at most k rows."""
    n = len(x)
    if n <= k:
        return np.full(n, np.nan)
    idx, dist = knn(x, k)
    kdist = dist[:, k - 1]
    reach = np.maximum(kdist[idx], dist)
    lrd = 1.0 / (reach.mean(axis=1) + LRD_EPS)
    return lrd[idx].mean(axis=1) / lrd


def _score_block(block: pd.DataFrame, k: int, threshold: float) -> pd.DataFrame:
    block = block.sort_values("time_stamp", kind="stable")
    x = block[[f"z_{c}" for c in VECTOR]].to_numpy(dtype=np.float64)
    lof = lof_scores(x, k)
    out = pd.DataFrame({"ticker": block["ticker"].to_numpy(), "time_stamp": block["time_stamp"].to_numpy()})
    out["lof"] = pd.Series(lof).where(~np.isnan(lof), None).astype("float64").to_numpy()
    out["is_anomaly"] = np.where(np.isnan(lof), False, lof > threshold)
    return out


def local_outlier_factor(bars: DataFrame, k: int = LOF_K, threshold: float = LOF_THRESHOLD) -> DataFrame:
    """One row per bar with complete features: its LOF among its ticker-month's bars, flagged above ``threshold``."""
    z = standardized_vectors(bars).withColumn("_month", F.date_trunc("month", "time_stamp"))
    # A fixed partition count: the blocks are few bytes but cost a distance matrix each,
    # and adaptive execution would otherwise pack them into a handful of tasks.
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = z.repartition(parts, "ticker", "_month")
    return spread.groupBy("ticker", "_month").applyInPandas(lambda b: _score_block(b, k, threshold), LOF_SCHEMA)
