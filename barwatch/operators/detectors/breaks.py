"""Variance change points of bar returns by the iterated cumulative sums of squares (ICSS) test.

The test of a segment of T values takes C_k, the sum of squares of its first k
values, and D_k = C_k / C_T - k / T; its statistic is sqrt(T / 2) * max |D_k|
at the first k where the maximum is reached. The search first splits the series
at every significant segment until none is, then re-tests each break on the
span between its neighbours, in time order, until the breaks stop moving.

The test is a scan over one ticker's whole return series, so each ticker is
one ``applyInPandas`` group carrying only (time_stamp, ret). The bar table is
keyed by ticker and hour, which bounds a group at about 8,800 returns per year
of history, a few hundred kilobytes, whatever the number of tickers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barwatch.operators.detectors.inputs import bar_returns

# Asymptotic 5% critical value of sqrt(T / 2) * max |D_k|.
ICSS_CRITICAL = 1.358
ICSS_MAX_ROUNDS = 20

BREAKS_SCHEMA = "ticker string, break_time timestamp, stat double"


def css_test(x: np.ndarray, lo: int, hi: int) -> tuple[int, float] | None:
    """Test values ``lo .. hi - 1``: (index of the value at k*, statistic); None when they sum to 0."""
    t = hi - lo
    if t < 1:
        return None
    c = np.cumsum(x[lo:hi] * x[lo:hi])
    total = c[-1]
    if total == 0:
        return None
    d = np.abs(c / total - np.arange(1, t + 1) / t)
    k = int(np.argmax(d))
    return lo + k, math.sqrt(t / 2.0) * float(d[k])


def icss(x: np.ndarray, critical: float = ICSS_CRITICAL, max_rounds: int = ICSS_MAX_ROUNDS) -> list[tuple[int, float]]:
    """Break indices (each the last value before a change) with the statistic of their last test."""
    n = len(x)

    def test(lo: int, hi: int) -> tuple[int, float, bool]:
        found = css_test(x, lo, hi)
        if found is None:
            return lo, 0.0, False
        return found[0], found[1], found[1] > critical

    stats: dict[int, float] = {}
    pending = [(0, n)]
    while pending:
        lo, hi = pending.pop()
        at, stat, significant = test(lo, hi)
        if significant:
            stats[at] = stat
            pending += [(lo, at + 1), (at + 1, hi)]
    breaks = sorted(stats)

    for _ in range(max_rounds):
        before = list(breaks)
        j = 0
        while j < len(breaks):
            lo = breaks[j - 1] + 1 if j > 0 else 0
            hi = breaks[j + 1] + 1 if j + 1 < len(breaks) else n
            at, stat, significant = test(lo, hi)
            if significant:
                breaks[j] = at
                stats[at] = stat
                j += 1
            else:
                del breaks[j]
        if breaks == before:
            break
    return [(b, stats[b]) for b in breaks]


def _breaks_of(series: pd.DataFrame, critical: float, max_rounds: int) -> pd.DataFrame:
    series = series.sort_values("time_stamp", kind="stable")
    x = series["ret"].to_numpy(dtype=np.float64)
    found = icss(x, critical, max_rounds)
    times = series["time_stamp"].to_numpy()
    return pd.DataFrame(
        {
            "ticker": series["ticker"].iloc[:1].repeat(len(found)).to_numpy(),
            "break_time": times[[b for b, _ in found]],
            "stat": np.array([s for _, s in found], dtype=np.float64),
        }
    )


def icss_breaks(bars: DataFrame, critical: float = ICSS_CRITICAL, max_rounds: int = ICSS_MAX_ROUNDS) -> DataFrame:
    """One row per variance change point of each ticker's returns: (ticker, break_time, stat)."""
    rets = bar_returns(bars)
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rets.repartition(parts, "ticker").groupBy("ticker").applyInPandas(lambda s: _breaks_of(s, critical, max_rounds), BREAKS_SCHEMA)
