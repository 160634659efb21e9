"""Per-ticker outlier tests on bar returns and bar vectors.

The Grubbs test is a grouped aggregate, partial before the shuffle. The quartiles
of the IQR test and the Mahalanobis moments are window aggregates on the ticker partitioning the
returns already have, so they need neither a join nor a second pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from barwatch.functions.distributions import grubbs_critical
from barwatch.functions.exprs import is_finite
from barwatch.operators.detectors.inputs import bar_returns, bar_vectors

IQR_K = 1.5
GRUBBS_ALPHA = 0.05
HIDDEN_COLUMNS = ["ticker", "time_stamp", "step", "ret", "stat", "critical"]
# 99% point of the chi-square distribution with 3 degrees of freedom.
CHI2_3_99 = 11.345
# A covariance whose correlation determinant is below this is treated as singular.
SINGULAR_TOL = 1e-12


def iqr_outliers(bars: DataFrame, k: float = IQR_K) -> DataFrame:
    """Returns outside [q1 - k * iqr, q3 + k * iqr] of their ticker's returns."""
    rets = bar_returns(bars)
    by_ticker = Window.partitionBy("ticker")
    rets = rets.withColumns({"q1": F.percentile("ret", 0.25).over(by_ticker), "q3": F.percentile("ret", 0.75).over(by_ticker)})
    spread = F.col("q3") - F.col("q1")
    out = (F.col("ret") < F.col("q1") - k * spread) | (F.col("ret") > F.col("q3") + k * spread)
    return rets.select(
        "ticker", "time_stamp", F.col("ret").alias("value"), "q1", "q3", out.alias("is_anomaly")
    )


@pandas_udf(T.DoubleType())
def _grubbs_critical(n: pd.Series) -> pd.Series:
    cache: dict[int, float] = {}
    return n.map(lambda v: cache.setdefault(int(v), grubbs_critical(int(v), GRUBBS_ALPHA)))


def grubbs_outliers(bars: DataFrame, min_n: int = 3) -> DataFrame:
    """Grubbs' test of each ticker's most extreme return, one row per ticker with ``min_n`` returns.

    max |x - mean| is max(x_max - mean, mean - x_min), so one aggregate gives the
    statistic and the time of the value that attains it (earliest on ties).
    """
    rets = bar_returns(bars)
    t_us = F.unix_micros("time_stamp")
    stats = rets.groupBy("ticker").agg(
        F.count("ret").alias("n"),
        F.avg("ret").alias("mean"),
        F.stddev_samp("ret").alias("s"),
        F.max("ret").alias("hi"),
        F.min("ret").alias("lo"),
        F.max_by("time_stamp", F.struct(F.col("ret"), -t_us)).alias("t_hi"),
        F.min_by("time_stamp", F.struct(F.col("ret"), t_us)).alias("t_lo"),
    )
    up = F.col("hi") - F.col("mean")
    down = F.col("mean") - F.col("lo")
    when_tied = F.least("t_hi", "t_lo")
    g = F.when(F.col("s") != 0, F.greatest(up, down) / F.col("s"))
    return (
        stats.filter(F.col("n") >= min_n)
        .select(
            "ticker",
            "n",
            g.alias("g"),
            _grubbs_critical("n").alias("g_critical"),
            F.when(up > down, F.col("t_hi")).when(down > up, F.col("t_lo")).otherwise(when_tied).alias("outlier_time"),
        )
        .withColumn("is_outlier", F.coalesce(F.col("g") > F.col("g_critical"), F.lit(False)))
    )


def hidden_outliers_of(times: np.ndarray, values: np.ndarray, alpha: float = GRUBBS_ALPHA) -> pd.DataFrame:
    """Outliers by the generalised extreme studentized deviate test, with up to a tenth of the values removed.

    In each step the value farthest from the mean goes, the earliest of equally far ones. All values up to the last
    significant step are outliers, even where others hid them in an earlier step.
    """
    order = np.argsort(times, kind="stable")
    times, values = times[order], values[order]
    removed, last = [], 0
    for step in range(1, len(values) // 10 + 1):
        if values.min() == values.max():
            break
        distance = np.abs(values - values.mean())
        at, m = int(distance.argmax()), len(values)
        stat, critical = distance[at] / values.std(ddof=1), grubbs_critical(m, alpha)
        removed.append((times[at], step, values[at], stat, critical))
        last = step if stat > critical else last
        times, values = np.delete(times, at), np.delete(values, at)
    return pd.DataFrame(removed[:last], columns=["time_stamp", "step", "ret", "stat", "critical"])


def hidden_outliers(bars: DataFrame) -> DataFrame:
    """All outlying returns of each ticker, also those that hide each other; tickers with under 10 returns give none.

    A ticker's hourly returns are tested in one task, as each step depends on the one before.
    """

    def test(series: pd.DataFrame) -> pd.DataFrame:
        found = hidden_outliers_of(series["time_stamp"].to_numpy(), series["ret"].to_numpy())
        return found.assign(ticker=series["ticker"].iloc[0])[HIDDEN_COLUMNS]

    returns = bar_returns(bars).filter(is_finite("ret"))
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "ticker string, time_stamp timestamp, step int, ret double, stat double, critical double"
    return returns.repartition(parts, "ticker").groupBy("ticker").applyInPandas(test, schema)


def moments() -> dict[str, Column]:
    """Aggregates for the count, means, variances and covariances of (ret, hl_ratio, vol)."""
    columns = {"x": F.col("ret"), "y": F.col("hl_ratio"), "z": F.col("vol")}
    found = {"_n": F.count(F.lit(1))} | {f"_m{name}": F.avg(c) for name, c in columns.items()}
    for a, b in ("xx", "yy", "zz", "xy", "xz", "yz"):
        found[f"_s{a}{b}"] = F.var_samp(columns[a]) if a == b else F.covar_samp(columns[a], columns[b])
    return found


def with_inverse(stats: DataFrame) -> DataFrame:
    """Add the inverse of the 3x3 sample covariance by cofactors; NULL when singular."""
    a, b, c = F.col("_sxx"), F.col("_sxy"), F.col("_sxz")
    d, e, f = F.col("_syy"), F.col("_syz"), F.col("_szz")
    cof = {
        "_ixx": d * f - e * e,
        "_ixy": c * e - b * f,
        "_ixz": b * e - c * d,
        "_iyy": a * f - c * c,
        "_iyz": b * c - a * e,
        "_izz": a * d - b * b,
    }
    det = a * cof["_ixx"] + b * cof["_ixy"] + c * cof["_ixz"]
    scale = a * d * f
    regular = (F.col("_n") > 3) & (scale > 0) & (det / scale > SINGULAR_TOL)
    out = stats.withColumn("_det", det).withColumn("_regular", regular)
    for name, expr in cof.items():
        out = out.withColumn(name, F.when(F.col("_regular"), expr / F.col("_det")))
    return out


def squared_distance() -> Column:
    """The squared Mahalanobis distance of a row from the means beside it; null if the covariance is singular."""
    dx, dy, dz = F.col("ret") - F.col("_mx"), F.col("hl_ratio") - F.col("_my"), F.col("vol") - F.col("_mz")
    return (
        F.col("_ixx") * dx * dx
        + F.col("_iyy") * dy * dy
        + F.col("_izz") * dz * dz
        + 2 * (F.col("_ixy") * dx * dy + F.col("_ixz") * dx * dz + F.col("_iyz") * dy * dz)
    )


def mahalanobis(bars: DataFrame, threshold: float = CHI2_3_99) -> DataFrame:
    """Squared Mahalanobis distance of each bar's (ret, hl_ratio, volume) from its ticker's mean.

    The moments are whole-partition window aggregates on the ticker partitioning that the return window already made:
    no further exchange and no second pass.
    """
    whole = Window.partitionBy("ticker")
    vectors = bar_vectors(bars)
    found = with_inverse(vectors.select("*", *[c.over(whole).alias(name) for name, c in moments().items()])).withColumn("d2", squared_distance())
    return found.select("ticker", "time_stamp", "d2", F.coalesce(F.col("d2") > threshold, F.lit(False)).alias("is_anomaly"))
