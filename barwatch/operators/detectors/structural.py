"""Bayesian structural time-series surprises of hourly log closes, per ticker.

Model, per ticker, on a regular hourly grid from its first to its last bar:

    y_t = level_t + season_t + beta * ln(1 + volume_t) + eps_t
    level_{t+1} = level_t + slope_t + eta_level
    slope_{t+1} = slope_t + eta_slope
    season_{t+1} = -(season_t + ... + season_{t-S+2}) + eta_season    (S = 24)

with Gaussian priors on the initial state and on beta. The noise variances
are not fixed: a small grid of variance settings, scaled by the variance of
the ticker's hourly log-close changes, is filtered side by side, and the
one-step forecast is their mixture weighted by each setting's marginal
likelihood of the bars before it. Hours without a bar are predict-only steps.
A bar's surprise is its standardized one-step error; bars after the first
two seasons are flagged when it exceeds the threshold in absolute value.
This keeps the state-space core of Scott and Varian's model and replaces
their MCMC and spike-and-slab regressor selection with the exact
Gaussian filter over the variance grid.

The filter is sequential in time, so each ticker is one ``applyInPandas``
group carrying (time_stamp, ln close, ln(1 + volume)). The bar table is keyed
by ticker and hour, which bounds a group at about 8,800 bars per year of
history.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = 24
THRESHOLD = 3.0
HOUR_MICROS = 3_600_000_000
# Variance grid, as multiples of the variance of hourly log-close changes:
# observation, level, slope and season noise.
OBS_GRID = (0.1, 1.0)
LEVEL_GRID = (0.1, 1.0)
SLOPE_GRID = (1e-4,)
SEASON_GRID = (1e-3, 1e-2)
# Prior variances of the initial level, slope, seasonal effects and beta.
PRIOR_LEVEL = 1.0
PRIOR_SLOPE = 1e-4
PRIOR_SEASON = 1e-2
PRIOR_BETA = 1e-2

OUT_SCHEMA = (
    "ticker string, time_stamp timestamp, log_close double, forecast double, "
    "forecast_sd double, surprise double, is_anomaly boolean"
)


def transition(season: int) -> np.ndarray:
    """State order: level, slope, season_t .. season_{t-S+2}, beta."""
    m = 2 + (season - 1) + 1
    t = np.zeros((m, m))
    t[0, 0] = t[0, 1] = t[1, 1] = 1.0
    s0 = 2
    t[s0, s0 : s0 + season - 1] = -1.0
    for i in range(1, season - 1):
        t[s0 + i, s0 + i - 1] = 1.0
    t[m - 1, m - 1] = 1.0
    return t


def variance_grid(scale: float) -> np.ndarray:
    """Rows of (obs, level, slope, season) noise variances."""
    combos = itertools.product(OBS_GRID, LEVEL_GRID, SLOPE_GRID, SEASON_GRID)
    return np.array([[o, l, s, z] for o, l, s, z in combos]) * scale


def one_step_forecasts(
    steps: np.ndarray, y: np.ndarray, x: np.ndarray, grid: np.ndarray, season: int = SEASON
) -> tuple[np.ndarray, np.ndarray]:
    """Mixture one-step forecast mean and variance of each observation.

    ``steps`` are the hour indices of the observations (increasing, from 0),
    ``y`` the log closes and ``x`` the regressor. ``grid`` has one row of
    (obs, level, slope, season) variances per setting; the settings share the
    prior and are weighted by their likelihood of the earlier observations.
    """
    tmat = transition(season)
    m = tmat.shape[0]
    g = len(grid)
    a = np.zeros((g, m))
    a[:, 0] = y[0]
    p0 = np.diag([PRIOR_LEVEL, PRIOR_SLOPE] + [PRIOR_SEASON] * (season - 1) + [PRIOR_BETA])
    p = np.repeat(p0[None], g, axis=0)
    q = np.zeros((g, m, m))
    q[:, 0, 0], q[:, 1, 1], q[:, 2, 2] = grid[:, 1], grid[:, 2], grid[:, 3]
    h = grid[:, 0]
    loglik = np.zeros(g)
    mean = np.empty(len(y))
    var = np.empty(len(y))
    z = np.zeros(m)
    z[0] = z[2] = 1.0
    at = 0
    for i in range(len(y)):
        while at < steps[i]:
            a = a @ tmat.T
            p = tmat @ p @ tmat.T + q
            at += 1
        z[m - 1] = x[i]
        f = a @ z
        pz = p @ z
        fv = pz @ z + h
        w = np.exp(loglik - loglik.max())
        w /= w.sum()
        mu = float(w @ f)
        mean[i] = mu
        var[i] = float(w @ (fv + f * f)) - mu * mu
        v = y[i] - f
        loglik += -0.5 * (np.log(2.0 * math.pi * fv) + v * v / fv)
        k = pz / fv[:, None]
        a = a + k * v[:, None]
        p = p - np.einsum("gi,gj->gij", k, pz)
    return mean, var


def _surprises(series: pd.DataFrame, season: int, threshold: float) -> pd.DataFrame:
    series = series.sort_values("time_stamp", kind="stable")
    y = series["log_close"].to_numpy(dtype=np.float64)
    x = series["log_volume"].to_numpy(dtype=np.float64)
    micros = series["_us"].to_numpy(dtype=np.int64)
    steps = (micros - micros[0]) // HOUR_MICROS
    diffs = np.diff(y)
    scale = float(np.var(diffs)) if len(diffs) > 1 and np.var(diffs) > 0 else 1e-6
    mean, var = one_step_forecasts(steps, y, x, variance_grid(scale), season)
    sd = np.sqrt(np.maximum(var, 0.0))
    surprise = np.where(sd > 0, (y - mean) / np.where(sd > 0, sd, 1.0), np.nan)
    warm = steps >= 2 * season
    surprise = np.where(warm, surprise, np.nan)
    return pd.DataFrame(
        {
            "ticker": series["ticker"].to_numpy(),
            "time_stamp": series["time_stamp"].to_numpy(),
            "log_close": y,
            "forecast": mean,
            "forecast_sd": sd,
            "surprise": pd.Series(surprise).astype(object).where(~np.isnan(surprise), None).to_numpy(),
            "is_anomaly": np.nan_to_num(np.abs(surprise), nan=0.0) > threshold,
        }
    )


def bsts_anomalies(bars: DataFrame, season: int = SEASON, threshold: float = THRESHOLD) -> DataFrame:
    """One row per bar with a positive close and a volume: forecast, surprise and flag."""
    rows = bars.filter((F.col("close") > 0) & F.col("volume").isNotNull() & (F.col("volume") >= 0)).select(
        "ticker",
        "time_stamp",
        F.unix_micros("time_stamp").alias("_us"),
        F.ln("close").alias("log_close"),
        F.log1p(F.col("volume").cast("double")).alias("log_volume"),
    )
    parts = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(parts, "ticker")
        .groupBy("ticker")
        .applyInPandas(lambda s: _surprises(s, season, threshold), OUT_SCHEMA)
    )
