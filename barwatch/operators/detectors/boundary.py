"""One-class SVM of bar vectors with an RBF kernel, fitted per ticker.

The kernel exp(-gamma * |x - y|^2) is approximated by ``features`` random
Fourier features phi(x) = sqrt(2 / D) * cos(W x + b), with W and b drawn once
from the seed and shared by every ticker. In that space the one-class SVM is
linear: minimise 0.5 |w|^2 - rho + 1 / (nu * m) * sum(max(0, rho - w . phi(x_i))).

* Features are z-scored per ticker by window aggregates on the ticker partitioning.
* Each ticker trains on all its bars. They are one group, which the hourly
  spacing of bars keeps small: 20 years have some 175,000.
* The fit (full-batch subgradient descent, best iterate kept) runs per ticker
  in ``applyInPandas`` and returns one row: w and rho.
* The model rows are checkpointed to the shared checkpoint folder, so the
  fit runs once and a lost executor does not refit.
* Scoring stays in the JVM: the per-ticker row is joined on, and the decision
  value is an ``aggregate`` over the feature index with W and b as literals.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.operators.detectors.density import standardized_vectors
from barwatch.operators.detectors.inputs import VECTOR
from barwatch.session import checkpoint_root

NU = 0.05
SEED = 42
FEATURES = 100
# Kernel width for three z-scored features.
GAMMA = 1.0 / len(VECTOR)
ITERATIONS = 600
STEP = 0.5

Z = [f"z_{c}" for c in VECTOR]
MODEL_SCHEMA = "ticker string, w array<double>, rho double, n_train int"


def fourier_basis(seed: int = SEED, features: int = FEATURES, gamma: float = GAMMA) -> tuple[np.ndarray, np.ndarray]:
    """(W, b): W is features x 3 with N(0, 2 gamma) entries, b is uniform on [0, 2 pi)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(features, len(VECTOR)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=features)
    return w, b


def fourier_features(x: np.ndarray, basis: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    w, b = basis
    return math.sqrt(2.0 / len(b)) * np.cos(x @ w.T + b)


def fit_boundary(phi: np.ndarray, nu: float = NU, iterations: int = ITERATIONS, step: float = STEP) -> tuple[np.ndarray, float]:
    """(w, rho) minimising the linear one-class SVM objective over rows of ``phi``."""
    m, d = phi.shape
    c = 1.0 / (nu * m)
    w = phi.mean(axis=0)
    rho = float(np.quantile(phi @ w, nu))

    def objective(w, rho):
        return 0.5 * w @ w - rho + c * np.maximum(0.0, rho - phi @ w).sum()

    best = (objective(w, rho), w.copy(), rho)
    for t in range(1, iterations + 1):
        viol = (phi @ w) < rho
        gw = w - c * phi[viol].sum(axis=0)
        gr = -1.0 + c * viol.sum()
        eta = step / math.sqrt(t)
        w = w - eta * gw
        rho = rho - eta * gr
        f = objective(w, rho)
        if f < best[0]:
            best = (f, w.copy(), rho)
    return best[1], best[2]


def _fit(group: pd.DataFrame, nu: float, basis) -> pd.DataFrame:
    x = group.sort_values("time_stamp")[Z].to_numpy(dtype=np.float64)
    w, rho = fit_boundary(fourier_features(x, basis), nu)
    return pd.DataFrame({"ticker": [group["ticker"].iloc[0]], "w": [w.tolist()], "rho": [rho], "n_train": [len(x)]})


def fit_models(z: DataFrame, nu: float = NU, seed: int = SEED) -> DataFrame:
    """One row per ticker: the weights w over the Fourier features and the offset rho."""
    basis = fourier_basis(seed)
    rows = z.select("ticker", "time_stamp", *Z).repartition(int(z.sparkSession.conf.get("spark.sql.shuffle.partitions")), "ticker")
    return rows.groupBy("ticker").applyInPandas(lambda g: _fit(g, nu, basis), MODEL_SCHEMA)


def decision_column(basis) -> F.Column:
    """w . phi(z) - rho as a JVM expression over columns z_*, w and rho."""
    wmat, b = basis
    scale = math.sqrt(2.0 / len(b))
    cols = [F.array(*[F.lit(float(v)) for v in wmat[:, i]]) for i in range(wmat.shape[1])]
    bias = F.array(*[F.lit(float(v)) for v in b])
    zc = [F.col(c) for c in Z]

    def term(acc, j):
        arg = bias[j] + cols[0][j] * zc[0] + cols[1][j] * zc[1] + cols[2][j] * zc[2]
        return acc + F.col("w")[j] * F.cos(arg)

    total = F.aggregate(F.sequence(F.lit(0), F.lit(len(b) - 1)), F.lit(0.0), term)
    return F.lit(scale) * total - F.col("rho")


def one_class_svm(bars: DataFrame, nu: float = NU, seed: int = SEED) -> DataFrame:
    """One row per bar with complete features: the decision value and whether it falls outside the boundary."""
    return boundary_scores(standardized_vectors(bars), nu, seed)


def boundary_scores(z: DataFrame, nu: float = NU, seed: int = SEED) -> DataFrame:
    """Fit per ticker on (ticker, time_stamp, z_ret, z_hl_ratio, z_vol) rows and score every row."""
    checkpoint_root(z.sparkSession)
    # One small row per ticker, written once so the size check and the join do not refit.
    models = fit_models(z, nu, seed).select("ticker", "w", "rho").checkpoint(eager=True)
    scored = z.join(models, "ticker")
    decision = decision_column(fourier_basis(seed))
    return scored.select("ticker", "time_stamp", decision.alias("decision")).withColumn(
        "is_anomaly", F.col("decision") < 0
    )
