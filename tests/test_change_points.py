"""Local outlier factor and ICSS change points against brute-force computations."""

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from compare import compare, duck
from barwatch.operators.detectors.breaks import icss_breaks
from barwatch.operators.detectors.density import lof_scores
from barwatch.plans import detectors, detectors_sql


def _slow_lof(x, k):
    n = len(x)
    d = [[math.dist(x[i], x[j]) for j in range(n)] for i in range(n)]
    nbrs = [sorted((j for j in range(n) if j != i), key=lambda j: (d[i][j], j))[:k] for i in range(n)]
    kdist = [d[i][nbrs[i][-1]] for i in range(n)]
    lrd = [1 / (sum(max(kdist[o], d[p][o]) for o in nbrs[p]) / k + 1e-10) for p in range(n)]
    return [sum(lrd[o] for o in nbrs[p]) / k / lrd[p] for p in range(n)]


def test_lof_with_ties_and_duplicates():
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(30, 3)), np.zeros((4, 3)), [[9.0, 9.0, 9.0]], np.ones((3, 3))])
    got = lof_scores(x, 5)
    want = _slow_lof(x.tolist(), 5)
    assert got == pytest.approx(want, rel=1e-9)
    assert got[34] > 1.5
    assert np.isnan(lof_scores(x[:5], 5)).all()


def test_lof_matches_reference_sql_on_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    compare(detectors.local_outlier_factor(spark, root), duck(root), detectors_sql.LOCAL_OUTLIER_FACTOR_SQL)


def _slow_test(x):
    t = len(x)
    total = sum(v * v for v in x)
    if t == 0 or total == 0:
        return None
    best, at, run = -1.0, 0, 0.0
    for k in range(1, t + 1):
        run += x[k - 1] ** 2
        dk = abs(run / total - k / t)
        if dk > best:
            best, at = dk, k - 1
    return at, math.sqrt(t / 2) * best


def _slow_icss(x, critical=1.358, rounds=20):
    found = {}

    def split(lo, hi):
        r = _slow_test(x[lo:hi])
        if r and r[1] > critical:
            found[lo + r[0]] = r[1]
            split(lo, lo + r[0] + 1)
            split(lo + r[0] + 1, hi)

    split(0, len(x))
    b = sorted(found)
    for _ in range(rounds):
        old, j = list(b), 0
        while j < len(b):
            lo = b[j - 1] + 1 if j else 0
            hi = b[j + 1] + 1 if j + 1 < len(b) else len(x)
            r = _slow_test(x[lo:hi])
            if r and r[1] > critical:
                b[j] = lo + r[0]
                found[b[j]] = r[1]
                j += 1
            else:
                b.pop(j)
        if b == old:
            break
    return [(i, found[i]) for i in b]


def _bars_from_returns(spark, series):
    rows = []
    start = datetime(2026, 1, 5)
    for ticker, rets in series.items():
        close = 100.0
        rows.append((ticker, start, close, close, close, close, 10.0, close))
        for i, r in enumerate(rets, 1):
            close = float(close * (1 + r))
            rows.append((ticker, start + timedelta(hours=i), close, close, close, close, 10.0, close))
    schema = "ticker string, time_stamp timestamp, open double, high double, low double, close double, volume double, volume_weighted_avg double"
    return spark.createDataFrame(rows, schema)


def test_icss_finds_a_variance_change(spark):
    rng = np.random.default_rng(11)
    calm = list(rng.normal(0, 0.001, 300)) + list(rng.normal(0, 0.01, 300))
    flat = [0.0] * 50
    got = {(r.ticker, r.break_time): r.stat for r in icss_breaks(_bars_from_returns(spark, {"A": calm, "F": flat})).collect()}
    assert not [k for k in got if k[0] == "F"]
    times = sorted(t for tk, t in got if tk == "A")
    assert any(abs((t - datetime(2026, 1, 5)).total_seconds() / 3600 - 300) <= 10 for t in times)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_icss_matches_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    bars = detectors.stored_bars(spark, root)
    from barwatch.operators.detectors.inputs import bar_returns

    rets = bar_returns(bars).toPandas().sort_values(["ticker", "time_stamp"])
    got = {(r.ticker, r.break_time): r.stat for r in detectors.icss_breaks(spark, root).collect()}
    want = {}
    for ticker, part in rets.groupby("ticker"):
        times = list(part["time_stamp"])
        for i, stat in _slow_icss(list(part["ret"])):
            want[(ticker, times[i].to_pydatetime())] = stat
    assert set(got) == set(want)
    for key, stat in want.items():
        assert got[key] == pytest.approx(stat, rel=1e-9)
