"""Detectors against brute-force computations on small hand-built inputs and the stored tables."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from barwatch.functions.distributions import grubbs_critical, t_quantile_upper
from barwatch.operators.detectors.quantiles import exact_quantiles
from barwatch.plans import detectors


def test_t_quantiles_match_published_values():
    assert t_quantile_upper(0.025, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert t_quantile_upper(0.01, 1) == pytest.approx(31.820515953773935, rel=1e-9)
    assert t_quantile_upper(0.005, 5) == pytest.approx(4.032142983557536, rel=1e-9)
    assert grubbs_critical(10) == pytest.approx(2.2900, abs=1e-4)
    assert grubbs_critical(3) == pytest.approx(1.1543, abs=1e-4)


def test_exact_quantiles_with_ties_nulls_and_tiny_groups(spark):
    rng = np.random.default_rng(7)
    rows = [("one", 3.0), ("nul", None), ("nul", 2.0), ("tie", 1.0), ("tie", 1.0), ("tie", 1.0), ("tie", 5.0)]
    rows += [("big", float(v)) for v in rng.normal(size=3000).round(2)]
    rows += [("big", None)] * 5
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q0, r.q1) for r in exact_quantiles(df, ["g"], "v", [0.25, 0.75], accuracy=100).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf.groupby("g"):
        n, q0, q1 = got[g]
        assert n == len(part)
        assert q0 == pytest.approx(np.percentile(part.v, 25), rel=1e-12, abs=1e-12)
        assert q1 == pytest.approx(np.percentile(part.v, 75), rel=1e-12, abs=1e-12)
    assert set(got) == set(pdf.g)


def _returns(bars: pd.DataFrame) -> pd.DataFrame:
    dup = bars.drop_duplicates()
    counts = dup.groupby(["ticker", "time_stamp"]).size()
    single = counts[counts == 1].index
    dup = dup.set_index(["ticker", "time_stamp"]).loc[single].reset_index().sort_values(["ticker", "time_stamp"])
    prev = dup.groupby("ticker")["close"].shift()
    dup["ret"] = np.where(prev == 0, np.nan, (dup["close"] - prev) / prev)
    return dup.dropna(subset=["ret"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_grubbs_matches_brute_force(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    bars = spark.read.parquet(f"{root}/ohlc_table.parquet").toPandas()
    rets = _returns(bars)
    got = {r.ticker: r for r in detectors.grubbs_outliers(spark, root).collect()}
    expected = 0
    for ticker, part in rets.groupby("ticker"):
        x = part["ret"].to_numpy()
        n = len(x)
        if n < 3:
            assert ticker not in got
            continue
        expected += 1
        r = got[ticker]
        s = x.std(ddof=1)
        dev = np.abs(x - x.mean())
        assert r.n == n
        assert r.g_critical == pytest.approx(grubbs_critical(n), rel=1e-12)
        if s == 0:
            assert r.g is None and r.is_outlier is False
            continue
        assert r.g == pytest.approx(dev.max() / s, rel=1e-9)
        at = part["time_stamp"].to_numpy()[np.flatnonzero(dev >= dev.max() * (1 - 1e-12))]
        assert pd.Timestamp(r.outlier_time) in {pd.Timestamp(t) for t in at}
        assert r.is_outlier == (r.g > r.g_critical)
    assert len(got) == expected


def test_price_fences_are_within_rank_tolerance(spark, root):
    ticks = spark.read.parquet(f"{root}/ticks.parquet").select("tick_id", "ticker", "price").toPandas()
    trades = ticks.drop_duplicates("tick_id")
    got = {r.ticker: r for r in detectors.iqr_fences_approx(spark, root).collect()}
    assert set(got) == set(trades.ticker)
    for ticker, part in trades.groupby("ticker"):
        prices = np.sort(part.price.to_numpy())
        n = len(prices)
        r = got[ticker]
        assert r.n_trades == n
        assert r.q1 <= r.q3
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            lo = np.searchsorted(prices, q, "left") + 1
            hi = np.searchsorted(prices, q, "right")
            assert hi >= lo, "quantile is not a trade price"
            best = min(abs(rank - p * n) for rank in (lo, hi, min(max(round(p * n), lo), hi)))
            assert best <= 0.01 * n + 1
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))
        assert r.upper_fence == pytest.approx(r.q3 + 1.5 * (r.q3 - r.q1))


def test_drift_on_hand_built_week(spark):
    from barwatch.operators.detectors.drift import emd_drift, ks_drift

    start = datetime(2026, 3, 2)
    rows = []
    close = 100.0
    # Made-up bars: a calm week, then a day whose moves are ten times larger.
    for h in range(8 * 24):
        t = start + timedelta(hours=h)
        step = (0.001 if h < 7 * 24 else 0.01) * (1 if h % 2 else -1) * (1 + (h % 5) / 10)
        close = close * (1 + step)
        rows.append(("ODD", t, close, close, close, close, 1, 10, close))
    bars = spark.createDataFrame(
        rows, "ticker string, time_stamp timestamp, open double, close double, high double, low double, "
        "number_transactions bigint, volume bigint, volume_weighted_avg double"
    )
    last = {r.day: r for r in ks_drift(bars).collect()}
    day8 = (start + timedelta(days=7)).date()
    assert last[day8].distance > last[day8].critical and last[day8].is_drift
    emd = {r.day: r for r in emd_drift(bars).collect()}
    assert emd[day8].distance > 0.005
    assert math.isfinite(emd[day8].distance)


def test_mahalanobis_matches_reference_sql_on_odd_rows(spark):
    import os

    from compare import compare, duck
    from barwatch.plans import detectors_sql

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    compare(detectors.mahalanobis(spark, root), duck(root), detectors_sql.MAHALANOBIS_SQL)
