"""Learned detectors: held-out accuracy on planted outliers, and exact re-scoring of fitted models."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from barwatch.operators.detectors import forest
from barwatch.plans.analytics import stored_bars


def _vectors(spark, seed=5, n=600, planted=6):
    """Made-up bar vectors: one calm ticker with a few planted extreme bars, and a ticker of one bar."""
    rng = np.random.default_rng(seed)
    start = datetime(2026, 2, 2)
    rows = []
    for i in range(n):
        rows.append(("CALM", start + timedelta(hours=i), float(rng.normal(0, 0.004)), float(rng.normal(0.01, 0.002)), float(rng.normal(1000, 80))))
    odd = {}
    for j in range(planted):
        t = start + timedelta(hours=n + j)
        odd[t] = True
        rows.append(("CALM", t, 0.08 * (1 if j % 2 else -1), 0.09, 9000.0))
    rows.append(("ONE", start, 0.001, 0.01, 500.0))
    return spark.createDataFrame(rows, "ticker string, time_stamp timestamp, ret double, hl_ratio double, vol double"), odd


def test_isolation_forest_finds_planted_outliers(spark):
    vectors, odd = _vectors(spark)
    got = forest.isolation_scores(vectors).toPandas()
    assert len(got) == vectors.count()
    calm = got[got.ticker == "CALM"]
    planted = calm[calm.time_stamp.isin(list(odd))]
    normal = calm[~calm.time_stamp.isin(list(odd))]
    assert planted.is_anomaly.all()
    assert planted.score.min() > normal.score.quantile(0.99)
    assert normal.is_anomaly.mean() < 0.02
    one = got[got.ticker == "ONE"]
    assert one.score.isna().all() and not one.is_anomaly.any()


def test_isolation_forest_is_deterministic_and_rescores_exactly(spark):
    vectors, _ = _vectors(spark, seed=9, n=900)
    a = forest.isolation_scores(vectors, trees=20, sample=64).toPandas().sort_values(["ticker", "time_stamp"])
    b = forest.isolation_scores(vectors, trees=20, sample=64).toPandas().sort_values(["ticker", "time_stamp"])
    assert a.score.fillna(-1).tolist() == b.score.fillna(-1).tolist()

    samples = forest.training_samples(vectors.filter("ticker = 'CALM'"), trees=20, sample=64)
    sizes = samples.groupBy("tree").count().toPandas()
    assert len(sizes) == 20 and (sizes["count"] == 64).all()
    nodes = forest.fit_forest(samples).toPandas()
    x = vectors.filter("ticker = 'CALM'").toPandas().sort_values("time_stamp")
    pts = x[["ret", "hl_ratio", "vol"]].to_numpy()
    want = []
    for p in pts:
        total = 0.0
        for _, t in nodes.groupby("tree"):
            t = t.set_index("node")
            node, depth = 0, 0
            while t.at[node, "feature"] >= 0:
                f = t.at[node, "feature"]
                node = t.at[node, "left"] if p[f] < t.at[node, "split"] else t.at[node, "right"]
                depth += 1
            total += depth + float(forest.average_path(t.at[node, "size"]))
        want.append(total / 20)
    calm = a[a.ticker == "CALM"]
    assert calm.path_length.to_numpy() == pytest.approx(np.array(want), rel=1e-12)
    assert calm.score.to_numpy() == pytest.approx(2.0 ** (-np.array(want) / float(forest.average_path(64))), rel=1e-12)


def _standardized(vectors):
    from pyspark.sql import functions as F

    stats = vectors.groupBy("ticker").agg(
        *[f(c).alias(f"{n}_{c}") for c in ("ret", "hl_ratio", "vol") for n, f in (("m", F.avg), ("s", F.stddev_samp))]
    )
    j = vectors.join(stats, "ticker")
    return j.select(
        "ticker",
        "time_stamp",
        *[F.coalesce((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}"), F.lit(0.0)).alias(f"z_{c}") for c in ("ret", "hl_ratio", "vol")],
    )


def test_one_class_svm_bounds_normal_bars_and_flags_planted_ones(spark):
    from barwatch.operators.detectors import boundary

    vectors, odd = _vectors(spark, seed=21, n=800)
    z = _standardized(vectors.filter("ticker = 'CALM'"))
    got = boundary.boundary_scores(z).toPandas()
    planted = got[got.time_stamp.isin(list(odd))]
    normal = got[~got.time_stamp.isin(list(odd))]
    assert planted.is_anomaly.all()
    assert normal.is_anomaly.mean() < 0.12

    model = boundary.fit_models(z).collect()[0]
    pdf = z.toPandas().set_index("time_stamp").loc[got.time_stamp]
    phi = boundary.fourier_features(pdf[boundary.Z].to_numpy(), boundary.fourier_basis())
    assert got.decision.to_numpy() == pytest.approx(phi @ np.array(model.w) - model.rho, rel=1e-9, abs=1e-12)


def test_one_class_svm_is_fitted_on_all_bars(spark):
    from barwatch.operators.detectors import boundary

    values = np.random.default_rng(9).normal(size=(3000, 3)).tolist()
    z = spark.createDataFrame([("LONG", i, *v) for i, v in enumerate(values)], ["ticker", "time_stamp", *boundary.Z])
    assert boundary.fit_models(z).first().n_train == 3000


def test_structural_filter_matches_dense_gaussian_conditioning():
    from barwatch.operators.detectors import structural as S

    rng = np.random.default_rng(4)
    season = 4
    steps = np.array([0, 1, 2, 3, 5, 6, 7, 8, 9, 12, 13, 14, 15, 16, 17, 18, 20, 21, 22, 23])
    y = 3.0 + 0.01 * steps + 0.02 * np.sin(steps) + rng.normal(0, 0.01, len(steps))
    x = np.log1p(rng.uniform(100, 1000, len(steps)))
    var = np.array([[1e-4, 2e-5, 1e-7, 3e-6]])
    got_mean, got_var = S.one_step_forecasts(steps, y, x, var, season)

    tmat = S.transition(season)
    m = tmat.shape[0]
    a0 = np.zeros(m)
    a0[0] = y[0]
    p0 = np.diag([S.PRIOR_LEVEL, S.PRIOR_SLOPE] + [S.PRIOR_SEASON] * (season - 1) + [S.PRIOR_BETA])
    q = np.zeros((m, m))
    q[0, 0], q[1, 1], q[2, 2] = var[0, 1], var[0, 2], var[0, 3]
    horizon = int(steps[-1])
    n = len(y)
    size = m + horizon * m + n
    cov = np.zeros((size, size))
    cov[:m, :m] = p0
    for j in range(horizon):
        cov[m + j * m : m + (j + 1) * m, m + j * m : m + (j + 1) * m] = q
    cov[m + horizon * m :, m + horizon * m :] = np.eye(n) * var[0, 0]
    load = np.zeros((n, size))
    for i, s in enumerate(steps):
        zrow = np.zeros(m)
        zrow[0] = zrow[2] = 1.0
        zrow[-1] = x[i]
        load[i, :m] = zrow @ np.linalg.matrix_power(tmat, int(s))
        for j in range(int(s)):
            load[i, m + j * m : m + (j + 1) * m] = zrow @ np.linalg.matrix_power(tmat, int(s) - 1 - j)
        load[i, m + horizon * m + i] = 1.0
    mu = load[:, :m] @ a0
    sig = load @ cov @ load.T
    for i in range(n):
        if i == 0:
            want_mean, want_var = mu[0], sig[0, 0]
        else:
            gain = np.linalg.solve(sig[:i, :i], sig[:i, i])
            want_mean = mu[i] + gain @ (y[:i] - mu[:i])
            want_var = sig[i, i] - gain @ sig[:i, i]
        assert got_mean[i] == pytest.approx(want_mean, rel=1e-9, abs=1e-10)
        assert got_var[i] == pytest.approx(want_var, rel=1e-6)


def test_structural_surprise_flags_a_planted_jump(spark):
    from barwatch.operators.detectors import structural as S

    rng = np.random.default_rng(8)
    start = datetime(2026, 3, 2)
    rows, close = [], 50.0
    for i in range(24 * 8):
        if i == 150:
            close *= 1.25
        close = float(close * np.exp(rng.normal(0, 0.002) + 0.003 * np.sin(2 * np.pi * i / 24)))
        rows.append(("JMP", start + timedelta(hours=i), close, float(rng.uniform(500, 900))))
    rows.append(("JMP", start + timedelta(hours=500), None, 10.0))  # a bar with a missing close
    bars = spark.createDataFrame(rows, "ticker string, time_stamp timestamp, close double, volume double")
    got = S.bsts_anomalies(bars).toPandas().sort_values("time_stamp")
    assert len(got) == 24 * 8
    assert got.surprise.iloc[: 2 * 24].isna().all()
    flagged = set(got.loc[got.is_anomaly, "time_stamp"])
    assert start + timedelta(hours=150) in flagged
    assert len(flagged) <= 6


def test_grown_trees_partition_their_samples():
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(300, 3)), np.ones((40, 3))])
    tree = np.repeat(np.arange(4), 85)
    x[:10, 1] = 5.0  # a feature constant inside some nodes
    nodes = forest.grow_forest(x, tree, np.random.default_rng(1))
    for t, n in nodes.groupby("tree"):
        n = n.set_index("node")
        assert n.at[0, "size"] == 85
        inner = n[n.feature >= 0]
        for node, r in inner.iterrows():
            assert n.at[r.left, "size"] + n.at[r.right, "size"] == r["size"]
            assert n.at[r.left, "size"] > 0 and n.at[r.right, "size"] > 0
        depth = {0: 0}
        for node, r in inner.sort_index().iterrows():
            depth[r.left] = depth[r.right] = depth[node] + 1
        assert max(depth.values()) <= 7
        rows = x[tree == t]
        for p in rows:
            node = 0
            while n.at[node, "feature"] >= 0:
                node = n.at[node, "left"] if p[n.at[node, "feature"]] < n.at[node, "split"] else n.at[node, "right"]
        leaves = n[n.feature < 0]
        assert leaves["size"].sum() == 85


def test_forests_stay_in_the_task_that_grows_them(spark, root):
    scores = forest.isolation_forest(stored_bars(spark, root))
    assert "FlatMapGroupsInPandas" not in scores._jdf.queryExecution().optimizedPlan().toString()
