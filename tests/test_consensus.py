"""Several outliers per ticker against a plain loop, and the joint verdict of all detectors."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir
from barwatch.functions.distributions import t_quantile_upper
from barwatch.operators.detectors import stored
from barwatch.operators.detectors.consensus import ORDER
from barwatch.operators.detectors.outliers import hidden_outliers_of
from barwatch.plans import detectors


def plain(values):
    left, steps, last = dict(enumerate(values)), [], 0
    for step in range(1, len(values) // 10 + 1):
        x = np.array(list(left.values()))
        if x.std(ddof=1) == 0:
            break
        far = max(left, key=lambda i: (abs(left[i] - x.mean()), -i))
        m = len(x)
        t = t_quantile_upper(0.05 / (2 * m), m - 2)
        steps.append(far)
        if abs(left.pop(far) - x.mean()) / x.std(ddof=1) > (m - 1) * t / np.sqrt(m * (m - 2 + t * t)):
            last = step
    return steps[:last]


def test_outliers_that_hide_each_other_are_found():
    rng = np.random.default_rng(5)
    values = rng.normal(size=60)
    values[[7, 31]] = 6.0, 6.1  # each raises the deviation that the other is measured by
    times = pd.date_range("2026-03-02", periods=60, freq="h").to_numpy()
    shuffled = rng.permutation(60)
    got = hidden_outliers_of(times[shuffled], values[shuffled])
    assert got["time_stamp"].tolist() == pd.Series(times[plain(values)]).tolist()
    assert {7, 31} <= set(plain(values))
    assert hidden_outliers_of(times[:9], values[:9]).empty and hidden_outliers_of(times, np.zeros(60)).empty


def test_consensus_holds_each_detector_s_verdicts(spark):
    root = data_dir("sf0.001")
    got = detectors.detector_consensus(spark, root).cache()
    assert got.columns == ["ticker", "time_stamp", *ORDER, "votes"]
    assert got.count() == detectors.stored_bars(spark, root).count()
    for name in ("mahalanobis", "iqr_outliers", "ema_deviation"):
        expected = getattr(detectors, name)(spark, root).filter("is_anomaly").select("ticker", "time_stamp")
        assert sorted(map(tuple, got.filter(name).select("ticker", "time_stamp").collect())) == sorted(map(tuple, expected.collect()))
    days = {(r.ticker, r.day) for r in detectors.ks_drift(spark, root).filter("is_drift").collect()}
    assert {(r.ticker, r.time_stamp.date()) for r in got.filter("ks_drift").collect()} == days
    assert got.filter(F.col("votes") != sum(F.col(n).cast("int") for n in ORDER)).isEmpty()


def test_later_bars_never_change_stored_models_or_scores(spark, tmp_path):
    rng = np.random.default_rng(9)
    times = pd.date_range("2026-03-02", periods=24 * 21, freq="h")
    made_up = pd.DataFrame({"ticker": "A", "time_stamp": times, "ret": rng.normal(size=len(times)), "hl_ratio": rng.random(len(times)), "vol": rng.random(len(times)) * 100})
    few = made_up[:49].assign(ticker="B")  # too few before the first Monday that could have a model
    late = made_up[(times >= "2026-03-10")][:5].assign(ticker="B")
    found = []
    for name, rows in (("all", pd.concat([made_up, few, late])), ("two_weeks", made_up[times < "2026-03-16"])):
        folder, vectors = f"{tmp_path}/{name}", spark.createDataFrame(rows)
        stored.fit_models(vectors, folder)
        scored = stored.score_with_models(spark, vectors, folder).toPandas().sort_values("time_stamp", ignore_index=True)
        found.append(scored)
    assert set(found[0]["ticker"]) == {"A"} and len(found[0]) == 24 * 14
    pd.testing.assert_frame_equal(found[0][: len(found[1])], found[1])
    first = made_up[times < "2026-03-09"][["ret", "hl_ratio", "vol"]].to_numpy()
    away = made_up.loc[times == "2026-03-09 05:00", ["ret", "hl_ratio", "vol"]].to_numpy()[0] - first.mean(0)
    assert np.isclose(found[0]["d2"][5], away @ np.linalg.inv(np.cov(first.T)) @ away)
