"""Isolation forest of bar vectors, fitted and scored per ticker.

Sampling, fitting and scoring are three distributed steps:

1. Each tree of a ticker trains on the ``sample`` bars with the smallest hash
   of (seed, tree, bar). Every bar draws, per tree, a uniform from that hash and
   is a candidate only below an over-sampling rate of 1.5 * sample / n, so
   a ticker emits about ``trees * 1.5 * sample`` candidate rows whatever its size;
   a window keeps the ``sample`` smallest per (ticker, tree).
2. ``groupBy(ticker).applyInPandas`` grows the ticker's trees, each from its
   own sample (at most ``trees * sample`` rows a group), and emits the nodes.
3. The ticker's bars (three doubles each) come to the same task by ``cogroup``
   and walk down all trees at once with vectorised numpy. Only stored forests
   (at most ``trees * (2 * sample - 1)`` nodes a ticker) are sent to the bars.

All randomness comes from hashes of the seed, tree and key, so a rerun or a
retried task fits the same forest.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwatch.operators.detectors.inputs import VECTOR, bar_vectors

TREES = 100
SAMPLE = 256
SEED = 42
THRESHOLD = 0.6
# Expected candidates per tree, as a multiple of the sample size; at 1.5 a
# tree of a large ticker gets fewer than ``sample`` candidates with odds below 1e-9.
OVERSAMPLE = 1.5
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = "ticker string, tree int, node int, feature int, split double, left int, right int, size int"
SCORE_SCHEMA = "ticker string, time_stamp timestamp, path_length double, score double, is_anomaly boolean"


def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    safe = np.maximum(n, 2.0)
    c = 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe
    return np.where(n > 2, c, np.where(n == 2, 1.0, 0.0))


def _uniform(seed: int, tree, key: list) -> F.Column:
    """A uniform in [0, 1) from the hash of (seed, tree, key columns)."""
    h = F.xxhash64(F.lit(seed), tree, *key)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def training_samples(vectors: DataFrame, trees: int = TREES, sample: int = SAMPLE, seed: int = SEED) -> DataFrame:
    """(ticker, tree, ret, hl_ratio, vol): per tree, the ``sample`` bars of each ticker with the smallest hash."""
    # Bars go to their ticker's task before they are drawn, once each and not once per tree. Counting, drawing,
    # ranking and the fit all keep to that partitioning. Each ticker costs many tree fits in Python for few bytes,
    # so the partition count is fixed, which adaptive execution leaves alone.
    with_n = vectors.repartition(_parts(vectors), "ticker").withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    rate = F.least(F.lit(1.0), OVERSAMPLE * sample / F.col("_n"))
    key = [F.col("ticker"), F.col("time_stamp")]
    cands = with_n.select("ticker", "time_stamp", *VECTOR, "_n", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    cands = cands.withColumn("_u", _uniform(seed, F.col("tree"), key)).filter(F.col("_u") < rate)
    rank = F.row_number().over(Window.partitionBy("ticker", "tree").orderBy("_u", "time_stamp"))
    return cands.withColumn("_r", rank).filter(F.col("_r") <= sample).select("ticker", "tree", *VECTOR)


def grow_forest(x: np.ndarray, tree: np.ndarray, rng: np.random.Generator) -> pd.DataFrame:
    """Isolation trees over rows of ``x``, one per distinct value of ``tree``, grown level by level.

    Every tree's depth limit is ceil(log2(its sample size)). At each level, all
    splittable nodes of all trees draw a feature among those not constant in
    the node and a split uniform between its min and max; rows < split go left.
    Returns node rows (tree, node, feature, split, left, right, size) with node
    0 the root of each tree and feature -1 at leaves.
    """
    trees, row_root = np.unique(tree, return_inverse=True)
    counts = np.bincount(row_root, minlength=len(trees))
    limit = np.maximum(1, np.ceil(np.log2(np.maximum(counts, 2)))).astype(np.int64)
    # A binary tree over m rows with non-empty leaves has at most 2m - 1 nodes.
    capacity = int((2 * counts - 1).clip(min=1).sum())
    node_tree = np.zeros(capacity, dtype=np.int64)
    feature = np.full(capacity, -1, dtype=np.int64)
    split = np.zeros(capacity)
    left = np.full(capacity, -1, dtype=np.int64)
    right = np.full(capacity, -1, dtype=np.int64)
    size = np.zeros(capacity, dtype=np.int64)
    used = len(trees)
    node_tree[:used] = np.arange(len(trees))
    size[:used] = counts
    row_node = row_root.copy()
    frontier = np.arange(len(trees))
    depth = 0
    while len(frontier):
        frontier = frontier[(size[frontier] > 1) & (depth < limit[node_tree[frontier]])]
        if not len(frontier):
            break
        slot = np.full(used, -1)
        slot[frontier] = np.arange(len(frontier))
        rows = np.flatnonzero(slot[row_node] >= 0)
        rs = slot[row_node[rows]]
        order = np.argsort(rs, kind="stable")
        rows, rs = rows[order], rs[order]
        starts = np.flatnonzero(np.r_[True, rs[1:] != rs[:-1]])
        vals = x[rows]
        lo = np.minimum.reduceat(vals, starts, axis=0)
        hi = np.maximum.reduceat(vals, starts, axis=0)
        usable = hi > lo
        n_usable = usable.sum(axis=1)
        pick = np.floor(rng.random(len(frontier)) * np.maximum(n_usable, 1)).astype(np.int64)
        q = np.argmax(np.cumsum(usable, axis=1) > pick[:, None], axis=1)
        idx = np.arange(len(frontier))
        lo_q, hi_q = lo[idx, q], hi[idx, q]
        p = lo_q + (hi_q - lo_q) * rng.random(len(frontier))
        p = np.where(p > lo_q, p, hi_q)
        splits = n_usable > 0
        parents = frontier[splits]
        base = used + 2 * np.arange(len(parents))
        used += 2 * len(parents)
        feature[parents], split[parents] = q[splits], p[splits]
        left[parents], right[parents] = base, base + 1
        node_tree[base] = node_tree[base + 1] = node_tree[parents]
        go_left = vals[np.arange(len(rows)), q[rs]] < p[rs]
        moving = splits[rs]
        target = np.where(go_left, left[frontier][rs], right[frontier][rs])
        row_node[rows[moving]] = target[moving]
        children = np.concatenate([base, base + 1])
        size[children] = np.bincount(row_node, minlength=used)[children]
        frontier = np.sort(children)
        depth += 1
    sl = slice(0, used)
    nodes = pd.DataFrame(
        {
            "tree": trees[node_tree[sl]],
            "feature": feature[sl],
            "split": split[sl],
            "left": left[sl],
            "right": right[sl],
            "size": size[sl],
        }
    )
    nodes["_g"] = np.arange(len(nodes))
    nodes["node"] = nodes.groupby("tree")["_g"].rank(method="first").astype(np.int64) - 1
    local = nodes["node"].to_numpy()
    for side in ("left", "right"):
        g = nodes[side].to_numpy()
        nodes[side] = np.where(g >= 0, local[np.maximum(g, 0)], -1)
    return nodes[["tree", "node", "feature", "split", "left", "right", "size"]]


def _ticker_seed(seed: int, ticker: str) -> int:
    return zlib.crc32(f"{seed}:{ticker}".encode())


def _fit(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    ticker = group["ticker"].iloc[0]
    group = group.sort_values(["tree", *VECTOR], kind="stable")
    x = group[VECTOR].to_numpy(dtype=np.float64)
    out = grow_forest(x, group["tree"].to_numpy(), np.random.default_rng(_ticker_seed(seed, ticker)))
    out.insert(0, "ticker", ticker)
    return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32", "size": "int32"})


def _parts(df: DataFrame) -> int:
    """More partitions than other steps have, as bars are few bytes but cost many tree walks."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fit_forest(samples: DataFrame, seed: int = SEED) -> DataFrame:
    """Node rows of every (ticker, tree): feature, split, children and training size.

    One group per ticker holds its trees' samples, at most ``trees * sample``
    rows. They are not shuffled, as ``training_samples`` has them by ticker.
    """
    return samples.groupBy("ticker").applyInPandas(lambda g: _fit(g, seed), NODE_SCHEMA)


def path_lengths(x: np.ndarray, forest: pd.DataFrame) -> np.ndarray:
    """Mean over the trees of each row's path length, with c(leaf size) added at the leaf."""
    total = np.zeros(len(x))
    trees = forest.groupby("tree")
    for _, t in trees:
        t = t.sort_values("node")
        feature, split = t["feature"].to_numpy(), t["split"].to_numpy()
        left, right, size = t["left"].to_numpy(), t["right"].to_numpy(), t["size"].to_numpy()
        node = np.zeros(len(x), dtype=np.int64)
        depth = np.zeros(len(x))
        active = feature[node] >= 0
        while active.any():
            i = np.flatnonzero(active)
            f = feature[node[i]]
            go_left = x[i, f] < split[node[i]]
            node[i] = np.where(go_left, left[node[i]], right[node[i]])
            depth[i] += 1
            active[i] = feature[node[i]] >= 0
        total += depth + average_path(size[node])
    return total / max(trees.ngroups, 1)


def _score(bars: pd.DataFrame, forest: pd.DataFrame, sample: int, threshold: float) -> pd.DataFrame:
    if bars.empty or forest.empty:
        return pd.DataFrame(columns=["ticker", "time_stamp", "path_length", "score", "is_anomaly"])
    x = bars[VECTOR].to_numpy(dtype=np.float64)
    psi = int(forest.loc[forest["node"] == 0, "size"].max())
    h = path_lengths(x, forest)
    norm = float(average_path(min(psi, sample)))
    # A forest trained on one bar cannot isolate anything: its scores are undefined.
    score = np.power(2.0, -h / norm) if norm > 0 else np.full(len(x), np.nan)
    return pd.DataFrame(
        {
            "ticker": bars["ticker"].to_numpy(),
            "time_stamp": bars["time_stamp"].to_numpy(),
            "path_length": h,
            "score": pd.Series(score).astype(object).where(~np.isnan(score), None).to_numpy(),
            "is_anomaly": np.nan_to_num(score, nan=0.0) > threshold,
        }
    )


def isolation_forest(
    bars: DataFrame, trees: int = TREES, sample: int = SAMPLE, seed: int = SEED, threshold: float = THRESHOLD
) -> DataFrame:
    """One row per bar with complete features: mean path length, anomaly score 2^(-E[h] / c(psi)) and flag."""
    return isolation_scores(bar_vectors(bars), trees, sample, seed, threshold)


def isolation_scores(
    vectors: DataFrame, trees: int = TREES, sample: int = SAMPLE, seed: int = SEED, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a forest per ticker on (ticker, time_stamp, ret, hl_ratio, vol) rows and score every row.

    A forest has many more nodes than its ticker has bars, so the task that grows it also scores the bars.
    """
    # The features travel as one array: as columns they would be mixed up with those of the bars they come from.
    drawn = training_samples(vectors, trees, sample, seed).select("ticker", "tree", F.array(*VECTOR).alias("features"))

    def score(bars: pd.DataFrame, drawn: pd.DataFrame) -> pd.DataFrame:
        if drawn.empty:
            return _score(bars, drawn, sample, threshold)
        features = pd.DataFrame(np.stack(drawn["features"].tolist()), columns=VECTOR)
        return _score(bars, _fit(drawn[["ticker", "tree"]].join(features), seed), sample, threshold)

    return (
        vectors.repartition(_parts(vectors), "ticker")
        .groupBy("ticker")
        .cogroup(drawn.groupBy("ticker"))
        .applyInPandas(score, SCORE_SCHEMA)
    )


def scores_by_forest(vectors: DataFrame, forest: DataFrame, sample: int = SAMPLE, threshold: float = THRESHOLD) -> DataFrame:
    """Score (ticker, time_stamp, ret, hl_ratio, vol) rows by fitted forests; tickers without a forest give no row."""
    n = _parts(vectors)
    return (
        vectors.repartition(n, "ticker")
        .groupBy("ticker")
        .cogroup(forest.repartition(n, "ticker").groupBy("ticker"))
        .applyInPandas(lambda b, f: _score(b, f, sample, threshold), SCORE_SCHEMA)
    )
