"""Near-duplicate vectors by graph search.

Equal vectors are one node. Nodes are dealt to the shards of their nearest cluster centres, a fixed number of
them, so that work grows with the table. Each shard links its nodes by robust pruning: a node keeps its nearest
neighbour and drops those that the neighbour reaches better, until its list is full. The lists that a node has in
different shards are united. Each node then searches its shards, from itself on through all nodes within range. A
shard in a dense region is split into blocks; a node searches the blocks of others greedily from their medoid, and
the searching nodes are split into chunks, so that no task holds more of them. Links are verified in double
precision and counted in the first shard that both nodes share. An audit compares links of a few nodes with brute
force over all vectors, and nodes are dealt to more shards if it misses too many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.llm.graph import connected_components

COSINE = 0.95
SAMPLE = 20_000  # vectors from which cluster centres are learned
SHARD = 3_000  # nodes per shard aimed at
SHARDS = 4  # shards that a node is dealt to
SLICE = 1_000  # nodes that search at once
DEGREE = 24
NEAREST, FAR = 48, 24  # candidates for neighbours: the nearest, and some anywhere
ALPHA = 1.2
HOPS = 12  # greedy steps; steps within range come on top
STEP = 16  # nodes expanded per step
MARGIN = 0.05  # the search also passes through nodes a little out of range
AUDITED, RECALL = 64, 0.95


def centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means of unit vectors, started at evenly spaced rows."""
    found = sample[np.linspace(0, len(sample) - 1, count).astype(int)]
    for _ in range(8):
        near = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), found)
    return found


def neighbours(x: np.ndarray) -> np.ndarray:
    """Robust-pruned neighbour lists of unit vectors, padded with -1."""
    n, x = len(x), x.astype(np.float32)
    k = min(NEAREST, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    far = np.random.default_rng(n).integers(0, n, (n, FAR))
    out = np.full((n, DEGREE), -1)
    for start in range(0, n, 500):
        rows = np.arange(start, min(start + 500, n))
        at = np.arange(len(rows))
        similar = x[rows] @ x.T
        similar[at, rows] = -2
        near = np.argpartition(similar, n - k, axis=1)[:, n - k :]
        options = np.concatenate([near, far[rows]], 1)
        options = np.take_along_axis(options, np.argsort(-similar[at[:, None], options], axis=1, kind="stable"), 1)
        distance = 1 - similar[at[:, None], options]
        among = ALPHA * (1 - x[options] @ x[options].transpose(0, 2, 1))
        alive = options != rows[:, None]
        for slot in range(DEGREE):
            some, first = alive.any(1), alive.argmax(1)
            if not some.any():
                break
            best = options[at, first]
            out[rows[some], slot] = best[some]
            alive &= (among[at, first] > distance) & (options != best[:, None])
    return out


def both_ways(node: np.ndarray, near: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of n nodes in both directions, so that each node can be reached: where its links start, and all links."""
    pairs = np.unique(np.concatenate([node * n + near, near * n + node]))
    return np.searchsorted(pairs, np.arange(n + 1) * n), pairs % n


def search(queries: np.ndarray, own: np.ndarray, x: np.ndarray, links: tuple[np.ndarray, np.ndarray], cosine: float) -> np.ndarray:
    """A matrix of which nodes each query finds with at least ``cosine``.

    ``own`` is a query's own node or -1. The search starts there, where all nodes within range are near, or else
    takes greedy steps from the medoid first.
    """
    (starts, near), n, q = links, len(x), len(queries)
    similar = np.full((q, n), -2.0, np.float32)
    done = np.zeros((q, n), bool)
    medoid = int((x @ x.mean(0)).argmax())
    there, away = np.flatnonzero(own >= 0), np.flatnonzero(own < 0)
    similar[away, medoid] = queries[away] @ x[medoid]
    similar[there, own[there]] = 1.0
    active, hop, width = np.arange(q), 0, min(STEP, n)
    while len(active):
        open_ = np.where(done[active], -2.0, similar[active])
        best = np.argpartition(-open_, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(open_, best, 1)
        go = score > np.where((own[active] < 0) & (hop < HOPS), -1.5, cosine - MARGIN)[:, None]
        row, col = np.nonzero(go)
        done[active[row], best[row, col]] = True
        start, degree = starts[best[row, col]], np.diff(starts)[best[row, col]]
        ends = np.cumsum(degree)
        who = np.repeat(active[row], degree)
        node = near[np.repeat(start - ends + degree, degree) + np.arange(len(who))]
        fresh = similar[who, node] < -1.5
        who, node = who[fresh], node[fresh]
        for at in range(0, len(who), 200_000):
            a, b = who[at : at + 200_000], node[at : at + 200_000]
            similar[a, b] = np.einsum("ij,ij->i", queries[a], x[b])
        active, hop = active[go.any(1)], hop + 1
    # A little slack for single precision; the links are verified in double precision.
    row, col = np.nonzero(similar >= cosine - 1e-5)
    exact = np.einsum("ij,ij->i", queries[row], x[col]) >= cosine
    found = np.zeros((q, n), bool)
    found[row[exact], col[exact]] = True
    return found


def labels(found: np.ndarray, queries: np.ndarray, columns: np.ndarray, rows: int) -> np.ndarray:
    """A common label for rows that links join: the smallest row reached.

    ``queries`` and ``columns`` are the rows of the searching nodes and of those that can be found.
    """
    label = np.arange(rows, dtype=np.int32)
    finds, is_found = found.any(1), found.any(0)
    found, queries, columns = found[finds][:, is_found], queries[finds], columns[is_found]
    while True:
        new = label.copy()
        new[columns] = np.minimum(new[columns], np.where(found, label[queries][:, None], np.int32(rows)).min(0, initial=rows))
        new[queries] = np.minimum(new[queries], np.where(found, new[columns], np.int32(rows)).min(1, initial=rows))
        if (new == label).all():
            return label
        label = new


def first_shared(a: np.ndarray, b: np.ndarray, shard: int) -> np.ndarray:
    """Whether ``shard`` is the lowest that the rows of two matrices of shards have in common."""
    earlier = np.zeros(len(a), bool)
    for column in a.T:
        earlier |= (column < shard) & (b == column[:, None]).any(1)
    return ~earlier


def usable(vector: str) -> Column:
    """Whether a vector has a direction: components all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def mixed(ids: np.ndarray) -> np.ndarray:
    """Hashes of ids that don't depend on their remainders."""
    x = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)).astype(np.int64)


def units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.tolist()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked(nodes: DataFrame, total: int, dims: int, cosine: float, shards: int) -> DataFrame:
    """For nodes of one width with links: (vec_id, n, label), how many vectors each finds in a shard and whom it is with."""
    sample = units(nodes.where(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < SAMPLE).select("embedding").toPandas()["embedding"])
    middle = centres(sample, max(1, min(-(-total * SHARDS // SHARD), len(sample) // 8)))
    shards = min(shards, len(middle))

    def nearest(x: np.ndarray) -> np.ndarray:
        """The shards of each vector, ascending."""
        return np.sort(np.argpartition(-(x @ middle.T), shards - 1, axis=1)[:, :shards], axis=1)

    share = np.bincount(nearest(sample).ravel(), minlength=len(middle)) / len(sample)
    blocks = np.maximum(1, np.ceil(share * total / (1.5 * SHARD))).astype(int)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lists = nearest(units(batch["embedding"]))
            row, shard = np.repeat(np.arange(len(batch)), shards), lists.ravel()
            times = blocks[shard]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, shard = np.repeat(row, times), np.repeat(shard, times)
            ids = batch["vec_id"].to_numpy()[row]
            out = batch.assign(shards=list(lists)).iloc[row].assign(shard=shard, block=block, chunk=mixed(ids) % blocks[shard], chunks=blocks[shard])
            yield out.assign(member=mixed(~ids) % blocks[shard] == block)

    dealt = nodes.mapInPandas(
        deal, "vec_id long, copies long, embedding array<double>, shards array<int>, shard int, block int, chunk int, chunks int, member boolean"
    )

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids, lists = rows["vec_id"].to_numpy(), neighbours(units(rows["embedding"]))
        return pd.DataFrame({"vec_id": ids, "near": [ids[x[x >= 0]] for x in lists]})

    graph = dealt.where("member").groupBy("shard", "block").applyInPandas(build, "vec_id long, near array<long>")
    united = graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id").reset_index(drop=True)
        x, columns, queries = units(rows["embedding"]), np.flatnonzero(rows["member"]), np.flatnonzero(rows["searches"])
        if not len(columns) or not len(queries):
            return pd.DataFrame({"vec_id": [], "n": [], "label": []})
        nodes = rows.iloc[columns]
        ids = nodes["vec_id"].to_numpy()
        node, near = np.repeat(np.arange(len(ids)), nodes["near"].map(len)), np.concatenate(nodes["near"].tolist())
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        here = ids[at] == near
        links = both_ways(node[here], at[here], len(ids))
        own = np.full(len(x), -1)
        own[columns] = np.arange(len(columns))
        own = own[queries]
        lists, shard, copies = np.stack(rows["shards"].tolist()), rows["shard"].iloc[0], nodes["copies"].to_numpy()
        found = np.concatenate([search(x[queries[a : a + SLICE]], own[a : a + SLICE], x[columns], links, cosine) for a in range(0, len(queries), SLICE)])
        there = np.flatnonzero(own >= 0)
        found[there, own[there]] = False
        n = np.zeros(len(x), np.int64)
        for start in range(0, len(queries), 200):
            row, column = np.nonzero(found[start : start + 200])
            row = queries[start + row]
            counted = first_shared(lists[row], lists[columns[column]], shard)
            np.add.at(n, row[counted], copies[column[counted]])
        label = labels(found, queries, columns, len(x))
        # Found nodes get a label too, as they join the groups of different chunks.
        told = np.union1d(queries[found.any(1)], columns[found.any(0)])
        return pd.DataFrame({"vec_id": rows["vec_id"].to_numpy()[told], "n": n[told], "label": rows["vec_id"].to_numpy()[label[told]]})

    # The searching nodes of a chunk meet all members of the block.
    every = F.explode(F.when(F.col("member"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("chunk")))
    sent = dealt.withColumn("to", every).withColumn("searches", F.col("to") == F.col("chunk")).drop("chunk", "chunks")
    placed = sent.join(united, "vec_id")
    return placed.groupBy("shard", "block", "to").applyInPandas(find, "vec_id long, n long, label long")


def recall(nodes: DataFrame, found: DataFrame, total: int, cosine: float) -> float:
    """The share of links that some nodes have by brute force over all vectors and that were found."""
    audited = nodes.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(total)) < AUDITED).toPandas()
    if audited.empty:
        return 1.0
    ids, x = audited["vec_id"].to_numpy(), units(audited["embedding"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(len(ids), np.int64)
        for batch in batches:
            close = (x @ units(batch["embedding"]).T >= cosine) & (ids[:, None] != batch["vec_id"].to_numpy())
            n += close @ batch["copies"].to_numpy()
        yield pd.DataFrame({"vec_id": ids, "n": n})

    true = nodes.mapInPandas(count, "vec_id long, n long").agg(F.sum("n")).first()[0]
    have = found.where(F.col("vec_id").isin(ids.tolist())).agg(F.sum("n")).first()[0]
    return (have or 0) / true if true else 1.0


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of at least ``cosine`` and the groups they form: vec_id, n_links, component_id, kept.

    n_links counts the other vectors linked directly, component_id is the smallest vec_id that links reach,
    and kept marks that one. A vector that is null, empty, all zero or not finite, and one of a width of its
    own, has no links. Other columns are not read.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    key = [F.xxhash64("embedding").alias("high"), F.hash("embedding").alias("low"), F.size("embedding").alias("dims")]
    keyed = rows.select("vec_id", "embedding", *key, usable("embedding").alias("usable"))
    copies = keyed.where("usable").groupBy("high", "low", "dims").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    nodes = keyed.join(copies.select(F.col("first").alias("vec_id"), "copies"), "vec_id").select("vec_id", "copies", "embedding", "dims").checkpoint()
    links = None
    for dims, total in nodes.groupBy("dims").count().collect():
        own, shards = nodes.where(F.col("dims") == dims).drop("dims"), SHARDS
        while True:
            found = linked(own, total, dims, cosine, shards).checkpoint()
            if shards * SHARD >= total * SHARDS or recall(own, found, total, cosine) >= RECALL:
                break
            shards *= 2
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n")).withColumnRenamed("vec_id", "first")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("label").alias("b"))).withColumnRenamed("node", "first")
    all_ = keyed.select("vec_id", "high", "low", "dims", "usable").join(copies.withColumn("usable", F.lit(True)), ["high", "low", "dims", "usable"], "left")
    component = F.coalesce("component", "first", "vec_id")
    return (
        all_.join(counts, "first", "left")
        .join(groups, "first", "left")
        .select("vec_id", F.coalesce(F.col("n") + F.col("copies") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
