"""Groups of documents whose word shingles overlap, found exactly with count-vector R-trees.

A document is the set of its hashed shingles. Hashing the shingles into groups and counting each group
gives a point, and the summed smaller coordinates of two points bound the overlap of their sets. An
R-tree over such points yields the few sets that can reach the threshold, and these are compared.

So that trees stay local, documents are first brought together that agree in a whole part of their sets.
With more parts than similar sets may have differences, similar sets always agree in some part. Most
parts stay untouched even, so a document that shares only few, as with a common passage, has no similar
one and is left out. The trees search each such neighbourhood for connected documents only: what already belongs to a group is
not compared again, so thousands of near copies cost thousands of comparisons, not millions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.graph import connected_components

MIX = np.uint64(0x9E3779B97F4A7C15)
BAND = 1.5  # set sizes within a band are cut into equally many parts
SPARE_PARTS = 8  # parts may be empty, so there are more than differences
GROUPS = 64
FANOUT = 32
TASK_SHINGLES = 8_000_000  # a larger neighbourhood is searched in several tasks
KNOWN_WORDS = 500_000


class WordHashes(dict):
    """A 64-bit hash for each word; remembers some."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of a text, hashed. Fewer words count as one shingle, none as no shingle."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    w = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size, count = min(words, len(w)), max(1, len(w) - words + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = mixed(total + w[i : i + count])
    return np.unique(total)


def differences(size: int, percent: int) -> int:
    """How many shingles two similar sets may differ in, of which the larger has ``size``."""
    return 2 * size * (100 - percent) // (100 + percent)


def part_keys(found: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """A key for each part of a set, in its band of sizes and in that of its larger partners.

    A key's lowest bit tells whether its band is odd. The second result says for even and odd bands how many
    of the keys a similar set has at least: differences can change no more parts than there are differences.
    """
    n, keys, least = len(found), [], [1, 1]
    band = lambda size: math.ceil(math.log(max(size, 1), BAND) - 1e-9)
    for b in range(band(n), band(100 * n // percent) + 1):
        changed = differences(int(BAND**b) + 1, percent)
        parts = int(1.3 * changed) + SPARE_PARTS
        part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        content = np.add.reduceat(mixed(found), starts)
        keys.append(mixed(content + mixed(part[starts] + np.uint64(b << 32))) & ~np.uint64(1) | np.uint64(b & 1))
        least[b & 1] = max(1, len(starts) - changed)
    return np.concatenate(keys).view(np.int64), least


def described(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """For each document the size of its set, a 128-bit digest of it, the keys of its parts and how many of them similar sets share."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text, words, hashes)
                digest = xxhash.xxh3_128_digest(found.tobytes())
                parts, least = part_keys(found, percent) if len(found) else ([], [1, 1])
                rows.append((doc_id, len(found), *np.frombuffer(digest, "<i8").tolist(), parts, least))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "high", "low", "parts", "least"])

    schema = "doc_id long, n_shingles long, high long, low long, parts array<long>, least array<int>"
    return documents.select("doc_id", "text").mapInPandas(describe, schema)


class CountTree:
    """An R-tree over the group counts of sets, from which found sets are removed."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        points = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
        self.order = self.arranged(points, np.arange(len(sets)))
        self.slot = np.argsort(self.order)
        # Of each node: the largest counts, the smallest set size and how many sets are left below it.
        self.levels = [(points[self.order], self.sizes[self.order], np.ones(len(sets), np.int64))]
        while len(self.levels[-1][0]) > FANOUT:
            high, small, left = self.levels[-1]
            at = np.arange(0, len(high), FANOUT)
            self.levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(small, at), np.add.reduceat(left, at)))

    def arranged(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows in an order that keeps near points together: halves along the widest group."""
        todo, done = [rows], []
        while todo:
            rows = todo.pop()
            spread = np.ptp(points[rows], axis=0)
            if len(rows) <= FANOUT or not spread.any():
                done.append(rows)
                continue
            rows = rows[np.argsort(points[rows, spread.argmax()], kind="stable")]
            half = len(rows) // 2 // FANOUT * FANOUT or FANOUT
            todo += [rows[half:], rows[:half]]
        return np.concatenate(done)

    def remove(self, row: int) -> None:
        at = int(self.slot[row])
        for _, _, left in self.levels:
            left[at] -= 1
            at //= FANOUT

    def similar(self, row: int) -> list[int]:
        """The sets left in the tree that are similar to one."""
        point, size = self.levels[0][0][self.slot[row]], self.sizes[row]
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, small, left = self.levels[depth]
            nodes = nodes[left[nodes] > 0]
            bound = np.minimum(high[nodes], point).sum(1)
            nodes = nodes[(100 + self.percent) * bound >= self.percent * (size + small[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return [other for other in self.order[nodes].tolist() if self.linked(row, other)]

    def linked(self, a: int, b: int) -> bool:
        shared = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
        return 100 * shared >= self.percent * (len(self.sets[a]) + len(self.sets[b]) - shared)


def groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first row of its connected group."""
    tree, first = CountTree(sets, percent), [-1] * len(sets)
    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        first[start], todo = start, [start]
        tree.remove(start)
        while todo:
            for other in tree.similar(todo.pop()):
                first[other] = start
                tree.remove(other)
                todo.append(other)
    return first


def components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: doc_id, n_shingles, component_id.

    Two documents are linked if ``percent`` of the ``words``-word shingles in either are in both.
    component_id is the smallest doc_id that links reach. Words are what stands between ASCII white space,
    with A-Z in lower case. A null or empty text has no shingles and is linked with nothing. Repeated rows
    of a document stay. Only (doc_id, text) are read.
    """
    sets = described(documents, words, percent).checkpoint()
    copies = sets.where("n_shingles > 0").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"))
    distinct = sets.join(copies.select("doc_id"), "doc_id")
    keys = distinct.select("doc_id", F.explode("parts").alias("part")).repartition("part")
    shared = keys.groupBy("part").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    odd = F.col("part").bitwiseAND(1).cast("int").alias("odd")
    met = keys.join(shared.hint("shuffle_hash"), "part").select("doc_id", "b", odd).checkpoint()
    enough = F.col("agreed") >= F.get("least", F.col("odd"))
    likely = met.groupBy("doc_id", "odd").agg(F.count("*").alias("agreed")).join(distinct.select("doc_id", "least"), "doc_id").where(enough)
    near = met.join(likely.select("doc_id", "odd"), ["doc_id", "odd"], "left_semi").select(F.col("doc_id").alias("a"), "b")
    reached = connected_components(near).withColumnRenamed("node", "doc_id")
    places = reached.join(likely.select("doc_id"), "doc_id", "left_semi")

    sizes = distinct.select("doc_id", "n_shingles").join(places, "doc_id")
    tasks = sizes.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    placed = (
        places.join(tasks, "component")
        .select("doc_id", "component", share.alias("share"), other.alias("other"))
        .select("doc_id", "component", F.least("share", "other").alias("one"), F.greatest("share", "other").alias("two"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows, hashes = rows.drop_duplicates("doc_id").sort_values("doc_id"), WordHashes()
        first = groups([shingles(text, words, hashes) for text in rows["text"]], percent)
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[first]})

    links = documents.select("doc_id", "text").join(placed, "doc_id").groupBy("component", "one", "two").applyInPandas(link, "a long, b long")
    reached = connected_components(links).withColumnRenamed("node", "first")
    of_copy = sets.select("doc_id", "n_shingles", "high", "low").join(copies.withColumnRenamed("doc_id", "first"), ["high", "low"], "left")
    return of_copy.join(reached, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
