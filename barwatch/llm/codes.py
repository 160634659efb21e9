"""Product codes of vectors: each part of a vector is named by the nearest entry of its codebook.

Codebooks are trained on all vectors by ball k-means on whole numbers, so results don't depend on the order of rows.
Every part has a home entry. The radius of a home's ball tells which other entries can be nearer to any of its
members, parts in the stable core keep their home without another distance, and the rings around the core tell which
entries the other parts are compared with. Nothing is estimated: the result is that of comparing with all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.session import new_run_dir

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
LARGEST = 1 << 24  # larger components count as this, so that sums of squares stay exact
LABEL_SALTS = 64


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite components."""
    return vectors.where(F.size(column) > 0).where(
        F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )


def to_parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers cut into equal parts, the last one filled up with zeros: shape (rows, parts, width)."""
    whole = np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(len(whole), parts, width)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def nearest(points: np.ndarray, entries: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, of equally near ones the first, and its squared distance.

    ``home`` may be any entry; the closer it is, the fewer entries are compared.
    """
    best, error = home.astype(np.int64), squares(points, entries[home])
    apart = squares(entries[:, None], entries[None])
    np.fill_diagonal(apart, -1)
    others = apart.argsort(axis=1, kind="stable")[:, 1:]
    apart = np.take_along_axis(apart, others, axis=1)
    radius = np.full(len(entries), -1, np.int64)
    np.maximum.at(radius, home, error)
    neighbours = int((apart <= 4 * radius[:, None]).sum(axis=1).max(initial=0))
    # An entry can be as near as home only if it is at most twice as far from home as the point is.
    ring = (apart[home, :neighbours] <= 4 * error[:, None]).sum(axis=1)
    for i in range(int(ring.max(initial=0))):
        rows = np.nonzero(ring > i)[0]
        entry = others[home[rows], i]
        distance = squares(points[rows], entries[entry])
        closer = (distance < error[rows]) | ((distance == error[rows]) & (entry < best[rows]))
        best[rows[closer]], error[rows[closer]] = entry[closer], distance[closer]
    return best, error


def assigned(points: np.ndarray, codebooks: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of all parts of some vectors, both of shape (rows, parts)."""
    found = [nearest(points[:, p], codebooks[p], homes[:, p]) for p in range(len(codebooks))]
    return np.stack([codes for codes, _ in found], axis=1), np.stack([errors for _, errors in found], axis=1)


def _stored(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(b"".join(batch["parts"].to_pylist()), "<i4").astype(np.int64)
    homes = np.frombuffer(b"".join(batch["home"].to_pylist()), np.uint8).reshape(len(batch), parts)
    return points.reshape(len(batch), parts, -1), homes


def _with_homes(codebooks: np.ndarray, length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = to_parts(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length), len(codebooks))
            homes, _ = assigned(points, codebooks, np.zeros(points.shape[:2], np.int64))
            rows = [points.astype("<i4"), homes.astype(np.uint8)]
            columns = [pa.array([row.tobytes() for row in values], pa.binary()) for values in rows]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], *columns], ["vec_id", "label", "parts", "home"])

    return run


def _part_sums(codebooks: np.ndarray) -> Callable:
    """Per task, part, entry and place the sum of the members' components; place -1 holds their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            points, homes = _stored(batch, parts)
            codes, _ = assigned(points, codebooks, homes)
            for p in range(parts):
                order = codes[:, p].argsort(kind="stable")
                used, first = np.unique(codes[order, p], return_index=True)
                sums[p, used, 1:] += np.add.reduceat(points[order, p], first)
                sums[p, :, 0] += np.bincount(codes[:, p], minlength=entries)
        part, entry, place = (x.ravel() for x in np.indices(sums.shape))
        names = ["part", "entry", "place", "total"]
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (part, entry, place - 1, sums.ravel())], names)

    return run


def _with_codes(codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points, homes = _stored(batch, len(codebooks))
            codes, errors = assigned(points, codebooks, homes)
            names = [row.astype(np.uint8).tobytes().hex() for row in codes]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(names, pa.string()), pa.array(errors.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    return run


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimals, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def product_codes(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on all vectors and code each: a table of vec_id, label, code and error, and the codebooks.

    ``vectors`` has vec_id, embedding and label. Rows whose vector is null, empty or not finite are left out, as are
    vectors of another length than that of the smallest vec_id. Repeated rows count each. Training starts from the
    vectors of the smallest vec_ids; with fewer vectors than ``entries`` there are fewer entries. Each round is one
    pass over the stored parts, and only sums per entry reach the driver. Codes are two hex digits a part.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors.select("vec_id", "label", F.col("embedding").alias("vector")), "vector")
    first = kept.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    length = len(first[0][0]) if first else parts
    kept = kept.where(F.size("vector") == length)
    if any(len(row[0]) != length for row in first):
        first = kept.orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    start = np.array([row[0] for row in first], np.float64).reshape(-1, length)
    codebooks = to_parts(start, parts).transpose(1, 0, 2)
    kinds = {name: kind for name, kind in vectors.dtypes}
    keys, folder = f"vec_id {kinds['vec_id']}, label {kinds['label']}", new_run_dir(spark, "codes")
    if first:
        kept.mapInArrow(_with_homes(codebooks, length), f"{keys}, parts binary, home binary").write.parquet(f"{folder}/parts")
        stored = spark.read.parquet(f"{folder}/parts")
        for _ in range(rounds):
            sums = stored.mapInArrow(_part_sums(codebooks), "part long, entry long, place long, total long")
            totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
            for part, entry, place, total in sums.groupBy("part", "entry", "place").agg(F.sum("total")).collect():
                totals[part, entry, place + 1] = total
            used = totals[:, :, 0] > 0
            codebooks = codebooks.copy()
            codebooks[used] = (totals[used][:, 1:] // totals[used][:, :1]).astype(np.int64)
        stored.mapInArrow(_with_codes(codebooks), f"{keys}, code string, error long").write.parquet(f"{folder}/coded")
        return spark.read.parquet(f"{folder}/coded"), codebooks
    return spark.createDataFrame([], f"{keys}, code string, error long"), codebooks


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """The code and error of every vector, and the error of all vectors of its label.

    Columns: vec_id, code, error, label_error, codebooks_sha256. Null labels count as one label. A label's rows are
    dealt to several tasks, as one label may hold most of them.
    """
    coded, codebooks = product_codes(vectors)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    by_label = by_label.select(F.col("label").alias("of_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))).alias("of_salt"))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(LABEL_SALTS)).cast("int"))
    same = F.col("label").eqNullSafe(F.col("of_label")) & (F.col("salt") == F.col("of_salt"))
    return salted.join(by_label, same).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
