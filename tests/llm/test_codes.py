"""Product codes against plain k-means that compares every part with every entry."""

import numpy as np
import pytest

from barwatch.llm import codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"  # "code" clashes with a result column


def plain(vectors):
    points = np.floor(np.array(vectors) * codes.SCALE).astype(np.int64).reshape(len(vectors), codes.PARTS, -1)
    books = points[: codes.ENTRIES].transpose(1, 0, 2).copy()
    distances = lambda: ((points[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(codes.ROUNDS):
        near = distances().argmin(2)
        for p, e in np.ndindex(books.shape[:2]):
            if (near[:, p] == e).any():
                books[p, e] = points[near[:, p] == e, p].sum(0) // (near[:, p] == e).sum()
    return [bytes(row.tolist()).hex() for row in distances().argmin(2)], distances().min(2).sum(1).tolist(), books


@pytest.mark.parametrize("count", [5, 400])
def test_codes_equal_plain_k_means(spark, count):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(count - 3, 16)) * rng.choice([0.01, 1], size=(count - 3, 1)), np.zeros((3, 16))])
    vectors[: count // 2] = vectors[: count // 2].round(1)  # repeated and equally near parts
    labels = [None if i % 3 == 0 else i % 2 for i in range(count)]
    odd = [(-1, None, 1, ""), (-2, [], 1, ""), (-3, [None] * 16, 1, ""), (-4, [float("nan")] * 16, 1, ""), (-5, [float("inf")] * 16, 1, ""), (999, [1.0], 1, "")]
    rows = [(i, v.tolist(), label, "") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    got = codes.compressed_vectors(spark.createDataFrame(rows + odd, SCHEMA)).orderBy("vec_id").collect()
    names, errors, books = plain(vectors)
    of_label = {label: sum(e for e, x in zip(errors, labels, strict=True) if x == label) for label in set(labels)}
    digest = codes.codebooks_digest(books)
    assert [tuple(r) for r in got] == [(i, names[i], errors[i], of_label[labels[i]], digest) for i in range(count)]


def test_no_usable_vector_gives_no_rows(spark):
    assert codes.compressed_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect() == []
