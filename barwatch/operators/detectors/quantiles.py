"""Exact and approximate per-group quantiles without gathering a group in one place.

``exact_quantiles`` returns the linearly interpolated quantile at 0-based
position ``p * (n - 1)``. A group's values are never collected: a mergeable
sketch (``percentile_approx``, partial per map task) brackets the two order
statistics needed, an aggregate counts the values below the bracket, and only
the values inside the bracket (about ``6 / accuracy`` of the group) are sorted
to read off the exact ranks. A group whose bracket misses a rank falls back
to ranking all of its values, so the result is exact in every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ACCURACY = 10_000


def exact_quantiles(
    values: DataFrame, keys: list[str], value: str, probs: list[float], accuracy: int = ACCURACY
) -> DataFrame:
    """One row per group: ``keys``, ``n`` and ``q0, q1, ...`` for ``probs`` in order."""
    eps = 3.0 / accuracy
    vals = values.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    m = len(probs)
    edges = [max(0.0, p - eps) for p in probs] + [min(1.0, p + eps) for p in probs]
    stats = vals.groupBy(*keys).agg(F.count("_v").alias("n"), F.percentile_approx("_v", edges, accuracy).alias("_a"))
    per_p = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(float(p)).alias("_p"),
                F.col("_a")[i].alias("_lo"),
                F.col("_a")[m + i].alias("_hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    brackets = (
        stats.select(*keys, "n", F.inline(per_p))
        .withColumn("_pos", F.col("_p") * (F.col("n") - 1))
        .withColumn("_k", F.floor("_pos").cast("bigint"))
        .withColumn("_k2", F.least(F.col("_k") + 1, F.col("n") - 1))
    )
    placed = vals.join(brackets, keys)
    counts = placed.groupBy(*keys, "_i").agg(
        F.sum((F.col("_v") < F.col("_lo")).cast("bigint")).alias("_below"),
        F.sum((F.col("_v") <= F.col("_hi")).cast("bigint")).alias("_upto"),
    )
    ok = (F.col("_below") <= F.col("_k")) & (F.col("_upto") >= F.col("_k2") + 1)
    bounds = brackets.join(counts, [*keys, "_i"]).select(
        *keys,
        "n",
        "_i",
        "_pos",
        "_k",
        "_k2",
        F.when(ok, F.col("_lo")).alias("_lo"),
        F.when(ok, F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    inside = F.col("_lo").isNull() | ((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    candidates = vals.join(bounds, keys).filter(inside)
    rank = F.col("_below") + F.row_number().over(Window.partitionBy(*keys, "_i").orderBy("_v")) - 1
    picked = (
        candidates.withColumn("_r", rank)
        .filter((F.col("_r") == F.col("_k")) | (F.col("_r") == F.col("_k2")))
        .groupBy(*keys, "n", "_i", "_pos", "_k")
        .agg(F.min_by("_v", "_r").alias("_x0"), F.max_by("_v", "_r").alias("_x1"))
        .withColumn("_q", F.col("_x0") + (F.col("_pos") - F.col("_k")) * (F.col("_x1") - F.col("_x0")))
    )
    return picked.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(m)]
    )


def approx_fences(values: DataFrame, keys: list[str], value: str, k: float = 1.5, accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quartiles and Tukey fences per group, from one mergeable sketch each.

    The rank error of each quartile is at most ``n / accuracy``.
    """
    q = F.percentile_approx(F.col(value).cast("double"), [0.25, 0.75], accuracy)
    return (
        values.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        .withColumn("lower_fence", F.col("q1") - k * (F.col("q3") - F.col("q1")))
        .withColumn("upper_fence", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    )
