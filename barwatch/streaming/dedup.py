"""Dropping exact repeats from the bar stream while letting revised bars through.

Whole-day refetches put the same bar on the stream again and again. Two
messages repeat each other when every bar field is equal (NULL equal to NULL);
a revised bar differs in some field and passes. The event-time column is part
of the key, so with a watermark Spark keeps a key in state only until the
watermark passes its bar time: state stays bounded by the lateness limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEDUP_KEY = [
    "ticker",
    "time_stamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "volume_weighted_avg",
    "number_transactions",
]
DEDUP_COLUMNS = DEDUP_KEY + ["fetch_time"]
DEDUP_LATENESS = "2 days"


def dedup_bars(loadable: DataFrame, lateness: str = DEDUP_LATENESS) -> DataFrame:
    """First arrival of every distinct bar; works on a stream or a batch frame."""
    return loadable.select(*DEDUP_COLUMNS).withWatermark("time_stamp", lateness).dropDuplicates(DEDUP_KEY)
