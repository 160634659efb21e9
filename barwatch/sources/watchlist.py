"""The watchlist: tickers the fetch job requests, typed by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import normalized_ticker


def watchlist_load(watchlist: DataFrame) -> DataFrame:
    """One row per trimmed, upper-cased ticker: how many entries and which lists name it."""
    return (
        watchlist.withColumn("ticker", normalized_ticker("ticker"))
        .filter(F.col("ticker") != "")
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("entries"), F.array_sort(F.collect_set("list_name")).alias("lists"))
    )


def watched_tickers(watchlist: DataFrame) -> DataFrame:
    """The expected tickers as a distinct one-column set."""
    return (
        watchlist.select(normalized_ticker("ticker").alias("ticker"))
        .filter(F.col("ticker") != "")
        .distinct()
    )
