"""Streaming jobs over the stored tables: trade bars, topic ingestion, repeat removal.

Each job reads its table as a stream, runs it to the end of the available data
with ``availableNow`` triggers, and returns what its sink holds. Sinks and
checkpoints live in a fresh run folder under the shared ``spark.checkpoint.dir``.
Ingestion is run twice on the same checkpoint: the second run is a restart
that finds nothing new, so its table must equal the first run's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwatch.functions.exprs import ts_literal
from barwatch.operators import ingest as IG
from barwatch.operators import rules as R
from barwatch.plans.jobs import anomaly_rows
from barwatch.plans.store import BarTable, newest_per_key
from barwatch.schemas import BAR_COLUMNS, BAR_KEY
from barwatch.session import new_run_dir
from barwatch.sources import tables
from barwatch.streaming import alerts, dedup, scoring, trades
from barwatch.streaming.ingest import run_to_end, start_ingest
from barwatch.streaming.sources import parquet_stream, topic_stream

# When the bar topic went live; the table holds the bars before.
LIVE_FROM = "2026-03-04 00:00:00"


def stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars the trade stream emits over the whole trade log, late trades dropped."""
    return trades.replay_bars(tables.ticks(spark, root))


def lateness_limits(spark: SparkSession, root: str) -> DataFrame:
    """What limits from a minute to a day would cost the bar stream in dropped trades and wrong bars."""
    return trades.lateness_limits(tables.ticks(spark, root))


def stream_ingest(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Drain the topic into a copy of the stored table in ``runs`` restartable runs.

    A run merges all that waits at once: each merge writes the dates it touches anew, which may be the whole table.
    """
    run = new_run_dir(spark, "stream_ingest")
    base = tables.ohlc_table(spark, root).withColumn("fetch_time", F.lit(None).cast("timestamp"))
    table = BarTable.create(spark, f"{run}/bars", newest_per_key(base, keep_fetch=True), track_fetch=True)
    for _ in range(runs):
        records = topic_stream(spark, tables.table_path(root, "bar_messages"), max_bytes_per_trigger=None)
        run_to_end(start_ingest(records, table, f"{run}/quarantine", f"{run}/checkpoint"))
    return table.bars()


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct loadable bar messages of the topic stream, written by an append-only file sink."""
    run = new_run_dir(spark, "stream_dedup")
    records = topic_stream(spark, tables.table_path(root, "bar_messages"))
    distinct = dedup.dedup_bars(IG.conform_schema(IG.judged_messages(records)))
    query = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/bars")
    )
    run_to_end(query)
    return spark.read.parquet(f"{run}/bars").select(*dedup.DEDUP_COLUMNS)


def alert_feed(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Alerts of the stored table read as a stream, over ``runs`` restarts of one checkpoint.

    All files that wait are one batch: the rules look at neighbouring bars, which may be in any of them.
    """
    run = new_run_dir(spark, "alert_feed")
    for _ in range(runs):
        bars = parquet_stream(spark, tables.table_path(root, "ohlc_table"))
        query = (
            bars.writeStream.foreachBatch(
                lambda df, bid: alerts.alert_batch(df, bid, f"{run}/history", f"{run}/alerts")
            )
            .option("checkpointLocation", f"{run}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
    return alerts.read_alerts(spark, f"{run}/alerts")


def start_scoring(spark: SparkSession, table_path: str, topic_path: str, run: str, live_from: str = LIVE_FROM) -> StreamingQuery:
    """Drain the topic into the indicators under ``run``; bars stored before ``live_from`` give context."""
    stored = parquet_stream(spark, table_path).filter(F.col("time_stamp") < ts_literal(live_from))
    stored = stored.select(*BAR_COLUMNS, F.lit(None).cast("timestamp").alias("fetch_time"), F.lit(False).alias("live"))
    arriving = IG.conform_schema(IG.judged_messages(topic_stream(spark, topic_path)))
    bars = stored.unionByName(arriving.select(*BAR_COLUMNS, "fetch_time", F.lit(True).alias("live")))
    return (
        scoring.live_indicators(bars)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/indicators")
    )


def current_scores(spark: SparkSession, run: str) -> DataFrame:
    """One row per bar and rule that fires on it, or composite, by the latest indicators of the bar."""
    scored = R.fired_rules(scoring.latest_indicators(spark.read.parquet(f"{run}/indicators")))
    return anomaly_rows(scored).join(scored.select(*BAR_KEY, "arrived_late"), BAR_KEY)


def stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic's loadable bars as they arrive, with the bars stored before them as context."""
    run = new_run_dir(spark, "stream_scoring")
    run_to_end(start_scoring(spark, tables.table_path(root, "ohlc_table"), tables.table_path(root, "bar_messages"), run))
    return current_scores(spark, run)
