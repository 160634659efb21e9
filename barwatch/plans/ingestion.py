"""Ingestion jobs: topic records and vendor responses into the stored bar table.

Sinks (topic folders, quarantine, the bar table) are written under a fresh run
folder inside the shared ``spark.checkpoint.dir``; each job returns what it
wrote, read back.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.exprs import ts_literal
from barwatch.operators import ingest as IG
from barwatch.operators.filters import fetch_window_dates
from barwatch.operators.reconcile import reconcile, repaired_bars
from barwatch.plans.checks import CHECK_AS_OF, FETCH_AS_OF
from barwatch.plans.store import BarTable, newest_per_key
from barwatch.schemas import BAR_KEY
from barwatch.session import checkpoint_root, new_run_dir
from barwatch.sources import tables, topic, vendor
from barwatch.sources.watchlist import watched_tickers

log = logging.getLogger(__name__)

ENCODE_FETCH_TIME = CHECK_AS_OF


# ---- topic side -----------------------------------------------------------


def judged(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record with its decoded bar and the first reason it cannot be loaded, if any."""
    return IG.judged_messages(tables.bar_messages(spark, root))


def loadable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that decode to a loadable bar."""
    return IG.conform_schema(judged(spark, root))


def topic_read(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the bar topic from the earliest offset."""
    return topic.topic_read(tables.bar_messages(spark, root))


def message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Bar messages parsed by the message schema; unparseable records kept, not dropped."""
    return topic.message_decode(tables.bar_messages(spark, root))


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unloadable records; the raw value and reason are also written to a quarantine folder."""
    q = IG.ingest_quarantine(judged(spark, root), keep_raw=True)
    out = new_run_dir(spark, "quarantine")
    q.write.parquet(out)
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "reason")


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """Loadable bar messages as typed rows of the bar table, with their fetch time."""
    return loadable_messages(spark, root)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages counted per day and reason."""
    return IG.quarantine_summary(IG.ingest_quarantine(judged(spark, root), keep_raw=True))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bars the topic carried in more than one version, with send counts and the volume spread."""
    return IG.bar_revisions(loadable_messages(spark, root))


def publish_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per publish run: messages, exact copies, tickers covered and whether the run was sent twice."""
    return IG.publish_audit(tables.bar_messages(spark, root))


def message_probe(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten messages counted from the earliest offset; zero fails the probe."""
    return IG.message_probe(tables.bar_messages(spark, root))


def message_encode(spark: SparkSession, root: str, fetch_time: str = ENCODE_FETCH_TIME) -> DataFrame:
    """Stored bars encoded as UTF-8 JSON bar messages keyed by ticker."""
    return topic.message_encode(tables.ohlc_table(spark, root), ts_literal(fetch_time))


def topic_publish(spark: SparkSession, root: str, fetch_time: str = ENCODE_FETCH_TIME) -> DataFrame:
    """Publish the encoded table to its offline topic folder and read the batch back.

    Each source table has one topic folder, and the batch id is the fetch time. A run that is repeated after a failure
    so replaces the records of its own batch and leaves those of others.
    """
    source = hashlib.sha256(tables.table_path(root, "ohlc_table").encode()).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/barwatch/topics/{source}"
    batch_id = fetch_time.replace(" ", "T").replace(":", "")
    topic.publish(message_encode(spark, root, fetch_time), target, batch_id)
    return topic.read_published(spark, f"{target}/batch={batch_id}").select("msg_key", "msg_value")


def table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every loadable message into a copy of the stored table; one row per key."""
    base = tables.ohlc_table(spark, root).withColumn("fetch_time", F.lit(None).cast("timestamp"))
    store = BarTable.create(spark, new_run_dir(spark, "upsert") + "/bars", newest_per_key(base))
    store.upsert(loadable_messages(spark, root))
    return store.bars()


# ---- vendor side ----------------------------------------------------------


def vendor_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed vendor responses flattened to one row per result element, keeping the response fields."""
    return vendor.vendor_scan(tables.vendor_responses(spark, root))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor result elements mapped to bar messages stamped with their response's fetch time."""
    return vendor.normalize_bars(vendor.vendor_scan(tables.vendor_responses(spark, root)))


def vendor_backfill_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of every landed response, newest fetch winning per key."""
    return vendor.backfill_bars(vendor.backfill_candidates(tables.vendor_responses(spark, root)))


def vendor_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landed response into a date-partitioned bar table; bad elements quarantined."""
    responses = tables.vendor_responses(spark, root)
    errors = responses.filter(~F.col("status").isin(*vendor.LOADABLE_STATUS)).count()
    if errors:
        log.warning("%d vendor responses were not loadable and are skipped", errors)
    run = new_run_dir(spark, "backfill")
    candidates = vendor.backfill_candidates(responses)
    candidates.filter(F.col("reason").isNotNull()).select("response_id", "elem_pos", "reason").write.parquet(
        f"{run}/quarantine"
    )
    store = BarTable.create(spark, f"{run}/bars", vendor.backfill_bars(candidates))
    return store.bars()


def vendor_table_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored table against the vendor's refetch: one-sided keys, conflicting keys and differing values."""
    return reconcile(vendor_backfill_bars(spark, root), tables.ohlc_table(spark, root))


def bar_table_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored table from the vendor's refetch: the repaired table's bars and what was done for each.

    The repaired table and a quarantine with the keys that no good bar was found for are written to one run folder.
    """
    run = new_run_dir(spark, "repair")
    repaired_bars(tables.ohlc_table(spark, root), vendor_backfill_bars(spark, root)).write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.filter(F.col("action").isNull()).select(*BAR_KEY).write.parquet(f"{run}/quarantine")
    repaired = judged.filter(F.col("action").isNotNull())
    BarTable.create(spark, f"{run}/bars", repaired)
    return repaired


def hourly_fetch_publish(spark: SparkSession, root: str, as_of: str = FETCH_AS_OF) -> DataFrame:
    """The hourly fetch: pick the latest loadable response per watched ticker and window date,
    quarantine bad elements, publish one message per bar, and return what was published."""
    watched = watched_tickers(tables.watchlist(spark, root)).withColumnRenamed("ticker", "_wt")
    responses = (
        tables.vendor_responses(spark, root)
        .filter(F.col("status").isin(*vendor.LOADABLE_STATUS))
        .withColumn("_wt", F.upper("request_ticker"))
        .filter(F.array_contains(fetch_window_dates(as_of), F.col("from_date")))
    )
    requested = responses.join(watched, "_wt", "left_semi")
    chosen = requested.groupBy("_wt", "from_date").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    picked = requested.join(chosen.select("response_id"), "response_id", "left_semi")
    elements = vendor.vendor_scan(picked).withColumn(
        "reason", vendor.element_reason(prices=("o", "h", "l", "c"), check_ticker=False)
    )
    run = new_run_dir(spark, "fetch")
    elements.filter(F.col("reason").isNotNull()).write.parquet(f"{run}/quarantine")
    bars = vendor.normalize_bars(elements.filter(F.col("reason").isNull())).withColumn(
        "fetch_time", ts_literal(as_of)
    )
    messages = topic.encode_messages(bars)
    topic.publish(messages, f"{run}/topic", as_of.replace(" ", "T").replace(":", ""))
    published = spark.read.parquet(f"{run}/topic")
    decoded = topic.message_decode(published.withColumn("msg_offset", F.lit(None).cast("bigint")))
    return decoded.select(
        "ticker", "time_stamp", "open", "high", "low", "close", "volume", "vwap", "number_transactions", "fetch_time"
    )
