"""From topic records to loadable bars: quarantine, schema conformance and audits.

Every record is judged on its own, in one pass with no shuffle: the first
failing check names the reason, and the passing records become typed bar-table
rows. Together the two outputs cover every record exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.functions.exprs import computed_once, is_finite, round_half_away
from barwatch.schemas import MAX_TICKER_LENGTH
from barwatch.sources.topic import decoded_fields, instant, parse_messages

REQUIRED = ["ticker", "time_stamp", "open", "high", "low", "close", "volume"]
PRICES_AND_VOLUME = ["open", "high", "low", "close", "volume"]
REASONS = ["malformed", "missing_field", "bad_ticker", "bad_time", "non_finite"]


def _reason(d: dict[str, Column]) -> Column:
    missing = F.lit(False)
    for f in REQUIRED:
        raw_missing = F.col(f"_j.{f}").isNull()
        missing = missing | (raw_missing if f in ("ticker", "time_stamp") else d[f].isNull())
    trimmed = F.trim(d["ticker"])
    bad_ticker = (F.length(trimmed) == 0) | (F.length(trimmed) > MAX_TICKER_LENGTH)
    bad_time = d["time_stamp"].isNull() | (F.col("_j.fetch_time").isNotNull() & d["fetch_time"].isNull())
    non_finite = F.lit(False)
    for f in PRICES_AND_VOLUME:
        non_finite = non_finite | ~is_finite(d[f])
    return (
        F.when(~F.col("_is_object"), F.lit("malformed"))
        .when(missing, F.lit("missing_field"))
        .when(bad_ticker, F.lit("bad_ticker"))
        .when(bad_time, F.lit("bad_time"))
        .when(non_finite, F.lit("non_finite"))
    )


def judged_messages(records: DataFrame) -> DataFrame:
    """Records with their decoded fields and ``reason`` (NULL when loadable)."""
    p = computed_once(parse_messages(records), {f"_d_{n}": c for n, c in decoded_fields().items()})
    d = {n: F.col(f"_d_{n}") for n in decoded_fields()}
    return p.select("msg_partition", "msg_offset", "msg_value", "msg_time", *d.values(), _reason(d).alias("reason"))


def ingest_quarantine(judged: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Records that cannot be loaded, with the first failing check."""
    cols = ["msg_partition", "msg_offset", "reason"] + (["msg_value", "msg_time"] if keep_raw else [])
    return judged.filter(F.col("reason").isNotNull()).select(*cols)


def conform_schema(judged: DataFrame) -> DataFrame:
    """Loadable records as typed bar-table rows carrying their fetch time."""
    def d(name: str) -> Column:
        return F.col(f"_d_{name}")

    return judged.filter(F.col("reason").isNull()).select(
        "msg_partition",
        "msg_offset",
        F.upper(F.trim(d("ticker"))).alias("ticker"),
        d("time_stamp").alias("time_stamp"),
        d("open").alias("open"),
        d("close").alias("close"),
        d("high").alias("high"),
        d("low").alias("low"),
        d("number_transactions").alias("number_transactions"),
        round_half_away(d("volume")).alias("volume"),
        d("vwap").alias("volume_weighted_avg"),
        d("fetch_time").alias("fetch_time"),
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Quarantined records per UTC day of msg_time and reason."""
    return (
        quarantined.withColumn("day", F.to_date("msg_time"))
        .groupBy("day", "reason")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("msg_time").alias("first_msg_time"),
            F.max("msg_time").alias("last_msg_time"),
        )
    )


def bar_revisions(loadable: DataFrame) -> DataFrame:
    """Keys the topic delivered in more than one version, with volume spread and fetch span."""
    version = F.struct("open", "high", "low", "close", "volume", "volume_weighted_avg", "number_transactions")
    return (
        loadable.groupBy("ticker", "time_stamp")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(version).alias("versions"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.min("fetch_time").alias("first_fetch"),
            F.max("fetch_time").alias("last_fetch"),
        )
        .filter(F.col("versions") >= 2)
    )


def publish_audit(records: DataFrame) -> DataFrame:
    """One row per publish run (records sharing a parsed fetch_time).

    Two aggregates: per (run, ticker text, time_stamp text) first, which is
    combined map-side, then per run. Equal message bytes always share the
    first-level group, so distinct values add up across groups.
    """
    p = parse_messages(records)
    fetch = instant("fetch_time")
    runs = p.filter(F.col("_is_object") & fetch.isNotNull()).select(
        fetch.alias("fetch_time"),
        F.col("_j.ticker").alias("_ticker"),
        F.col("_j.time_stamp").alias("_ts"),
        "msg_value",
        "msg_time",
    )
    per_bar = runs.groupBy("fetch_time", "_ticker", "_ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("msg_value").alias("nd"),
        F.min("msg_time").alias("t0"),
        F.max("msg_time").alias("t1"),
    )
    repeated = (F.col("n") > 1) & F.col("_ticker").isNotNull() & F.col("_ts").isNotNull()
    return (
        per_bar.groupBy("fetch_time")
        .agg(
            F.sum("n").alias("messages"),
            F.sum("nd").alias("distinct_values"),
            F.count_distinct("_ticker").alias("tickers"),
            F.min("t0").alias("first_msg_time"),
            F.max("t1").alias("last_msg_time"),
            F.max(repeated).alias("republished"),
        )
        .select(
            "fetch_time",
            "messages",
            "distinct_values",
            (F.col("messages") - F.col("distinct_values")).alias("copies"),
            "tickers",
            "first_msg_time",
            "last_msg_time",
            "republished",
        )
    )


def message_probe(records: DataFrame, limit: int = 10) -> DataFrame:
    """Count up to ``limit`` records from the start; zero fails the probe."""
    n = records.limit(limit).agg(F.count(F.lit(1)).alias("message_count"))
    return n.withColumn("passed", F.col("message_count") > 0)
