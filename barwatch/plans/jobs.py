"""The scheduled jobs: the detection run, the hourly run and re-scoring after merges.

Scoring one window of bars needs earlier bars as context, but never the whole
history: the 24-hour frames of a bar at t reach back to t - 24 h, and the
returns inside those frames need each bar's previous close. So the context of
the bars in [lo, as_of) is every bar in [lo - 24 h, as_of) plus, per ticker,
the one bar just before that span (its *anchor*). Anchors are looked up in a
bounded lookback first; only tickers without a bar there fall back to a scan
of their older history, so the hourly job stays pruned to a few dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.exprs import MICROS_PER_HOUR, hours_before, ts_literal
from barwatch.operators import filters as FL
from barwatch.operators import ingest as IG
from barwatch.operators import quality as Q
from barwatch.operators import rules as R
from barwatch.operators.bars import distinct_bars
from barwatch.operators.features import feature_table
from barwatch.plans.checks import CHECK_AS_OF, RETENTION_DAYS
from barwatch.plans.store import ANOMALY_COLUMNS, AnomalyTable, BarTable, newest_per_key
from barwatch.schemas import BAR_COLUMNS, BAR_KEY
from barwatch.session import checkpoint_root, new_run_dir
from barwatch.sources import tables
from barwatch.sources.watchlist import watched_tickers

DETECTION_AS_OF = CHECK_AS_OF
SCHEDULED_AS_OF = "2026-03-27 19:30:00"
SCORED_HOURS = 24
CONTEXT_HOURS = 24
ANCHOR_LOOKBACK_DAYS = 7


def _latest_per_ticker(bars: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*BAR_COLUMNS), F.col("time_stamp")).alias("_b")
    return bars.groupBy("ticker").agg(best).select("_b.*")


def scoring_context(bars: DataFrame, lower: DataFrame, end: str | None = None) -> DataFrame:
    """Distinct bars that scoring from ``lower`` on needs: rows at or after ``lo`` plus each ticker's anchor.

    ``lower`` has one row per ticker with ``lo``, the start of its context span;
    ``bars`` is the raw table (repeats folded here). With ``end``, rows at or
    after it are ignored. Key folding is per key, so filtering on time first
    gives the same rows as folding the whole table.
    """
    if end is not None:
        bars = bars.filter(F.col("time_stamp") < ts_literal(end))
    lower = lower.select("ticker", "lo")
    scoped = bars.join(lower, "ticker")
    recent = distinct_bars(scoped.filter(F.col("time_stamp") >= F.col("lo")).select(*BAR_COLUMNS))
    lookback = F.col("lo") - F.expr(f"INTERVAL {ANCHOR_LOOKBACK_DAYS} DAYS")
    near = distinct_bars(
        scoped.filter((F.col("time_stamp") < F.col("lo")) & (F.col("time_stamp") >= lookback)).select(*BAR_COLUMNS)
    )
    anchors = _latest_per_ticker(near)
    unanchored = lower.join(anchors.select("ticker"), "ticker", "left_anti")
    if unanchored.limit(1).count() > 0:
        far_scope = bars.join(unanchored, "ticker")
        far = distinct_bars(
            far_scope.filter(F.col("time_stamp") < F.col("lo") - F.expr(f"INTERVAL {ANCHOR_LOOKBACK_DAYS} DAYS")).select(
                *BAR_COLUMNS
            )
        )
        anchors = anchors.unionByName(_latest_per_ticker(far))
    return recent.unionByName(anchors)


def score_window(bars: DataFrame, lower: DataFrame, end: str | None = None) -> DataFrame:
    """Rule rows (``fired`` array) for the bars at or after each ticker's ``start``.

    ``lower`` holds (ticker, start); context reaches ``CONTEXT_HOURS`` further back.
    """
    lower = lower.select("ticker", "start", (F.col("start") - F.expr(f"INTERVAL {CONTEXT_HOURS} HOURS")).alias("lo"))
    context = scoring_context(bars, lower, end)
    scored = R.fired_rules(feature_table(context))
    starts = lower.select("ticker", "start")
    return scored.join(starts, "ticker").filter(F.col("time_stamp") >= F.col("start"))


def anomaly_rows(scored: DataFrame) -> DataFrame:
    """Every fired rule plus the composite, in the stored anomaly shape."""
    return R.rows_of_fired(scored).select(*ANOMALY_COLUMNS).unionByName(R.composite_rows(scored))


def detect(bars: DataFrame, as_of: str, store: AnomalyTable, hours: int = SCORED_HOURS) -> DataFrame:
    """Score bars in [as_of - hours, as_of) and replace their rows in ``store``; returns the new rows."""
    start = hours_before(as_of, hours)
    window_tickers = (
        bars.filter((F.col("time_stamp") >= start) & (F.col("time_stamp") < ts_literal(as_of)))
        .select("ticker")
        .distinct()
        .withColumn("start", start)
    )
    # Stored, as the anomalies, the composites and the scored keys all come from it.
    scored = _persisted(bars.sparkSession, score_window(bars, window_tickers, as_of).select(*BAR_KEY, "fired"), new_run_dir(bars.sparkSession, "scored"))
    rows = anomaly_rows(scored)
    store.replace(scored.select(*BAR_KEY), rows)
    lo, hi = start, ts_literal(as_of)
    return store.read().filter((F.col("time_stamp") >= lo) & (F.col("time_stamp") < hi))


def anomaly_detection_run(spark: SparkSession, root: str, as_of: str = DETECTION_AS_OF) -> DataFrame:
    """The detection job over the stored table at ``as_of``, into a fresh anomaly table."""
    store = AnomalyTable(spark, new_run_dir(spark, "anomalies") + "/anomalies")
    return detect(tables.ohlc_table(spark, root), as_of, store)


# ---- re-scoring after a merge -----------------------------------------------


def changed_keys(before: DataFrame, after: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """(ticker, time_stamp) whose distinct bar differs, appears or disappears between two tables.

    ``candidates`` (the keys a merge touched) limits the comparison to those keys.
    """
    if candidates is not None:
        keys = candidates.select(*BAR_KEY).distinct()
        before = before.join(keys, BAR_KEY, "left_semi")
        after = after.join(keys, BAR_KEY, "left_semi")
    b = distinct_bars(before).select(*BAR_KEY, F.struct(*BAR_COLUMNS[2:]).alias("_v"))
    a = distinct_bars(after).select(*BAR_KEY, F.struct(*BAR_COLUMNS[2:]).alias("_w"))
    return b.join(a, BAR_KEY, "full_outer").filter(~F.col("_v").eqNullSafe(F.col("_w"))).select(*BAR_KEY)


def rescore(before: DataFrame, after: DataFrame, candidates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Anomaly changes from ``before`` to ``after`` and the (ticker, start) spans re-scored.

    A bar's rules depend on its own row, the 24 hours before it and the previous
    close, so a changed key at s can only move bars at or after s. Each ticker
    with a changed key is re-scored from its earliest change on, in both
    versions; every other bar keeps its anomalies.
    """
    checkpoint_root(before.sparkSession)
    # One small row per ticker, stored, as the tables would be compared again for each of its many uses.
    starts = changed_keys(before, after, candidates).groupBy("ticker").agg(F.min("time_stamp").alias("start")).checkpoint()
    old = R.rows_of_fired(score_window(before, starts)).select("ticker", "time_stamp", "anomaly_type", F.col("confidence").alias("confidence_before"))
    new = R.rows_of_fired(score_window(after, starts)).select("ticker", "time_stamp", "anomaly_type", F.col("confidence").alias("confidence_after"))
    both = old.join(new, ["ticker", "time_stamp", "anomaly_type"], "full_outer")
    cb, ca = F.col("confidence_before"), F.col("confidence_after")
    differs = F.abs(cb - ca) > F.lit(1e-9) * F.greatest(F.abs(cb), F.abs(ca))
    change = F.when(cb.isNull(), "added").when(ca.isNull(), "removed").when(differs, "changed")
    out = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("ticker", "time_stamp", "anomaly_type", "change", "confidence_before", "confidence_after"), starts


def anomaly_rescoring(spark: SparkSession, root: str) -> DataFrame:
    """Merge every loadable message into a copy of the table and report the anomalies that moved.

    The stored anomaly table starts in the before state and is brought to the
    after state by replacing the re-scored spans only.
    """
    run = new_run_dir(spark, "rescoring")
    raw = tables.ohlc_table(spark, root)
    batch = _persisted(spark, IG.conform_schema(IG.judged_messages(tables.bar_messages(spark, root))), f"{run}/loadable")
    base = raw.withColumn("fetch_time", F.lit(None).cast("timestamp"))
    table = BarTable.create(spark, f"{run}/bars", newest_per_key(base))
    anomalies = AnomalyTable(spark, f"{run}/anomalies")
    anomalies.replace(distinct_bars(raw).select(*BAR_KEY), R.anomaly_confidence(distinct_bars(raw)).select(*ANOMALY_COLUMNS))
    before = raw
    table.upsert(batch)
    after = table.bars()
    # The merge also settles conflicting rows of keys that are not in the batch, so all keys are compared.
    changes, starts = rescore(before, after)
    changes = _persisted(spark, changes, f"{run}/changes")
    rescored = score_window(after, starts)
    anomalies.replace(rescored.select(*BAR_KEY), R.rows_of_fired(rescored).select(*ANOMALY_COLUMNS))
    return changes


def _persisted(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared run folder and read it back, cutting its lineage."""
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---- the scheduled hourly run -----------------------------------------------

SCHEDULED_SCHEMA = (
    "market_state string, ingested_records bigint, quarantined_records bigint, table_rows bigint, "
    "anomaly_rows bigint, recent_count bigint, missing_count bigint, invalid_count bigint, "
    "failed_check string, processed_records bigint, deleted_records bigint"
)


def market_state_at(spark: SparkSession, as_of: str) -> str:
    return spark.range(1).select(FL.market_state(ts_literal(as_of)).alias("s")).first()["s"]


def scheduled_run(spark: SparkSession, root: str, as_of: str = SCHEDULED_AS_OF) -> DataFrame:
    """One hourly run at ``as_of``: gate, ingest, detect, validate, purge if validation passed.

    Every step uses the same ``as_of``. A closed market returns the state alone
    and touches nothing.
    """
    state = market_state_at(spark, as_of)
    if state != "market_open":
        return spark.createDataFrame([(state,) + (None,) * 10], SCHEDULED_SCHEMA)
    run = new_run_dir(spark, "scheduled")
    judged = IG.judged_messages(tables.bar_messages(spark, root))
    quarantine = _persisted(spark, IG.ingest_quarantine(judged, keep_raw=True), f"{run}/quarantine")
    loadable = _persisted(spark, IG.conform_schema(judged), f"{run}/loadable")
    base = tables.ohlc_table(spark, root).withColumn("fetch_time", F.lit(None).cast("timestamp"))
    table = BarTable.create(spark, f"{run}/bars", newest_per_key(base))
    table.upsert(loadable)
    bars = table.bars()
    table_rows = bars.count()
    anomalies = detect(bars, as_of, AnomalyTable(spark, f"{run}/anomalies"))
    anomaly_count = anomalies.count()
    watched = watched_tickers(tables.watchlist(spark, root))
    report = Q.quality_report(bars, watched, as_of).first()
    processed = Q.processed_count(bars, as_of).first()["processed_records"]
    deleted = None
    if report["failed_check"] is None:
        deleted, _ = table.purge(as_of, RETENTION_DAYS)
    row = (
        state,
        loadable.count(),
        quarantine.count(),
        table_rows,
        anomaly_count,
        report["recent_count"],
        len(report["missing_tickers"]),
        report["invalid_count"],
        report["failed_check"],
        processed,
        deleted,
    )
    return spark.createDataFrame([row], SCHEDULED_SCHEMA)
