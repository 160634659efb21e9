"""Streaming jobs: live operators against their batch counterparts, restarts and replays."""

import os
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from barwatch.operators import ingest as IG
from barwatch.plans import streams
from barwatch.plans.store import BarTable, newest_per_key
from barwatch.schemas import BAR_COLUMNS
from barwatch.sources import tables
from barwatch.operators import rules as R
from barwatch.operators.bars import distinct_bars
from barwatch.operators.features import feature_table
from barwatch.plans.jobs import anomaly_rows
from barwatch.streaming import alerts, dedup, scoring, trades
from barwatch.streaming.ingest import run_to_end, start_ingest
from barwatch.streaming.sources import parquet_stream, topic_stream

TICK_SCHEMA = "tick_id long, ticker string, ts timestamp, price double, size long, exchange int, received_at timestamp"


def _made_up_trades():
    # Made-up trades: two tickers, a copy of a trade, a NULL size, one trade far
    # behind the stream, and a last hour still open when the log ends.
    t0 = datetime(2026, 3, 2, 14, 0, 0)
    rows = []
    tid = 0
    for minute in range(0, 300, 7):
        for ticker, base in (("AAA", 10.0), ("BBB", 50.0)):
            tid += 1
            ts = t0 + timedelta(minutes=minute, seconds=tid % 50)
            size = None if tid % 11 == 0 else 100 * (tid % 5 + 1)
            rows.append((tid, ticker, ts, base + (tid % 13) * 0.25, size, 1, ts + timedelta(milliseconds=300 + tid)))
    copy = rows[10]
    rows.append(copy)
    late_ts = t0 + timedelta(minutes=20)
    rows.append((10_000, "AAA", late_ts, 99.0, 100, 2, t0 + timedelta(minutes=280, seconds=30)))
    return rows


def _write_one_file_per_arrival(spark, rows, folder):
    # One file per arrival instant, modification times in arrival order, so a
    # file stream taking one file per trigger replays the log record by record.
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    instants = sorted({r[6] for r in rows})
    base = 1_700_000_000
    for i, instant in enumerate(instants):
        path = f"{folder}/part-{i:05d}"
        df.filter(F.col("received_at") == F.lit(instant)).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(f"{path}/{name}", f"{folder}/{i:05d}.parquet")
                os.utime(f"{folder}/{i:05d}.parquet", (base + i, base + i))
    return df


def test_live_bars_match_the_replay_record_by_record(spark):
    work = tempfile.mkdtemp(prefix="live-bars-")
    rows = _made_up_trades()
    log_dir = f"{work}/log"
    os.makedirs(log_dir)
    batch = _write_one_file_per_arrival(spark, rows, log_dir)
    stream = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", "1").parquet(f"{log_dir}/*.parquet")
    query = (
        trades.live_bars(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/ckpt")
        .trigger(availableNow=True)
        .start(f"{work}/bars")
    )
    query.awaitTermination()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p.get("stateOperators", [])
    )
    live = {tuple(r) for r in spark.read.parquet(f"{work}/bars").select(*BAR_COLUMNS).collect()}
    replay = {tuple(r) for r in trades.replay_bars(batch).select(*BAR_COLUMNS).collect()}
    assert replay and live == replay
    assert trades.late_trade_count(batch) == 1
    assert dropped >= 1


def test_replay_drops_the_late_trade_and_keeps_open_hours_back(spark):
    rows = _made_up_trades()
    batch = spark.createDataFrame(rows, TICK_SCHEMA)
    flagged = trades.flag_late(batch)
    assert [r.tick_id for r in flagged.filter("late").collect()] == [10_000]
    bars = trades.replay_bars(batch)
    last_ts = max(r[2] for r in rows)
    assert bars.filter(F.col("time_stamp") + F.expr("INTERVAL 1 HOUR") > F.lit(last_ts - timedelta(hours=2))).count() == 0
    assert bars.filter(F.col("high") == 99.0).count() == 0


def _split_topic(spark, root, folder, parts=3):
    records = tables.bar_messages(spark, root)
    keyed = records.withColumn("_part", F.abs(F.hash("msg_partition", "msg_offset")) % parts)
    for i in range(parts):
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/run{i}")
    return records


def test_only_trades_received_strictly_earlier_make_a_trade_late(spark):
    t0 = datetime(2026, 3, 2, 14, 0, 0)
    at = lambda **after: t0 + timedelta(**after)
    # Made-up trades: all but the last are received within one second.
    rows = [
        (1, "AAA", at(hours=-1), 10.0, 5, 1, t0),
        (2, "AAA", at(hours=-5), 10.0, None, 1, t0),  # at the same instant as the first
        (3, "BBB", at(hours=-4), 10.0, 5, 1, at(microseconds=1)),
        (3, "BBB", at(hours=-4), 10.0, 5, 1, at(microseconds=1)),  # a copy
        (4, "BBB", at(hours=-0.5), 10.0, 5, 1, at(microseconds=2)),
        (5, "AAA", at(hours=-2), 10.0, 5, 1, at(seconds=1)),
    ]
    got = trades.flag_late(spark.createDataFrame(rows, TICK_SCHEMA).repartition(3)).collect()
    assert sorted((r.tick_id, r.prior_max_ts, r.late) for r in got if r.tick_id > 2) == [
        (3, at(hours=-1), True),
        (4, at(hours=-1), False),
        (5, at(hours=-0.5), False),
    ]
    assert sorted((r.tick_id, r.prior_max_ts, r.late) for r in got if r.tick_id < 3) == [(1, None, False), (2, None, False)]


def test_trades_are_dealt_out_once_before_they_become_bars(spark):
    bars = trades.replay_bars(spark.createDataFrame(_made_up_trades(), TICK_SCHEMA))
    plan = bars._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert sum("REPARTITION" in line for line in exchanges) == 1
    assert not any("tick_id" in line for line in exchanges)


def test_ingest_over_restarts_equals_one_batch_upsert(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    split = f"{work}/split"
    records = _split_topic(spark, root, split)
    topic_dir = f"{work}/topic"
    os.makedirs(topic_dir)
    base = tables.ohlc_table(spark, root).withColumn("fetch_time", F.lit(None).cast("timestamp"))
    table = BarTable.create(spark, f"{work}/bars", newest_per_key(base, keep_fetch=True), track_fetch=True)
    # Each run sees one more slice of the topic; the checkpoint carries the
    # committed files over the restart.
    for i in (2, 0, 1):
        for name in os.listdir(f"{split}/run{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{split}/run{i}/{name}", f"{topic_dir}/run{i}-{name}")
        run_to_end(start_ingest(topic_stream(spark, topic_dir), table, f"{work}/quarantine", f"{work}/ckpt"))
    loadable = IG.conform_schema(IG.judged_messages(records))
    expected = newest_per_key(base.unionByName(loadable.select(*BAR_COLUMNS, "fetch_time")))
    got = table.bars()
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*BAR_COLUMNS)).count() == 0
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() == IG.ingest_quarantine(IG.judged_messages(records)).count()
    # A replay from scratch on a new checkpoint changes nothing.
    run_to_end(start_ingest(topic_stream(spark, topic_dir), table, f"{work}/quarantine2", f"{work}/ckpt2"))
    assert table.bars().exceptAll(expected.select(*BAR_COLUMNS)).count() == 0
    assert table.bars().count() == expected.count()


def test_stream_dedup_is_the_distinct_set(spark):
    root = data_dir("odd")
    got = streams.stream_dedup(spark, root)
    loadable = IG.conform_schema(IG.judged_messages(tables.bar_messages(spark, root)))
    expected = loadable.select(*dedup.DEDUP_KEY).distinct()
    assert got.count() == expected.count()
    assert got.select(*dedup.DEDUP_KEY).exceptAll(expected).count() == 0


def test_parquet_stream_reads_a_single_file_table(spark):
    root = data_dir("sf0.001")
    stream = parquet_stream(spark, tables.table_path(root, "ohlc_table"))
    assert stream.isStreaming


def test_alert_feed_over_restarts_emits_each_alert_once(spark, tmp_path):
    root = data_dir("sf0.001")
    bars = tables.ohlc_table(spark, root)
    cut = bars.agg(F.expr("percentile_approx(unix_micros(time_stamp), 0.5)")).first()[0]
    table_dir = tmp_path / "table"
    table_dir.mkdir()
    run = str(tmp_path / "run")
    # The table arrives in two slices split by bar time; each slice is one run.
    for i, part in enumerate((bars.filter(F.unix_micros("time_stamp") < cut), bars.filter(F.unix_micros("time_stamp") >= cut))):
        part.coalesce(1).write.parquet(f"{tmp_path}/slice{i}")
        for name in os.listdir(f"{tmp_path}/slice{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{tmp_path}/slice{i}/{name}", f"{table_dir}/slice{i}.parquet")
        for _ in range(2):
            query = (
                parquet_stream(spark, str(table_dir))
                .writeStream.foreachBatch(lambda df, bid: alerts.alert_batch(df, bid, f"{run}/history", f"{run}/alerts"))
                .option("checkpointLocation", f"{run}/ckpt")
                .trigger(availableNow=True)
                .start()
            )
            run_to_end(query)
    got = alerts.read_alerts(spark, f"{run}/alerts")
    expected = R.anomaly_confidence(distinct_bars(bars)).filter(F.col("confidence") >= alerts.ALERT_CONFIDENCE)
    assert got.count() == got.select(*alerts.ALERT_KEY).distinct().count()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in expected.select(*alerts.ALERT_COLUMNS).collect()}


def test_stream_scoring_marks_bars_behind_the_scored_time(spark):
    root = data_dir("sf0.001")
    scores = streams.stream_scoring(spark, root)
    assert set(scores.columns) >= {"ticker", "time_stamp", "anomaly_type", "confidence", "arrived_late"}
    # One micro-batch: nothing was scored before it, so no bar is behind.
    assert scores.filter("arrived_late").count() == 0
    assert scores.filter((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0


def _expected_scores(spark, root):
    """Batch scores of the stored bars before the stream and all its messages, for the bars that came on it."""
    stored = tables.ohlc_table(spark, root).filter(F.col("time_stamp") < F.lit(streams.LIVE_FROM).cast("timestamp"))
    loadable = IG.conform_schema(IG.judged_messages(tables.bar_messages(spark, root))).select(*BAR_COLUMNS, "fetch_time")
    both = newest_per_key(stored.withColumn("fetch_time", F.lit(None).cast("timestamp")).unionByName(loadable))
    scored = R.fired_rules(feature_table(both)).join(loadable.select("ticker", "time_stamp").distinct(), ["ticker", "time_stamp"])
    return _rounded(anomaly_rows(scored))


def _rounded(rows):
    return sorted((r.ticker, r.time_stamp, r.anomaly_type, round(r.metric, 7), round(r.confidence, 7)) for r in rows.collect())


@pytest.mark.parametrize("in_order", [True, False])
def test_live_scores_over_restarts_equal_batch_scores(spark, tmp_path, in_order):
    root, run, topic_dir = data_dir("sf0.001"), str(tmp_path / "run"), tmp_path / "topic"
    records = tables.bar_messages(spark, root)
    place = F.percent_rank().over(Window.orderBy("msg_time", "msg_partition", "msg_offset")) if in_order else F.pmod(F.hash("msg_offset"), F.lit(3)) / 3
    dealt = records.withColumn("_part", F.least(F.floor(place * 3), F.lit(2)))
    topic_dir.mkdir()
    for i in range(3):  # each run sees one more file of the topic
        dealt.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{tmp_path}/part{i}")
        name = next(n for n in os.listdir(f"{tmp_path}/part{i}") if n.endswith(".parquet"))
        os.rename(f"{tmp_path}/part{i}/{name}", topic_dir / f"{i}.parquet")
        run_to_end(streams.start_scoring(spark, tables.table_path(root, "ohlc_table"), str(topic_dir), run))
    expected = _expected_scores(spark, root)
    assert len(expected) > 50
    assert _rounded(streams.current_scores(spark, run)) == expected
    assert streams.current_scores(spark, run).filter("arrived_late").count() > 0 or in_order


def test_one_run_gives_the_same_scores(spark):
    root = data_dir("sf0.001")
    assert _rounded(streams.stream_scoring(spark, root)) == _expected_scores(spark, root)


@pytest.mark.parametrize("job", ["stream_dedup", "stream_scoring", "stream_ingest"])
def test_small_files_of_the_topic_are_taken_together(spark, tmp_path, job):
    source = data_dir("sf0.001")
    tables.bar_messages(spark, source).repartition(5).write.parquet(f"{tmp_path}/bar_messages.parquet")
    tables.ohlc_table(spark, source).write.parquet(f"{tmp_path}/ohlc_table.parquet")
    runs = Path(spark.conf.get("spark.checkpoint.dir"), "barwatch", job)
    before = set(runs.glob("*"))
    assert getattr(streams, job)(spark, str(tmp_path)).count() > 0
    (run,) = set(runs.glob("*")) - before
    batches = [p for p in (run / "checkpoint/commits").iterdir() if p.name.isdigit()]
    assert len(batches) <= 2  # the second only moves the lateness limit


def test_lateness_limits_multiply_bars_and_not_trades(spark):
    limits = trades.lateness_limits(spark.createDataFrame(_made_up_trades(), TICK_SCHEMA))
    plan = limits._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [ticker" in plan.rsplit("Generate", 1)[1]


def test_versions_of_a_bar_are_compared_where_they_are_built(spark):
    limits = trades.lateness_limits(spark.createDataFrame(_made_up_trades(), TICK_SCHEMA))
    above_versions = limits._jdf.queryExecution().executedPlan().toString().rsplit("Generate", 1)[0]
    assert above_versions.count("Exchange") == 1  # the counts per limit


def _counted_limits(rows, minutes):
    """Late trades, short bars and wrong bars per limit, trade by trade."""
    rows = [r for r in set(rows) if np.isfinite(r[3])]
    ends = lambda ts: ts and (min(ts)[2], max(ts)[2], max(t[2] for t in ts), min(t[2] for t in ts))
    counts = {}
    for m in minutes:
        bars = {}
        for tick_id, ticker, ts, price, _, _, received in rows:
            newest = max((r[2] for r in rows if r[6] < received), default=ts)
            bars.setdefault((ticker, ts.replace(minute=0, second=0, microsecond=0)), []).append((ts, tick_id, price, newest - ts > timedelta(minutes=m)))
        short = [(b, [t for t in b if not t[3]]) for b in bars.values() if any(t[3] for t in b)]
        counts[m] = (sum(len(b) - len(kept) for b, kept in short), len(short), sum(ends(b) != ends(kept) for b, kept in short))
    return counts


def test_lateness_limits_equal_a_count_trade_by_trade(spark):
    t0 = datetime(2026, 3, 2, 14, 0, 0)
    rows = _made_up_trades()
    # More made-up trades, each delivered twice: when they were made, the minutes until they were received, their price.
    for i, (ticker, minute, delay, price) in enumerate(
        [
            ("AAA", 30, 3, 11.0),  # within the range of its bar, which stays right
            ("AAA", 31, 70, 99.0),  # sets the high until a limit drops it
            ("AAA", 100, 10, 1.0),
            ("AAA", 101, 100, 0.5),  # another limit than that of the last one in the same bar
            ("CCC", 20, 200, 5.0),  # the only trade of its bar
            ("BBB", 40, 200, float("nan")),  # no trade at all
            ("BBB", 299, -2_000, 50.0),  # received before it was made, so all that follow are late under each limit
        ]
    ):
        ts = t0 + timedelta(minutes=minute, seconds=30)
        rows += [(20_000 + i, ticker, ts, price, None, 1, ts + timedelta(minutes=delay))] * 2
    on_time = [r for r in rows if r[0] < 10_000]
    for some in (rows, rows[:-2], on_time):
        got = {r[0]: tuple(r[1:]) for r in trades.lateness_limits(spark.createDataFrame(some, TICK_SCHEMA)).collect()}
        assert got == _counted_limits(some, trades.LIMIT_MINUTES)
    assert set(got.values()) == {(0, 0, 0)}  # one row per limit, also when nothing is late
    assert trades.lateness_limits(spark.createDataFrame([], TICK_SCHEMA)).count() == 0


def test_scores_are_only_renewed_where_a_changed_bar_counts():
    bars = np.zeros(200, scoring.BAR)
    bars["at"] = np.arange(200) * 3_600_000_000
    for c in scoring.TIE_BREAK:
        bars[c] = 100 + np.sin(np.arange(200) * len(c))
    revised = bars[50:51].copy()
    revised["close"] += 5
    merged, changed = scoring.merged(bars, revised)
    rows = scoring.affected(merged, changed)
    assert rows.tolist() == list(range(50, 76))  # 24 hours, and one bar more whose first return starts from it
    before, after = (np.stack(list(scoring.indicators(b, np.arange(200)).values())) for b in (bars, merged))
    moved = np.nonzero(~np.isclose(before, after, equal_nan=True).all(axis=0))[0]
    assert len(moved) and set(moved) <= set(rows)


def test_ingestion_writes_the_table_once_per_run(spark, tmp_path, monkeypatch):
    source = data_dir("sf0.001")
    tables.bar_messages(spark, source).repartition(5).write.parquet(f"{tmp_path}/bar_messages.parquet")
    tables.ohlc_table(spark, source).write.parquet(f"{tmp_path}/ohlc_table.parquet")
    monkeypatch.setattr(topic_stream, "__defaults__", (None, None, 1))  # other jobs would take one file at a time
    merges = []
    upsert = BarTable.upsert
    monkeypatch.setattr(BarTable, "upsert", lambda table, batch: merges.append(upsert(table, batch)))
    assert streams.stream_ingest(spark, str(tmp_path)).count() > 0
    assert len(merges) == 1
