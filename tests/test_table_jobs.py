"""Jobs that write or plan: purge, publish, repair, backfill, the scheduled run. All rows are made up for the test."""

import json
import math
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import data_dir
from barwatch.operators import quality as Q
from barwatch.operators.bars import distinct_bars
from barwatch.operators.ingest import publish_audit
from barwatch.operators.reconcile import repaired_bars
from barwatch.plans import ingestion, jobs
from barwatch.plans.store import BarTable
from barwatch.schemas import BAR_COLUMNS, BAR_SCHEMA
from barwatch.sources import tables, topic
from barwatch.sources.watchlist import watched_tickers


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def bar(ticker, time, close=10.0, volume=5, **values):
    row = {"open": 10.0, "close": close, "high": 11.0, "low": 9.0, "number_transactions": 1, "volume": volume, "volume_weighted_avg": 10.0} | values
    return (ticker, at(time), *[row[c] for c in BAR_COLUMNS[2:]])


def test_purge_deletes_the_rows_for_good(spark, tmp_path):
    rows = [bar("A", t) for t in ("2026-03-01 10:00", "2026-03-02 10:00", "2026-03-09 11:00", "2026-03-09 12:00", "2026-03-10 10:00")]
    location = f"{tmp_path}/bars"
    table = BarTable.create(spark, location, spark.createDataFrame(rows, BAR_SCHEMA))
    assert table.purge("2026-03-16 12:00:00", days=7) == (3, 2)
    assert spark.read.parquet(location).count() == 2
    again = BarTable(spark, f"{table.name}_again", location)
    again.register()
    assert again.purge("2026-03-16 12:00:00", days=7) == (0, 2)
    assert {r.time_stamp.hour for r in again.bars().collect()} == {12, 10}


def test_a_valid_scheduled_run_purges(spark, tmp_path):
    # One fresh bar by message, one stored within the hour, one that has expired.
    message = {"ticker": "A", "time_stamp": "2026-03-27T19:00:00Z", "fetch_time": "2026-03-27T19:05:00", "open": 1, "high": 1, "low": 1, "close": 1, "volume": 1}
    records = [(1, 0, "t", bytearray(b"A"), bytearray(json.dumps(message).encode()), at("2026-03-27 19:05"))]
    spark.createDataFrame(records, "msg_offset long, msg_partition int, topic string, msg_key binary, msg_value binary, msg_time timestamp").write.parquet(f"{tmp_path}/bar_messages.parquet")
    spark.createDataFrame([bar("A", "2026-03-27 18:45"), bar("A", "2026-03-02 15:00")], BAR_SCHEMA).write.parquet(f"{tmp_path}/ohlc_table.parquet")
    spark.createDataFrame([(" a\t",)], "ticker string").write.parquet(f"{tmp_path}/watchlist.parquet")
    report = jobs.scheduled_run(spark, str(tmp_path)).first()
    assert (report.failed_check, report.table_rows, report.deleted_records) == (None, 3, 1)


def test_publishing_again_leaves_one_copy(spark, tmp_path):
    spark.createDataFrame([bar("A", "2026-03-02 10:00"), bar("B", "2026-03-02 10:00"), bar("B", "2026-03-02 10:00")], BAR_SCHEMA).write.parquet(f"{tmp_path}/ohlc_table.parquet")
    first = sorted(map(tuple, ingestion.topic_publish(spark, str(tmp_path)).collect()))
    assert sorted(map(tuple, ingestion.topic_publish(spark, str(tmp_path)).collect())) == first
    assert [key for key, _ in first] == ["A", "B", "B"]


def test_records_that_a_topic_holds_are_not_sent_again(spark):
    schema = "msg_key string, msg_value string"
    batch = spark.createDataFrame([("A", "1"), ("B", "2"), ("B", "2")], schema)
    assert topic.unsent(batch, spark.createDataFrame([("B", "2"), ("C", "3")], schema)).collect() == [("A", "1"), ("B", "2")]


def test_publish_audit_needs_whole_instants(spark):
    values = [json.dumps({"ticker": "A", "fetch_time": t}).encode() for t in ("12:30:00", "2026", "2026-03-02T10:00:00")]
    records = [(0, i, bytearray(v), at("2026-03-02 10:00")) for i, v in enumerate(values)]
    got = publish_audit(spark.createDataFrame(records, "msg_partition int, msg_offset long, msg_value binary, msg_time timestamp")).collect()
    assert [(r.fetch_time.hour, r.messages) for r in got] == [(10, 1)]


def test_tickers_lose_all_white_space_around_them(spark):
    typed = spark.createDataFrame([(t,) for t in (" aa", "AA\t", "\nAa \r\n", " \t", "b b", None)], "ticker string")
    assert sorted(r.ticker for r in watched_tickers(typed).collect()) == ["AA", "B B"]


def test_repairing_twice_changes_nothing(spark):
    hours = [f"2026-03-02 {h:02}:00" for h in range(8)]
    table = [
        bar("A", hours[0]),
        bar("A", hours[0]),  # an exact repeat
        bar("A", hours[1]),
        bar("A", hours[1], volume=6),  # a conflict
        bar("A", hours[2], close=12.0),  # above the high
        bar("A", hours[3], close=None),
        bar("A", hours[4], volume=None),
    ]
    vendor = [bar("A", hours[0], volume=9), bar("A", hours[1], volume=7), bar("A", hours[2]), bar("A", hours[3], close=math.inf), bar("A", hours[5]), bar("A", hours[6], low=0.0)]
    frames = [spark.createDataFrame(rows, BAR_SCHEMA) for rows in (table, vendor)]
    once = repaired_bars(*frames)
    got = {r.time_stamp.hour: (r.action, r.volume) for r in once.collect()}
    assert got == {0: ("kept", 5), 1: ("replaced", 7), 2: ("replaced", 5), 3: (None, None), 4: (None, None), 5: ("added", 5), 6: (None, None)}
    stored = once.filter("action is not null").select(*BAR_COLUMNS)
    again = repaired_bars(stored, frames[1]).filter("action is not null")
    assert {r.action for r in again.collect()} == {"kept"}
    assert again.select(*BAR_COLUMNS).exceptAll(stored).isEmpty() and again.count() == stored.count()


def test_backfill_requests_join_days_over_weekends(spark):
    start, end = "2026-03-02 00:00:00", "2026-03-13 23:00:00"
    every_hour = [at(start) + timedelta(hours=h) for h in range(24 * 12)]
    # A misses Thursday to Monday, B one hour a week later, and C has no bar at all; X is not watched.
    lacks = {"A": lambda t: date(2026, 3, 5) <= t.date() <= date(2026, 3, 9), "B": lambda t: t in (at("2026-03-03 15:00"), at("2026-03-11 15:00"))}
    stored = [(t, time) for t, missing in lacks.items() for time in every_hour if not missing(time)] + [("X", every_hour[0])]
    watched = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    got = Q.backfill_plan(spark.createDataFrame(stored, "ticker string, time_stamp timestamp"), watched, start, end, calls_per_minute=3).collect()
    assert {(r.ticker, r.from_date.day, r.to_date.day, r.missing_hours) for r in got} == {("A", 5, 9, 21), ("B", 3, 3, 1), ("B", 11, 11, 1), ("C", 2, 13, 70)}
    assert sorted(r.call_minute for r in got) == [0, 0, 0, 1]


def test_follow_up_and_incidents_look_at_the_right_bars(spark):
    from barwatch.operators.follow_up import anomaly_incidents, with_outcome

    moved = {"open": 10.0, "high": 20.0}
    rows = [
        bar("A", "2026-03-02 10:00", close=20.0, **moved),
        bar("A", "2026-03-03 10:00", close=15.0, **moved),  # exactly 24 hours later: the same incident
        bar("A", "2026-03-04 10:01", close=0.0, low=0.0),
        bar("B", "2026-03-02 10:00", close=None),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    outcomes = {(r.ticker, r.time_stamp.day): r.outcome for r in with_outcome(bars).collect()}
    assert outcomes == {("A", 2): 0.25, ("A", 3): None, ("A", 4): None, ("B", 2): None}
    got = [(r.ticker, r.start_time.day, r.end_time.day, r.price_change) for r in anomaly_incidents(bars).orderBy("ticker", "start_time").collect()]
    assert got[0] == ("A", 2, 3, 0.5) and got[1][:3] == ("A", 4, 4)


def test_tables_are_compared_once_for_rescoring(spark):
    before = distinct_bars(tables.ohlc_table(spark, data_dir("sf0.001")))
    after = before.withColumn("close", F.when(F.hour("time_stamp") == 15, F.col("close") * 2).otherwise(F.col("close")))
    _, starts = jobs.rescore(before, after)
    assert starts.count() > 0
    assert "Join" not in starts._jdf.queryExecution().optimizedPlan().toString()
