"""Calendar bars and single-print anomalies on trades made up for the test."""

from datetime import date, datetime, timezone

from compare import data_dir
from barwatch.operators import bars as B
from barwatch.operators import rules as R
from barwatch.plans import analytics

TRADES = "tick_id long, ticker string, ts timestamp, price double, size double, conditions array<int>"


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def test_calendar_bars_follow_new_york_dates(spark):
    trades = [
        (1, "AAAA", at("2025-12-31 20:00:00"), 10.0, 1.0, None),
        (2, "AAAA", at("2026-01-01 04:59:59"), 12.0, None, None),  # still December 31 in New York
        (3, "AAAA", at("2026-01-01 05:00:00"), 11.0, 3.0, None),
        (4, "AAAA", at("2026-04-01 01:00:00"), 9.0, 2.0, None),  # March 31 in New York, already on summer time
        (5, "AAAA", at("2026-04-01 04:00:00"), 20.0, 2.0, None),
        (6, "BBBB", at("2026-04-05 12:00:00"), 5.0, None, None),  # a Sunday belongs to the week of the Monday before
    ]
    got = {(r.timespan, r.ticker, r.bar_start): tuple(r[3:]) for r in B.calendar_bars(spark.createDataFrame(trades, TRADES)).collect()}
    assert got[("month", "AAAA", date(2025, 12, 1))] == (10.0, 12.0, 12.0, 10.0, 2, 1, 10.0)
    assert got[("week", "AAAA", date(2025, 12, 29))] == (10.0, 11.0, 12.0, 10.0, 3, 4, 10.75)
    assert got[("quarter", "AAAA", date(2026, 1, 1))] == (11.0, 9.0, 11.0, 9.0, 2, 5, 10.2)
    assert got[("month", "AAAA", date(2026, 4, 1))] == (20.0, 20.0, 20.0, 20.0, 1, 2, 20.0)
    assert got[("year", "AAAA", date(2026, 1, 1))] == (11.0, 20.0, 20.0, 9.0, 3, 7, 13.0)
    assert got[("week", "BBBB", date(2026, 3, 30))] == (5.0, 5.0, 5.0, 5.0, 1, 0, None)
    for timespan in B.CALENDAR_TIMESPANS:
        assert sum(row[4] for key, row in got.items() if key[:2] == (timespan, "AAAA")) == 5


def test_trades_are_read_once_and_hashed(spark, capsys):
    B.calendar_bars(spark.createDataFrame([], TRADES)).explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan
    assert plan.count("Scan") == 1


def test_single_prints_behind_anomalies(spark):
    def hour(start, prices):
        return [(start * 100 + i, "AAAA", at(f"2026-03-02 {start:02}:{i:02}:00"), p, 1.0, [i]) for i, p in enumerate(prices)]

    trades = (
        hour(1, [100.0, 101.0, 150.0, 100.0])  # one high print
        + hour(2, [100.0, 150.0, 150.0, 100.0])  # two share the extreme: no culprit
        + hour(3, [100.0, 120.0])  # both of a two-trade bar, for both rules
        + hour(4, [0.0, 100.0, 100.0])  # a zero divisor never fires
        + hour(5, [100.0, 100.0, 50.0])  # the last one is the close and the low
        + hour(6, [100.0, float("inf"), 101.0])
        + hour(7, [-1.0, 0.0, 1.0])  # without the first, the open and low are zero
    )
    got = {(r.anomaly_type, r.tick_id): (r.metric, r.metric_without) for r in R.single_print_anomalies(spark.createDataFrame(trades, TRADES)).collect()}
    assert got == {
        ("high_low_ratio", 102): (0.5, 0.01),
        ("extreme_move", 300): (0.2, 0.0),
        ("extreme_move", 301): (0.2, 0.0),
        ("high_low_ratio", 300): (0.2, 0.0),
        ("high_low_ratio", 301): (0.2, 0.0),
        ("extreme_move", 502): (-0.5, 0.0),
        ("high_low_ratio", 502): (1.0, 0.0),
        ("extreme_move", 700): (-2.0, None),
    }


def test_copies_of_a_print_are_one_trade(spark):
    high = (2, "AAAA", at("2026-03-02 01:10:00"), 150.0, None, None)
    trades = [(1, "AAAA", at("2026-03-02 01:00:00"), 100.0, 1.0, [1]), high, (3, "AAAA", at("2026-03-02 01:20:00"), 100.0, 1.0, [])]
    for delivered in (trades, trades + [high] * 2, trades * 2):
        found = R.single_print_anomalies(spark.createDataFrame(delivered, TRADES).repartition(3)).collect()
        assert [(r.anomaly_type, r.tick_id, r.conditions, r.metric, r.metric_without) for r in found] == [("high_low_ratio", 2, None, 0.5, 0.0)]
    assert R.single_print_anomalies(spark.createDataFrame([], TRADES)).count() == 0


def test_single_prints_are_found_with_one_shuffle_of_trades(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more broken bars than one task can hold
    try:
        found = analytics.single_print_anomalies(spark, data_dir("sf0.001"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange") == 2  # trades, and bars already combined
