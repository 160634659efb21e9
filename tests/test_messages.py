"""Topic decoding, quarantine and conformance against a plain-Python reading of each record."""

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from barwatch.operators import ingest as IG
from barwatch.sources import tables, topic
from barwatch.sources.topic import ISO_MICROS


def _instant(text):
    if not isinstance(text, str):
        return None
    try:
        t = datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return None


def expected_reason(raw: bytes | None):
    if raw is None:
        return "malformed", None
    try:
        obj = json.loads(raw.decode("utf-8"))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    nums = {f: _num(obj.get(f)) for f in ("open", "high", "low", "close", "volume")}
    if obj.get("ticker") is None or obj.get("time_stamp") is None or any(v is None for v in nums.values()):
        return "missing_field", obj
    t = str(obj["ticker"]).strip()
    if len(t) == 0 or len(t) > 10:
        return "bad_ticker", obj
    if _instant(obj["time_stamp"]) is None or (obj.get("fetch_time") is not None and _instant(obj["fetch_time"]) is None):
        return "bad_time", obj
    if any(not math.isfinite(v) for v in nums.values()):
        return "non_finite", obj
    return None, obj


@pytest.fixture(scope="module")
def records(spark, root):
    return tables.bar_messages(spark, root)


def test_quarantine_and_conform_cover_every_record_once(spark, records):
    judged = IG.judged_messages(records)
    got = {(r.msg_partition, r.msg_offset): r.reason for r in IG.ingest_quarantine(judged).collect()}
    loaded = {(r.msg_partition, r.msg_offset): r for r in IG.conform_schema(judged).collect()}
    assert not set(got) & set(loaded)
    raw = records.select("msg_partition", "msg_offset", "msg_value").collect()
    assert len(got) + len(loaded) == len(raw)
    for r in raw:
        reason, obj = expected_reason(r.msg_value)
        key = (r.msg_partition, r.msg_offset)
        assert got.get(key) == reason, (key, r.msg_value)
        if reason is None:
            row = loaded[key]
            assert row.ticker == obj["ticker"].strip().upper()
            assert row.time_stamp == _instant(obj["time_stamp"])
            assert row.close == obj["close"] and row.open == obj["open"]
            assert row.volume == int(math.floor(abs(obj["volume"]) + 0.5)) * (1 if obj["volume"] >= 0 else -1)
            assert row.volume_weighted_avg == obj.get("vwap")
            assert row.number_transactions == obj.get("number_transactions")


def test_decode_keeps_corrupt_text_and_nan_tokens(spark):
    # Made-up messages covering the shapes the topic carries.
    rows = [
        (0, 1, b'{"ticker": "ABCD", "open": 1.5, "high": NaN, "low": 1.0, "close": 1.2, "volume": 10.0}'),
        (0, 2, b'{"ticker": "ABCD", "open": 267.031, "high": 269'),
        (0, 3, b'[1, 2]'),
        (0, 4, b'{"ticker": "ab", "open": "x", "volume": -Infinity, "number_transactions": 5}'),
        (0, 5, None),
    ]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_value binary").withColumn(
        "msg_time", F.current_timestamp()
    )
    out = {r.msg_offset: r for r in topic.message_decode(df).collect()}
    assert math.isnan(out[1].high) and out[1].corrupt is None and out[1].open == 1.5
    assert out[2].ticker is None and out[2].corrupt.startswith('{"ticker"')
    assert out[3].corrupt == "[1, 2]"
    assert out[4].open is None and out[4].volume == float("-inf") and out[4].number_transactions == 5
    assert out[5].corrupt is None and out[5].ticker is None
    reasons = {r.msg_offset: r.reason for r in IG.ingest_quarantine(IG.judged_messages(df)).collect()}
    assert reasons == {1: "missing_field", 2: "malformed", 3: "malformed", 4: "missing_field", 5: "malformed"}


def test_encode_round_trips_exactly(spark, root):
    bars = tables.ohlc_table(spark, root)
    enc = topic.message_encode(bars, F.to_timestamp(F.lit("2026-03-27 20:00:00")))
    rows = enc.collect()
    src = {(r.ticker, r.time_stamp): r for r in bars.collect()}
    assert len(rows) == bars.count()
    for r in rows[:2000]:
        msg = json.loads(r.msg_value)
        assert set(msg) == {"ticker", "time_stamp", "open", "high", "low", "close", "volume", "vwap",
                            "number_transactions", "fetch_time"}
        assert msg["fetch_time"] == "2026-03-27T20:00:00.000000Z"
        assert r.msg_key == msg["ticker"]
        b = src[(r.ticker, r.time_stamp)]
        assert _instant(msg["time_stamp"]) == r.time_stamp
        for f in ("open", "high", "low", "close"):
            v = getattr(b, f)
            assert (msg[f] is None and v is None) or msg[f] == v or (math.isnan(v) and math.isnan(msg[f]))
    assert ISO_MICROS.endswith("'Z'")


def test_each_message_is_parsed_once(spark, root):
    loadable = IG.conform_schema(IG.judged_messages(tables.bar_messages(spark, root)))
    plan = loadable._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # its fields, and whether anything follows them
