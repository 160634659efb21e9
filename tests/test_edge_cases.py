"""Empty batches, days that lose all rows, and malformed messages."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barwatch.functions.exprs import round_half_away
from barwatch.operators.ingest import judged_messages
from barwatch.operators.reconcile import agree
from barwatch.plans.store import ANOMALY_SCHEMA, AnomalyTable, BarTable
from barwatch.schemas import BAR_COLUMNS

BARS = "ticker string, time_stamp timestamp, open double, close double, high double, low double, volume bigint, volume_weighted_avg double, number_transactions bigint"


def bars(spark, *times):
    rows = [("A", dt.datetime.fromisoformat(t), 1.0, 1.0, 1.0, 1.0, 5, 1.0, 1) for t in times]
    return spark.createDataFrame(rows, BARS).select(*BAR_COLUMNS)


@pytest.fixture
def table(spark, tmp_path):
    name = f"edge_{uuid.uuid4().hex[:8]}"
    yield BarTable.create(spark, f"{tmp_path}/bars", bars(spark, "2025-01-01 10:00", "2025-01-09 10:00"), name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_an_empty_batch_changes_nothing(spark, table):
    assert table.upsert(bars(spark).withColumn("fetch_time", F.lit(None).cast("timestamp"))) == 0
    assert table.bars().count() == 2


def test_purge_drops_a_cutoff_day_with_expired_rows_only(table):
    assert table.purge("2025-01-08 12:00:00", days=7) == (1, 1)


def test_a_day_that_loses_its_last_anomaly_is_cleared(spark, tmp_path):
    stored, scored = AnomalyTable(spark, f"{tmp_path}/anomalies"), bars(spark, "2025-01-01 10:00")
    none = spark.createDataFrame([], ANOMALY_SCHEMA)
    stored.replace(scored, none)
    assert stored.read().count() == 0
    row = scored.selectExpr("ticker", "time_stamp", "'gap' anomaly_type", "1d metric", "1d threshold", "1d confidence")
    stored.replace(scored, row)
    assert stored.read().count() == 1
    stored.replace(scored, none)
    assert stored.read().count() == 0


def test_messages_must_be_one_object_with_full_instants(spark):
    # Made-up messages, most of them deliberately malformed.
    body = '{"ticker":"A","time_stamp":"%s","open":1,"high":1,"low":1,"close":NaN,"volume":1}'
    good = body.replace("NaN", "1")
    texts = {
        good % "2025-01-01T10:00:00Z": None,
        good % "2025-01-01T10:00:00Z" + " tail": "malformed",
        good % "2025-01-01T10:00:00Z" + "{}": "malformed",
        good % "2025-01-01T10:00:00Z" + "] tail": "malformed",
        good % "12:30:00": "bad_time",
        good % "2026": "bad_time",
        body % "2025-01-01T10:00:00Z": "non_finite",
    }
    rows = [(0, i, bytearray(t.encode()), None) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_value binary, msg_time timestamp")
    got = {r.msg_offset: r.reason for r in judged_messages(records).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_infinite_values_agree_with_themselves_only(spark):
    df = spark.sql("SELECT double('inf') i, double('nan') n, 12.3d x, 1e300 big")
    row = df.select(*(agree(F.col(a), F.col(b), True) for a, b in ("ii", "nn", "ix", "nx", "xx"))).first()
    assert tuple(row) == (True, True, False, False, True)
    assert df.select(round_half_away("big")).first()[0] is None
