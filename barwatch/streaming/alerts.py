"""The alert feed: one alert per high-confidence anomaly of the bars that arrive.

Each micro-batch runs one ``foreachBatch`` step and keeps everything it needs in
folders under its run directory, so a restarted query resumes from its
checkpoint and a replayed batch rewrites only its own output:

* the bars delivered so far, an append-only history whose exact repeats are
  folded when read, so a replay that appends a batch again is harmless;
* the alerts of each batch in its own ``batch_id=N`` folder, overwritten when
  the batch is replayed.

Each batch re-scores, per ticker, the bars from the earliest bar it delivered
onward, with 24 hours of earlier bars (and the previous bar) as context, so a
late bar also updates the bars after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.exprs import utc_date
from barwatch.operators import rules as R
from barwatch.plans.jobs import score_window
from barwatch.schemas import BAR_COLUMNS

ALERT_CONFIDENCE = 0.8
ALERT_KEY = ["ticker", "time_stamp", "anomaly_type"]
ALERT_COLUMNS = ALERT_KEY + ["confidence"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (partition pruned), or None."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("batch_id") < batch_id)


def append_history(batch: DataFrame, history_dir: str) -> None:
    batch.select(*BAR_COLUMNS).withColumn("bar_date", utc_date("time_stamp")).write.mode("append").partitionBy(
        "bar_date"
    ).parquet(history_dir)


def rescored(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Rule rows (``fired``) of every bar at or after each ticker's earliest delivered bar."""
    starts = batch.groupBy("ticker").agg(F.min("time_stamp").alias("start"))
    return score_window(history.select(*BAR_COLUMNS), starts)


def alert_batch(batch: DataFrame, batch_id: int, history_dir: str, alerts_dir: str) -> None:
    """New alerts of one batch: rule rows at or above the alert confidence not alerted before."""
    spark = batch.sparkSession
    append_history(batch, history_dir)
    schema = batch.select(*BAR_COLUMNS).schema.add("bar_date", "date")
    history = spark.read.schema(schema).parquet(history_dir)
    hits = R.rows_of_fired(rescored(history, batch)).filter(F.col("confidence") >= ALERT_CONFIDENCE)
    earlier = _earlier_batches(spark, alerts_dir, batch_id)
    if earlier is not None:
        hits = hits.join(earlier.select(*ALERT_KEY), ALERT_KEY, "left_anti")
    hits.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Every stored alert; empty when no batch has run."""
    if not _exists(spark, alerts_dir):
        return spark.createDataFrame([], "ticker string, time_stamp timestamp, anomaly_type string, confidence double")
    return spark.read.parquet(alerts_dir).select(*ALERT_COLUMNS)
