"""barwatch: market-bar ingestion, data quality and anomaly detection on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function (see
``barwatch.operators``); the runnable jobs that read stored tables by path live
in ``barwatch.plans``; Structured Streaming jobs live in ``barwatch.streaming``.
"""

__all__ = ["session", "schemas"]
