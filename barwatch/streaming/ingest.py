"""Restartable ingestion of the bar topic into the stored bar table.

Each micro-batch is judged record by record: unloadable records go to the
quarantine folder of that batch, loadable ones are merged into the table with
the keyed upsert. Both writes are idempotent per batch id (the quarantine
folder of a batch is overwritten, the upsert keeps the newest fetch per key),
so a batch replayed after a failure changes nothing. The checkpoint records
the committed offsets, so a restarted run resumes after the last committed
batch; ``availableNow`` runs drain what is there and stop.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barwatch.operators import ingest as IG
from barwatch.plans.store import BarTable

log = logging.getLogger(__name__)


def ingest_batch(batch: DataFrame, batch_id: int, table: BarTable, quarantine_dir: str) -> None:
    """Quarantine and upsert one micro-batch; safe to run again for the same batch id."""
    judged = IG.judged_messages(batch)
    # Only the quarantine keeps texts, so those of loadable records needn't be held.
    judged = judged.withColumn("msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))).persist()
    try:
        (
            IG.ingest_quarantine(judged, keep_raw=True)
            .write.mode("overwrite")
            .parquet(f"{quarantine_dir}/batch_id={batch_id}")
        )
        loadable = IG.conform_schema(judged)
        if loadable.limit(1).count() > 0:
            table.upsert(loadable)
    finally:
        judged.unpersist()


def start_ingest(
    records: DataFrame, table: BarTable, quarantine_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start draining topic ``records`` (a stream) into ``table``."""
    writer = (
        records.writeStream
        .foreachBatch(lambda df, bid: ingest_batch(df, bid, table, quarantine_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> dict:
    """Wait for an ``availableNow`` run to stop; returns its last progress (or {})."""
    query.awaitTermination()
    progress = query.lastProgress or {}
    log.info("stream run %s stopped after batch %s", query.id, progress.get("batchId"))
    return progress
