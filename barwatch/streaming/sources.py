"""Streaming readers: a stored table or topic folder read as an append-only stream.

A file stream source lists a folder and takes each new file once. A table
stored as one Parquet file is read through a one-name glob of its folder, so
the same reader serves both layouts. Kafka topics are read with the Kafka
source from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.session import ensure_utc
from barwatch.sources.topic import TOPIC

# Files that wait are taken together up to this size, so that micro-batches follow the amount of data, not of files.
BATCH_BYTES = 256_000_000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder; for a single file, a glob matching only that file."""
    path = path.rstrip("/")
    if _is_dir(spark, path):
        return path
    parent, name = path.rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def parquet_stream(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream, with the schema of what is there now."""
    ensure_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(spark, path))


def topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict | None = None,
    max_bytes_per_trigger: int | None = BATCH_BYTES,
) -> DataFrame:
    """Bar topic records as a stream from the earliest offset (Kafka or a topic folder)."""
    ensure_utc(spark)
    if kafka_options:
        opts = {"subscribe": TOPIC, "startingOffsets": "earliest", "failOnDataLoss": "false", **kafka_options}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("topic"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )
    return parquet_stream(spark, path, max_bytes_per_trigger)
