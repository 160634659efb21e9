"""The bar topic: reading records, decoding and encoding bar messages, publishing.

A topic is either Kafka (``kafka_options`` given; needs the Kafka connector on
the classpath) or an offline topic folder of Parquet records with the columns
``msg_partition, msg_offset, msg_key, msg_value, msg_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.exprs import computed_once
from barwatch.session import ensure_utc

TOPIC = "financial_ohlc"
TOPIC_PARTITIONS = 2

# Fields of a bar message, each read first as its JSON text.
_TEXT_FIELDS = ["ticker", "open", "high", "low", "close", "volume", "vwap", "number_transactions", "time_stamp", "fetch_time"]
_CORRUPT = "_corrupt"
_TEXT_SCHEMA = ", ".join(f"{f} string" for f in _TEXT_FIELDS) + f", {_CORRUPT} string"

# Bare JSON tokens for non-finite numbers, as the parser hands them back.
_NON_FINITE_TOKENS = {'"NaN"': "NaN", '"Infinity"': "Infinity", '"+Infinity"': "Infinity", '"-Infinity"': "-Infinity"}

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def read_topic(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Every record of the topic from the earliest offset, nothing parsed or filtered."""
    ensure_utc(spark)
    if kafka_options:
        opts = {"subscribe": TOPIC, "startingOffsets": "earliest", "endingOffsets": "latest", **kafka_options}
        raw = spark.read.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("topic"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )
    return spark.read.parquet(path)


def topic_read(records: DataFrame) -> DataFrame:
    """Records with key and value decoded from UTF-8 (NULL stays NULL)."""
    return records.select(
        "msg_partition",
        "msg_offset",
        F.decode("msg_key", "UTF-8").alias("msg_key"),
        F.decode("msg_value", "UTF-8").alias("msg_value"),
        "msg_time",
    )


def _number(text: Column, to: str) -> Column:
    token = F.when(text.isin(*_NON_FINITE_TOKENS), F.regexp_replace(text, '[+"]', ""))
    return F.coalesce(token, text).try_cast(to)


def parse_messages(records: DataFrame) -> DataFrame:
    """Add ``_text`` (decoded value), ``_j`` (each field's JSON text) and ``_is_object``."""
    texts = records.withColumn("_text", F.decode("msg_value", "UTF-8"))
    fields = F.from_json("_text", _TEXT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    # The parser stops after the first value, so a text must also be the first of exactly two array elements.
    # Elements are read for one field only, as copying whole ones takes longer than all the rest.
    alone = F.size(F.from_json(F.concat(F.lit("["), "_text", F.lit(",{}]")), "array<struct<ticker string>>")) == 2
    parsed = computed_once(texts, {"_j": fields, "_alone": F.coalesce(alone, F.lit(False))})
    is_object = F.col("_alone") & F.col("_text").isNotNull() & F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull()
    return parsed.withColumn("_is_object", is_object).drop("_alone")


def _field(name: str) -> Column:
    return F.col(f"_j.{name}")


def instant(name: str) -> Column:
    """A field that holds a date and a time of day; Spark's cast alone would fill in either."""
    text = _field(name)
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"), text.try_cast("timestamp"))


def decoded_fields() -> dict[str, Column]:
    """Typed message fields from ``_j``; absent, null or unconvertible values give NULL."""
    fields = {"ticker": _field("ticker"), "time_stamp": instant("time_stamp")}
    for name in ("open", "high", "low", "close", "volume", "vwap"):
        fields[name] = _number(_field(name), "double")
    fields["number_transactions"] = _field("number_transactions").try_cast("bigint")
    fields["fetch_time"] = instant("fetch_time")
    return fields


def message_decode(records: DataFrame) -> DataFrame:
    """One row per record: typed fields, or all NULL with ``corrupt`` holding the text."""
    p = parse_messages(records)
    ok = F.col("_is_object")
    fields = [F.when(ok, c).alias(name) for name, c in decoded_fields().items()]
    return p.select(
        "msg_partition", "msg_offset", *fields, F.when(~ok, F.col("_text")).alias("corrupt")
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Rows holding the message fields as UTF-8 JSON text keyed by ticker.

    Times are ISO-8601 UTC text with microseconds and NULLs are written as JSON
    null, so decoding gives back every value, doubles bit for bit.
    """
    body = F.struct(
        F.col("ticker"),
        F.date_format("time_stamp", ISO_MICROS).alias("time_stamp"),
        F.col("open"),
        F.col("high"),
        F.col("low"),
        F.col("close"),
        F.col("volume"),
        F.col("vwap"),
        F.col("number_transactions"),
        F.date_format("fetch_time", ISO_MICROS).alias("fetch_time"),
    )
    return messages.select(
        "ticker",
        "time_stamp",
        F.col("ticker").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def message_encode(bars: DataFrame, fetch_time: Column) -> DataFrame:
    """Stored bars as bar messages stamped with ``fetch_time``."""
    return encode_messages(
        bars.withColumnRenamed("volume_weighted_avg", "vwap").withColumn("fetch_time", fetch_time)
    )


def topic_partition(key: Column, partitions: int = TOPIC_PARTITIONS) -> Column:
    """All records of one key go to one partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def unsent(messages: DataFrame, sent: DataFrame) -> DataFrame:
    """The (msg_key, msg_value) records that ``sent`` lacks; of equal records as many as are missing."""
    return messages.exceptAll(sent.select("msg_key", "msg_value"))


def publish(messages: DataFrame, target: str, batch_id: str, kafka_options: dict | None = None) -> None:
    """Publish (msg_key, msg_value) text records to the topic.

    Offline, the batch lands in ``<target>/batch=<batch_id>`` with overwrite
    semantics, so re-running a failed batch replaces its records instead of
    adding copies; the write returns only after every task has committed.
    On Kafka the producer runs idempotent with all acks, and records that the
    topic holds already, from a run that failed halfway, are not sent again.
    """
    out = messages.select(
        F.encode("msg_key", "UTF-8").alias("msg_key"), F.encode("msg_value", "UTF-8").alias("msg_value")
    )
    if kafka_options:
        sent = read_topic(out.sparkSession, kafka_options=kafka_options)
        (
            unsent(out, sent).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
            .write.format("kafka")
            .option("topic", TOPIC)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("kafka.compression.type", "gzip")
            .options(**kafka_options)
            .save()
        )
        return
    (
        out.withColumn("msg_partition", topic_partition(F.col("msg_key")))
        .withColumn("topic", F.lit(TOPIC))
        .withColumn("msg_time", F.current_timestamp())
        .write.mode("overwrite")
        .partitionBy("msg_partition")
        .parquet(f"{target.rstrip('/')}/batch={batch_id}")
    )


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Every record in an offline topic folder, key and value as text."""
    ensure_utc(spark)
    return spark.read.parquet(target).select(
        F.decode("msg_key", "UTF-8").alias("msg_key"), F.decode("msg_value", "UTF-8").alias("msg_value"), "msg_partition"
    )
