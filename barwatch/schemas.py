"""Column lists and schemas shared across the operators."""

from pyspark.sql import types as T

# The stored bar table, keyed by (ticker, time_stamp).
BAR_KEY = ["ticker", "time_stamp"]
BAR_VALUES = ["open", "close", "high", "low", "number_transactions", "volume", "volume_weighted_avg"]
BAR_COLUMNS = BAR_KEY + BAR_VALUES

BAR_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("time_stamp", T.TimestampType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("number_transactions", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("volume_weighted_avg", T.DoubleType()),
    ]
)

# A bar message on the topic, in the order the producer writes its fields.
MESSAGE_FIELDS = [
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "vwap",
    "fetch_time",
    "time_stamp",
    "number_transactions",
]

# The offline topic: one row per record.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)

TICK_COLUMNS = ["tick_id", "ticker", "ts", "price", "size", "exchange", "conditions", "received_at"]

# Longest ticker the bar table accepts.
MAX_TICKER_LENGTH = 10
