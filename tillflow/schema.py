"""Fixed schemas of the three tables the library works with.

Every reader passes one of these explicitly; nothing is inferred, so a folder
with odd files or no files still yields the same columns.
"""

from pyspark.sql import types as T

# The eight fields of one transaction, in wire order.
TRANSACTION_FIELDS = (
    "transaction_id",
    "user_id",
    "city",
    "category",
    "amount",
    "quantity",
    "payment_method",
    "timestamp",
)

# Landed transaction table: typed, every column nullable.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# What the JSON decoder reads: the event time stays text until it is
# validated and parsed by parse_event_time.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType)
        for f in TRANSACTION_SCHEMA.fields
    ]
)

# Record layout of the message bus, as a streaming Kafka reader yields it.
BUS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Micro-batch plan of a streaming consumer: the bus offsets each batch read.
OFFSET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("trigger_time", T.TimestampType()),
        T.StructField("committed", T.BooleanType()),
    ]
)

# Decoded bus record: its position on the bus plus the eight fields.
DECODED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + list(TRANSACTION_SCHEMA.fields)
)
