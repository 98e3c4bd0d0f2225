"""Schemas of the lake's inputs and tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The click topic as it is delivered: one row per message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_ts", T.TimestampType()),
])

# The click table: seven nullable columns in this order. The click time
# stays text as the producer wrote it.
CLICK_STRING_FIELDS = ("timestamp", "event", "user_id", "site_id", "url")
CLICK_INT_FIELDS = ("on_site_seconds", "viewed_percent")
CLICK_FIELDS = CLICK_STRING_FIELDS + CLICK_INT_FIELDS
CLICK_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CLICK_STRING_FIELDS]
    + [T.StructField(c, T.IntegerType()) for c in CLICK_INT_FIELDS]
)
CLICK_IDENTITY = ("event", "user_id", "timestamp")

TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])
TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

PERMIT_COLUMNS = (
    "borough", "category", "communityboard_s", "country", "enddatetime", "enteredon",
    "eventagency", "eventid", "eventtype", "parkingheld", "policeprecinct_s",
    "startdatetime", "subcategoryname", "zipcode_s",
)
PERMIT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PERMIT_COLUMNS])

# Log records; level, event_time and message are required, and a stack,
# when present, holds no NULL frame.
LOG_SCHEMA = T.StructType([
    T.StructField("level", T.StringType(), False),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("message", T.StringType(), False),
    T.StructField("call_stack", T.ArrayType(T.StringType(), False)),
])

USER_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("userid", T.IntegerType()),
    T.StructField("api_version", T.StringType()),
    T.StructField("command", T.StringType()),
])


def type_name(dtype: T.DataType) -> str:
    """Lower-case SQL type name: bigint, int, double, float, string, timestamp, ..."""
    return dtype.simpleString()
