"""Declared schemas of the raw and curated tables."""

from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("device", T.StringType()),
])

# One raw event as sent by the event channel (JSON Lines).
RAW_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("payload", PAYLOAD),
    T.StructField("user_agent", T.StringType()),
])

# The columns a raw event batch must carry before it can be refined.
REQUIRED_EVENT_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp")

# The published columns of the curated events table.
CURATED_EVENT_COLUMNS = ("event_id", "customer_id", "event_type", "event_timestamp")

# Partner channel lines read with a declared schema: ids and times as text so
# that numbers and strings can both be judged.
PARTNER_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("page", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ])),
])

# Raw customer records (explicit schema).
RAW_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Raw customer records with their batch date and arrival sequence number.
CUSTOMER_FEED = T.StructType(list(RAW_CUSTOMER.fields) + [
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("seq", T.LongType()),
])

REQUIRED_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "country", "updated_at")

CURATED_CUSTOMER_COLUMNS = ("customer_id", "name", "email", "country", "updated_at")
