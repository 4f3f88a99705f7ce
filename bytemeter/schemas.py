"""Column layouts of the records this package reads and writes."""

from pyspark.sql import types as T

# A message as it sits in a topic: partition and offset give identity and
# arrival order, the key is the routing key and the value the JSON payload.
ENVELOPE = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
])

USAGE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_modified_at", T.TimestampType()),
])

RAW_USAGE_COLUMNS = ["external_id", "recorded_at", "recorded_zone", "msisdn", "recorded_bytes"]

AGREEMENT_COLUMNS = [
    "agreement_id", "msisdn", "signed_at", "service_start_at",
    "billing_period_time_zone", "max_bytes_in_billing_period",
]

# The stored ledger; the first five columns are the primary key.
LEDGER = T.StructType([
    T.StructField("agreement_id", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("month", T.ByteType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("internal_record_id", T.StringType()),
    T.StructField("recorded_bytes", T.LongType()),
])
LEDGER_KEY = ["agreement_id", "year", "month", "recorded_at", "internal_record_id"]
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Period totals and notifications share these fields.
PERIOD_KEY = ["agreement_id", "period_start"]
PERIOD_TOTAL_COLUMNS = [
    "agreement_id", "period_start", "period_end", "year", "month",
    "latest_recorded_at", "latest_internal_record_id", "total_recorded_bytes",
    "billing_period_time_zone", "max_bytes_in_billing_period", "records",
]
NOTIFICATION_COLUMNS = [
    "agreement_id", "period_start", "period_end", "type", "year", "month",
    "latest_recorded_at", "latest_internal_record_id", "total_recorded_bytes",
    "billing_period_time_zone", "max_bytes_in_billing_period",
]

DATA_PLAN_EXCEEDED = "DATA_PLAN_EXCEEDED"
BILLING_PERIOD_CLOSED = "BILLING_PERIOD_CLOSED"
