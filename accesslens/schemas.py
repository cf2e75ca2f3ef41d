"""Fixed schemas of the stored tables and of the event records."""

from pyspark.sql import types as T

# The cleaned access table as the nightly cleaner stores it, day as text.
CLEAN_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cms_type", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("day", T.StringType()),
])

# Event columns shared by every real-time parser.
EVENT_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "ts"]

# A topic message as stored or received.
TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
RAW_TOPIC_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Collected log lines.
LOG_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("agent_host", T.StringType()),
    T.StructField("log_type", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# One table for all six daily reports; unused columns are null.
REPORT_COLUMNS = ["report", "day", "cms_id", "city", "ip", "times", "times_rank"]
REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("times", T.LongType()),
    T.StructField("times_rank", T.IntegerType()),
])

# IPv4 region ranges, inclusive bounds; "0" marks an absent part.
REGION_SCHEMA = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("isp", T.StringType()),
])
