"""Streaming cleaner and ingest: raw topic or log folders -> cleaned-topic JSON.

All three queries are stateless appends: parse every message format in one
pass, apply the cleaner's checks, label regions with a broadcast range join
(stream-static), encode as JSON and publish.  The checkpoint records source
progress, so a stop and restart resumes exactly where the last committed
micro-batch ended and the folder sink publishes each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import events, geo
from accesslens.sinks import topic

TOPIC_KEYS = ["kafka_partition", "kafka_offset"]


def cleaned_events(raw_stream: DataFrame, regions: DataFrame, tz: str = config.LOCAL_TZ,
                   prefix: str = config.SITE_PREFIX, keep_cols: list[str] | None = None) -> DataFrame:
    """Raw messages -> the events the cleaner keeps (all formats, checks applied)."""
    parsed = events.parse_mixed_events(raw_stream, regions, tz, prefix, keep_cols=keep_cols or TOPIC_KEYS)
    return events.clean_checks(parsed).drop("format")


def start_stream_clean_job(raw_stream: DataFrame, regions: DataFrame, checkpoint: str,
                           clean_topic_path: str | None = None, kafka_options: dict | None = None,
                           tz: str = config.LOCAL_TZ, prefix: str = config.SITE_PREFIX,
                           trigger: dict | None = None, keep_cols: list[str] | None = None):
    """Start the cleaner: publish each kept event as JSON without a key.

    The source position columns travel as message headers in the folder sink.
    """
    keep_cols = keep_cols or TOPIC_KEYS
    kept = cleaned_events(raw_stream, geo.prepare_lookup(regions), tz, prefix, keep_cols)
    messages = events.encode_events_json(kept, keep_cols=keep_cols).withColumn("key", F.lit(None).cast("string"))
    return topic.publish_stream(messages, checkpoint, path=clean_topic_path, kafka_options=kafka_options,
                                headers=keep_cols, trigger=trigger)


def start_dead_letter_job(raw_stream: DataFrame, checkpoint: str, dead_topic_path: str | None = None,
                          kafka_options: dict | None = None, tz: str = config.LOCAL_TZ,
                          prefix: str = config.SITE_PREFIX, trigger: dict | None = None,
                          keep_cols: list[str] | None = None):
    """Publish the messages that the cleaner drops to a topic of their own, each with its reason.

    Key and value are the message's own, unchanged, so it can be replayed from
    there. Whether a message is dropped is decided by the cleaner's own rules,
    so with the same ``tz`` and ``prefix`` each message goes to exactly one of
    the two topics.
    """
    headers = [*(keep_cols or TOPIC_KEYS), "reason"]
    dropped = events.message_outcomes(raw_stream, tz, prefix).where("reason is not null")
    return topic.publish_stream(dropped.withColumnRenamed("msg_key", "key"), checkpoint, path=dead_topic_path,
                                kafka_options=kafka_options, headers=headers, trigger=trigger)


def start_log_ingest(log_stream: DataFrame, checkpoint: str, raw_topic_path: str | None = None,
                     kafka_options: dict | None = None, trigger: dict | None = None):
    """Publish every collected line unchanged to the raw topic, tagged with its log type."""
    messages = log_stream.select(F.lit(None).cast("string").alias("key"), "value", "line_id",
                                 "source_file", "log_type")
    return topic.publish_stream(messages, checkpoint, path=raw_topic_path, kafka_options=kafka_options,
                                headers=["line_id", "source_file", "log_type"], trigger=trigger)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_published_events(spark: SparkSession, clean_topic_path: str, headers: list[str] | None = None) -> DataFrame:
    """Messages of a cleaned-topic folder decoded back into event rows."""
    msgs = spark.read.parquet(clean_topic_path)
    return events.decode_event_json(msgs, keep_cols=(headers or []) + [F.col("key").alias("msg_key")])
