"""Real-time metrics and parsers run as batch jobs over stored topic tables.

The same operators back the streaming jobs in ``accesslens.streaming``; run
here over a whole stored topic they give the final result a stream reaches
when every event is counted, which is how a day of stream output is audited
or rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import anomaly, approx, events, serving, windows
from accesslens.plans.columns import scan_clean_parquet
from accesslens.session import scratch_dir, use_utc
from accesslens.sinks.kv import UpsertLog
from accesslens.sources import tables

TOPIC_KEYS = ["kafka_partition", "kafka_offset"]


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, base, name)


def decoded_clean_topic(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Cleaned-topic messages decoded and validated, with their topic position."""
    return events.decode_clean_events(_read(spark, base, "clean_topic"), tz, keep_cols=TOPIC_KEYS)


def _content(spark, base, tz) -> DataFrame:
    return events.select_stream_content(decoded_clean_topic(spark, base, tz))


def decode_clean_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Typed, validated events of the cleaned topic."""
    return decoded_clean_topic(spark, base, tz)


def parse_json_events(spark: SparkSession, base: str) -> DataFrame:
    """JSON messages of the cleaned topic parsed and validated."""
    return events.parse_json_events(_read(spark, base, "clean_topic"), keep_cols=TOPIC_KEYS)


def parse_csv_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Stored cleaned CSV lines parsed by the real-time rules."""
    return events.parse_csv_events(_read(spark, base, "csv_backfill"), tz, keep_cols=["line_id"])


def parse_nginx_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                       prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Raw Nginx lines parsed by the real-time rules, with content and region."""
    return events.parse_nginx_events(_read(spark, base, "weblog_lines"), _read(spark, base, "ip_regions"),
                                     tz, prefix, keep_cols=["line_id"])


def parse_tsv_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                     prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Extracted-log lines parsed by the real-time rules, with content and region."""
    return events.parse_tsv_events(_read(spark, base, "extracted_tsv"), _read(spark, base, "ip_regions"),
                                   tz, prefix, keep_cols=["line_id"])


def parse_mixed_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                       prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Raw-topic messages of every format parsed in one pass."""
    return events.parse_mixed_events(_read(spark, base, "topic_raw"), _read(spark, base, "ip_regions"),
                                     tz, prefix, keep_cols=TOPIC_KEYS)


def cleaned_raw_topic(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                      prefix: str = config.SITE_PREFIX) -> DataFrame:
    """The events the real-time cleaner keeps from the raw topic."""
    return events.clean_checks(parse_mixed_events(spark, base, tz, prefix)).drop("format")


def encode_events_json(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                       prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Cleaned raw-topic events rendered as cleaned-topic JSON messages."""
    return events.encode_events_json(cleaned_raw_topic(spark, base, tz, prefix), keep_cols=TOPIC_KEYS)


def select_stream_content(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Decoded events that name a content item."""
    return _content(spark, base, tz).select(*TOPIC_KEYS, "cms_type", "cms_id", "ip", "ts")


def pv_uv_1min(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Page views and unique visitors per item in 1-minute windows."""
    return windows.pv_uv(_content(spark, base, tz), config.MINUTE)


def pv_uv_5min(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Page views and unique visitors per item in 5-minute windows."""
    return windows.pv_uv(_content(spark, base, tz), config.FIVE_MINUTES)


def sliding_content_counts(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Hits per item in 5-minute windows sliding by 1 minute."""
    return windows.sliding_content_counts(_content(spark, base, tz))


def hot_content_topn(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, n: int = config.TOP_N) -> DataFrame:
    """Top-n items of every sliding window across all types."""
    return windows.hot_content_topn(sliding_content_counts(spark, base, tz), n)


def online_users(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Distinct visitors in 5-minute windows sliding by 1 minute."""
    return windows.online_users(decoded_clean_topic(spark, base, tz))


def active_users(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Distinct visitors in 1-minute tumbling windows."""
    return windows.active_users(decoded_clean_topic(spark, base, tz))


def label_windows(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The serving-key label of every 1-minute window with events."""
    return windows.label_windows(decoded_clean_topic(spark, base, tz), tz)


def late_event_audit(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, delay_seconds: int = 5) -> DataFrame:
    """Per 1-minute window: events and those that arrived after the watermark passed the window."""
    ev = events.select_stream_content(decoded_with_arrival(spark, base, tz))
    return windows.late_event_audit(ev, delay_seconds, "kafka_ts", arrivals=_arrivals(spark, base))


def _arrivals(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned topic's arrival times straight from the scan (one column)."""
    return spark.read.parquet(tables.table_path(base, "clean_topic")).select("kafka_ts")


def decoded_with_arrival(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Decoded events with their arrival time, for lateness rules."""
    return events.decode_clean_events(_read(spark, base, "clean_topic"), tz,
                                      keep_cols=TOPIC_KEYS + ["kafka_ts"])


def combined_item_traffic(spark: SparkSession, base: str, running_day: str | None = None,
                          tz: str = config.LOCAL_TZ) -> DataFrame:
    """Daily hits, visitors and bytes per content item, from stored days and from the stream.

    Days before ``running_day`` (by default the last stored one) come from the
    cleaned table, from which only their folders are read; that day and later
    ones come from the cleaned topic. So no day mixes both layers.
    """
    stored = scan_clean_parquet(spark, base)
    if running_day is None:
        running_day = stored.agg(F.max("day")).first()[0] or ""
    live = decoded_clean_topic(spark, base, tz).withColumn("day", F.date_format(F.from_utc_timestamp("ts", tz), "yyyyMMdd"))
    columns = ["day", "cms_type", "cms_id", "ip", "traffic"]
    rows = (stored.where(F.col("day") < running_day).select(F.lit("batch").alias("layer"), *columns)
            .unionByName(live.where(F.col("day") >= running_day).select(F.lit("stream").alias("layer"), *columns)))
    per_visitor = (events.select_stream_content(rows).groupBy("day", "cms_type", "cms_id", "layer", "ip")
                   .agg(F.count("*").alias("hits"), F.sum("traffic").alias("traffic")))
    return per_visitor.groupBy("day", "cms_type", "cms_id", "layer").agg(
        F.sum("hits").alias("hits"), F.count("ip").alias("visitors"), F.sum("traffic").alias("traffic"))


def latest_pv_uv(spark: SparkSession, base: str, n: int = 20, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The newest n page-view rows."""
    return serving.latest_pv_uv(pv_uv_1min(spark, base, tz), n)


def latest_hot_content(spark: SparkSession, base: str, limit: int | None = None,
                       tz: str = config.LOCAL_TZ) -> DataFrame:
    """Hot-content rankings, newest window first, then by rank."""
    return serving.latest_hot_content(hot_content_topn(spark, base, tz), limit)


def online_trend(spark: SparkSession, base: str, n: int = 60, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The last n online-user counts, newest first."""
    return serving.online_trend(online_users(spark, base, tz), n)


def _upserted(records: DataFrame, keys: list[str], store: str | None, batch_id: int) -> DataFrame:
    """The state of a serving store (a fresh one by default) after a batch of records."""
    log = UpsertLog(store or scratch_dir(records.sparkSession, "serving"), keys)
    log.append(records, batch_id)
    return log.state(records.sparkSession)


def serve_pv_uv(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, store: str | None = None,
                batch_id: int = 0) -> DataFrame:
    """Hash records of the 1-minute and 5-minute page views and visitors, upserted into a store."""
    content = _content(spark, base, tz)
    one = serving.pv_uv_records(windows.pv_uv(content, config.MINUTE), tz)
    five = serving.pv_uv_records(windows.pv_uv(content, config.FIVE_MINUTES), tz, suffix=":5m")
    return _upserted(one.unionByName(five), ["key", "field"], store, batch_id)


def serve_hot_content(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, n: int = config.TOP_N,
                      store: str | None = None, batch_id: int = 0) -> DataFrame:
    """Sorted-set records of every window's global top-n, one set per type, upserted into a store.

    A window's new sets replace all its earlier ones, also of types that left the top.
    """
    records = serving.hot_content_records(hot_content_topn(spark, base, tz, n), tz, keep=["window_end"])
    return _upserted(records, ["window_end"], store, batch_id).drop("window_end")


def serve_online_users(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, store: str | None = None,
                       batch_id: int = 0) -> DataFrame:
    """String records of every sliding window's online count, upserted into a store."""
    return _upserted(serving.online_records(online_users(spark, base, tz), tz), ["key"], store, batch_id)


def item_pv_uv_lookup(spark: SparkSession, base: str, cms_type: str | None = None, cms_id: int | None = None,
                      window_end=None, window_size: str = "1m", tz: str = config.LOCAL_TZ) -> DataFrame:
    """An item's page views and visitors in one window, read from the serving records.

    By default the latest window, and in it the item with the most page views.
    """
    rows = windows.pv_uv(_content(spark, base, tz), config.MINUTE if window_size == "1m" else config.FIVE_MINUTES)
    end = F.lit(window_end).cast("timestamp")
    if window_end is None:
        end = F.lit(rows.agg(F.max("window_end")).first()[0]).cast("timestamp")
    if cms_type is None or cms_id is None:
        top = rows.where(F.col("window_end") == end).orderBy(F.desc("pv"), "cms_type", "cms_id").first()
        cms_type, cms_id = (top.cms_type, top.cms_id) if top else (None, None)
    return serving.item_lookup(serve_pv_uv(spark, base, tz), cms_type, cms_id, end, window_size, tz)


def online_count_lookup(spark: SparkSession, base: str, window_end=None, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The online count of one window (default: the latest), read from the serving records."""
    if window_end is None:
        window_end = online_users(spark, base, tz).agg(F.max("window_end")).first()[0]
    return serving.online_lookup(serve_online_users(spark, base, tz), F.lit(window_end).cast("timestamp"), tz)


def window_lookup(spark: SparkSession, base: str, window_end=None, cms_type: str = "video",
                  tz: str = config.LOCAL_TZ) -> DataFrame:
    """A content type's leaderboard for one window (default: the latest), from serving records."""
    hot = hot_content_topn(spark, base, tz)
    records = serving.hot_content_records(hot, tz)
    if window_end is None:
        target = hot.agg(F.max("window_end").alias("window_end"))
    else:
        target = spark.range(1).select(F.lit(window_end).cast("timestamp").alias("window_end"))
    return serving.window_lookup(records, target, cms_type, tz)


def approx_uv_1min(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Exact page views and sketched unique visitors per item and minute."""
    return approx.approx_uv_1min(_content(spark, base, tz))


def approx_online_users(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Sketched distinct visitors in 5-minute sliding windows."""
    return approx.approx_online_users(decoded_clean_topic(spark, base, tz))


def approx_hot_content(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Heavy-hitter items of every 5-minute sliding window with their counts."""
    return approx.heavy_hitters(sliding_content_counts(spark, base, tz))


def traffic_anomaly_detect(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Minutes of real-time traffic and item-days of the cleaned table that depart from their norm."""
    return anomaly.traffic_anomalies(decoded_clean_topic(spark, base, tz), scan_clean_parquet(spark, base))
