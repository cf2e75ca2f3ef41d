"""Streaming window metrics that count every event, however late it arrives.

Spark's stateful window aggregation drops rows that arrive behind the
watermark.  These jobs must count every event in its window and still emit
results continuously, so they are built differently:

1. Each micro-batch is pre-aggregated to per-minute *visit partials*
   ``(minute, cms_type, cms_id, ip, hits)`` (map-side combine, so a hot item
   or address is one row per task) and appended to a partials table in the
   job's folder under the batch id.  A replayed batch after a failure
   overwrites its own folder, so nothing is counted twice.
2. The windows the batch touched (1-minute, 5-minute tumbling, or 5-minute
   sliding) are recomputed exactly from all partials of their minutes, read
   with a partition filter on the hour, and written to a result log and a
   serving-record log keyed by window.  A window's latest rows replace its
   earlier ones, so late events correct a window instead of being lost.

No state lives in the streaming engine beyond the source offsets in the
checkpoint; the event time still carries the 5-second watermark so that
progress reports show how far event time has advanced and how many rows
arrive behind it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import events, serving
from accesslens.operators.windows import hot_content_topn
from accesslens.sources import topics
from accesslens.streaming import cleaner
from accesslens.sinks.kv import UpsertLog, write_slots

MINUTE_US = 60_000_000
# Largest set of touched minutes or windows that is broadcast; beyond it the
# semi-joins shuffle (a backfill batch can span months of event time).
BROADCAST_MAX_ROWS = 200_000
# Every set joined per batch has at most this many rows per touched minute:
# sliding windows start up to 4 minutes before it and their minute spans end
# up to 4 minutes after it, 9 distinct minutes in all.
ROWS_PER_TOUCHED_MINUTE = 9


def _hint(small: DataFrame, broadcast_ok: bool) -> DataFrame:
    return F.broadcast(small) if broadcast_ok else small
#: What partials count visits by, beside the minute.
VISIT_COLUMNS = "cms_type string, cms_id bigint, ip string"


def visit_partials(batch: DataFrame) -> DataFrame:
    """Per-minute visit partials of a batch of decoded events, by all columns but their time."""
    return (batch.groupBy(F.window("ts", config.MINUTE).start.alias("minute"), *[c for c in batch.columns if c != "ts"])
            .agg(F.count(F.lit(1)).alias("hits"))
            .withColumn("hour", F.date_format("minute", "yyyyMMddHH")))


def _content(df: DataFrame) -> DataFrame:
    return df.where((F.col("cms_id") > 0) & (F.col("cms_type") != ""))


class MinuteStore:
    """The partials table: a folder per hour, and in it one per batch."""

    def __init__(self, path: str, columns: str = VISIT_COLUMNS):
        self.path = path.rstrip("/")
        self.schema = f"minute timestamp, {columns}, hits bigint, hour string, batch int"

    def append(self, partials: DataFrame, batch_id: int) -> None:
        (partials.withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(self.path))

    def read_minutes(self, spark: SparkSession, minutes: DataFrame, reach: int,
                     broadcast_ok: bool = False) -> DataFrame:
        """Partials of the minutes within ``reach`` minutes after any of ``minutes``.

        ``minutes`` is the set of minutes a batch touched.  Only the folders
        of their hours are listed and read, however long the job has run; the
        exact minutes are then joined (broadcast when their counted size allows).
        """
        span = (minutes.select(F.explode(F.sequence(F.lit(0), F.lit(reach))).alias("_k"), "minute")
                .select((F.col("minute") + F.make_dt_interval(mins=F.col("_k"))).alias("minute"))
                .distinct().withColumn("hour", F.date_format("minute", "yyyyMMddHH")))
        hours = [r.hour for r in span.select("hour").distinct().collect()]  # an hour each, not an event
        if not hours:
            return spark.createDataFrame([], self.schema)
        stored = (spark.read.schema(self.schema).option("basePath", self.path)
                  .parquet(f"{self.path}/hour={{{','.join(sorted(hours))}}}"))
        return stored.join(_hint(span, broadcast_ok), ["hour", "minute"], "left_semi")


def _sliding(partials: DataFrame) -> DataFrame:
    """Each partial under the five 5-minute windows (starting each minute) that hold its minute."""
    return (partials.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_back"))
            .withColumn("window_start", F.col("minute") - F.make_dt_interval(mins=F.col("_back")))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 5 MINUTES")))


def touched_windows(minutes: DataFrame, sliding: bool, size_minutes: int = 1) -> DataFrame:
    """Window starts a batch's minutes fall in."""
    if sliding:
        return minutes.select(F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_b"), "minute").select(
            (F.col("minute") - F.make_dt_interval(mins=F.col("_b"))).alias("window_start")).distinct()
    size = F.lit(size_minutes * MINUTE_US)
    return minutes.select(F.timestamp_micros(F.floor(F.unix_micros("minute") / size) * size)
                          .alias("window_start")).distinct()


class WindowMetricsBatch:
    """``foreachBatch`` handler: append partials, recompute touched windows, log results.

    With a ``client_factory`` the batch's serving records are also pushed to
    a live key-value store. ``kind`` says what they are ('hash', 'zset' or
    'string'); without it they are slot records already.
    """

    def __init__(self, root: str, compute: Callable[..., dict], client_factory=None, kind: str | None = None,
                 columns: str = VISIT_COLUMNS):
        self.minutes = MinuteStore(f"{root}/partials", columns)
        self.root = root
        self.compute = compute
        self.client_factory = client_factory
        self.kind = kind

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = visit_partials(batch).persist()
        cached = [partials]
        try:
            self.minutes.append(partials, batch_id)
            touched = partials.select("minute").distinct()
            # One count bounds every set derived from the touched minutes.
            broadcast_ok = touched.count() * ROWS_PER_TOUCHED_MINUTE <= BROADCAST_MAX_ROWS
            for name, (keys, rows) in self.compute(spark, self.minutes, touched, cached, broadcast_ok).items():
                UpsertLog(f"{self.root}/{name}", keys).append(rows, batch_id)
                if name == "serving" and self.client_factory is not None:
                    slots = serving.slot_records(rows, self.kind) if self.kind else rows
                    write_slots(slots, self.client_factory, batch_id)
        finally:
            for df in cached:
                df.unpersist()


def _pv_uv_compute(tz: str):
    def compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
        # Each touched minute reaches back to its 5-minute window start; the
        # partials of those whole 5-minute spans feed both window sizes in one
        # aggregation (each partial is listed under its 1- and 5-minute window).
        spans = touched_windows(touched, False, 5).select(F.col("window_start").alias("minute"))
        parts = _content(store.read_minutes(spark, spans, 4, broadcast_ok))
        sizes = F.array(*[F.struct(F.lit(lbl).alias("window_size"), F.lit(m).alias("m"))
                          for lbl, m in (("1m", 1), ("5m", 5))])
        listed = parts.select("*", F.inline(sizes))
        size_us = F.col("m") * F.lit(MINUTE_US)
        listed = listed.withColumn(
            "window_start", F.timestamp_micros(F.floor(F.unix_micros("minute") / size_us) * size_us))
        wanted = (touched_windows(touched, False, 1).withColumn("window_size", F.lit("1m"))
                  .unionByName(touched_windows(touched, False, 5).withColumn("window_size", F.lit("5m"))))
        results = (listed.join(_hint(wanted, broadcast_ok), ["window_size", "window_start"], "left_semi")
                   .groupBy("window_size", "window_start", "m", "cms_type", "cms_id")
                   .agg(F.sum("hits").alias("pv"), F.count_distinct("ip").alias("uv"))
                   .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.col("m")))
                   .select("window_size", "window_start", "window_end", "cms_type", "cms_id", "pv", "uv")
                   .persist())
        cached.append(results)
        one = serving.pv_uv_records(results.where(F.col("window_size") == "1m"), tz)
        five = serving.pv_uv_records(results.where(F.col("window_size") == "5m"), tz, suffix=":5m")
        return {"results": (["window_size", "window_start", "cms_type", "cms_id"], results),
                "serving": (["key", "field"], one.unionByName(five))}
    return compute


def _hot_compute(tz: str, n: int):
    def compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
        windows = touched_windows(touched, True)
        parts = store.read_minutes(spark, windows.select(F.col("window_start").alias("minute")), 4, broadcast_ok)
        counts = (_sliding(_content(parts)).join(_hint(windows, broadcast_ok), "window_start", "left_semi")
                  .groupBy("window_start", "window_end", "cms_type", "cms_id")
                  .agg(F.sum("hits").alias("access_count")))
        top = hot_content_topn(counts, n).persist()
        cached.append(top)
        records = serving.hot_content_records(top, tz, keep=["window_end"])
        return {"results": (["window_start"], top), "serving": (["window_end"], records)}
    return compute


def _online_compute(tz: str):
    def compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
        windows = touched_windows(touched, True)
        parts = store.read_minutes(spark, windows.select(F.col("window_start").alias("minute")), 4, broadcast_ok)
        counts = (_sliding(parts.where(F.col("ip").isNotNull() & (F.col("ip") != "")))
                  .join(_hint(windows, broadcast_ok), "window_start", "left_semi")
                  .groupBy("window_start", "window_end").agg(F.count_distinct("ip").alias("online_count"))
                  .persist())
        cached.append(counts)
        return {"results": (["window_start"], counts),
                "serving": (["key"], serving.online_records(counts, tz))}
    return compute


def _live_compute(tz: str, n: int):
    """All three serving metrics of the touched windows, as one set of slot records."""
    parts = {"hash": _pv_uv_compute(tz), "zset": _hot_compute(tz, n), "string": _online_compute(tz)}

    def compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
        records = None
        for kind, metric in parts.items():
            _, rows = metric(spark, store, touched, cached, broadcast_ok)["serving"]
            rows = serving.slot_records(rows, kind)
            records = rows if records is None else records.unionByName(rows)
        return {"serving": (["slot"], records)}
    return compute


def _active_compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
    parts = store.read_minutes(spark, touched, 0, broadcast_ok).where(F.col("ip").isNotNull() & (F.col("ip") != ""))
    counts = (parts.groupBy(F.col("minute").alias("window_start")).agg(F.count_distinct("ip").alias("online_count"))
              .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(1))))
    return {"results": (["window_start"], counts)}


def _region_compute(spark, store: MinuteStore, touched: DataFrame, cached: list, broadcast_ok: bool) -> dict:
    counts = (store.read_minutes(spark, touched, 0, broadcast_ok).groupBy(F.col("minute").alias("window_start"), "city", "ip")
              .agg(F.sum("hits").alias("hits")).groupBy("window_start", "city").agg(F.sum("hits").alias("pv"), F.count("ip").alias("uv"))
              .withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(1))))
    return {"results": (["window_start"], counts)}


def decoded_stream(topic_stream: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Decoded cleaned-topic events with event time and the 5-second watermark."""
    return (events.decode_clean_events(topic_stream, tz, keep_cols=["kafka_partition", "kafka_offset"])
            .withWatermark("ts", config.WATERMARK_DELAY))


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_pv_uv_job(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ, trigger: dict | None = None,
                    client_factory=None):
    """Page views and visitors per item, 1- and 5-minute windows, with hash serving records."""
    ev = events.select_stream_content(decoded_stream(topic_stream, tz))
    handler = WindowMetricsBatch(root, _pv_uv_compute(tz), client_factory, "hash")
    return _start(ev.select("ts", "cms_type", "cms_id", "ip"), handler, f"{root}/checkpoint", trigger)


def start_hot_content_job(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ,
                          n: int = config.TOP_N, trigger: dict | None = None, client_factory=None):
    """Global top-n items of every 5-minute sliding window, with per-type sorted sets."""
    ev = events.select_stream_content(decoded_stream(topic_stream, tz))
    handler = WindowMetricsBatch(root, _hot_compute(tz, n), client_factory, "zset")
    return _start(ev.select("ts", "cms_type", "cms_id", "ip"), handler, f"{root}/checkpoint", trigger)


def start_online_users_job(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ,
                           trigger: dict | None = None, client_factory=None):
    """Distinct visitors of every 5-minute sliding window, with string serving records."""
    ev = decoded_stream(topic_stream, tz)
    handler = WindowMetricsBatch(root, _online_compute(tz), client_factory, "string")
    return _start(ev.select("ts", "cms_type", "cms_id", "ip"), handler, f"{root}/checkpoint", trigger)


def start_live_metrics(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ, n: int = config.TOP_N,
                       trigger: dict | None = None, client_factory=None):
    """Page views and visitors, hot content and online users from one stream into one store.

    A batch's results of all metrics are written together. ``root`` holds both the
    checkpoint and the counts so far, so a live store must be given a new ``root``
    only once its earlier records have expired.
    """
    ev = decoded_stream(topic_stream, tz)
    handler = WindowMetricsBatch(root, _live_compute(tz, n), client_factory)
    return _start(ev.select("ts", "cms_type", "cms_id", "ip"), handler, f"{root}/checkpoint", trigger)


def run_live_layer(raw_stream: DataFrame, regions: DataFrame, root: str, tz: str = config.LOCAL_TZ,
                   prefix: str = config.SITE_PREFIX, n: int = config.TOP_N, client_factory=None) -> DataFrame:
    """Bring the whole real-time layer up to date with the raw topic.

    Cleans the new raw messages into the cleaned topic, then updates every serving
    record that they change. Both stages have checkpoints below ``root``; the next
    run goes on where this one ended, also if it was stopped half way. Returns the
    store's records: ``key, kind, field, value, ttl_seconds``.
    """
    spark, now = raw_stream.sparkSession, {"availableNow": True}
    cleaner.run_to_end(cleaner.start_stream_clean_job(raw_stream, regions, f"{root}/clean-checkpoint",
                                                      clean_topic_path=f"{root}/clean-topic", tz=tz, prefix=prefix, trigger=now))
    clean = topics.read_topic_stream(spark, path=f"{root}/clean-topic")
    cleaner.run_to_end(start_live_metrics(clean, f"{root}/live", tz, n, now, client_factory))
    return serving_records(spark, f"{root}/live", ["slot"]).drop("slot")


def start_active_users_job(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ, trigger: dict | None = None):
    """Distinct visitors of every minute; a result log only, without serving records."""
    ev = decoded_stream(topic_stream, tz)
    return _start(ev.select("ts", "cms_type", "cms_id", "ip"), WindowMetricsBatch(root, _active_compute),
                  f"{root}/checkpoint", trigger)


def start_region_traffic_job(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ, trigger: dict | None = None,
                             unknown: str = config.UNKNOWN_REGION):
    """Page views and visitors of every minute and region; events without a label count as unknown."""
    city = F.when(F.col("city") != "", F.col("city")).otherwise(F.lit(unknown))
    ev = decoded_stream(topic_stream, tz).select("ts", city.alias("city"), "ip")
    return _start(ev, WindowMetricsBatch(root, _region_compute, columns="city string, ip string"), f"{root}/checkpoint", trigger)


def results(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """A metric job's current results."""
    return UpsertLog(f"{root}/results", keys).state(spark)


def serving_records(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """A metric job's current serving records."""
    return UpsertLog(f"{root}/serving", keys).state(spark)
