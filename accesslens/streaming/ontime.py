"""On-time window metrics with Spark's watermark: each window emitted once, late rows dropped.

Event time carries a 5-second watermark, a window is emitted when the
watermark passes its end (append mode), and an event arriving after that is
dropped (Spark counts it in ``numRowsDroppedByWatermark``).  Use it when a window result must be final
when first served; ``accesslens.streaming.metrics`` counts late events too.

* Page views and unique visitors: two chained stateful aggregations, first
  per (window, item, ip), then per (window, item) - distinct counting is not
  available on streams, and the first level keeps the state per visitor
  rather than one growing set per item.
* Hot content: sliding-window counts in append mode; each micro-batch's
  emitted windows are final, so ``foreachBatch`` ranks them with the batch
  top-N (``WindowGroupLimit``) and appends them.
* Online users: per (window, ip), then per window.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import events
from accesslens.operators.windows import hot_content_topn
from accesslens.streaming.cleaner import run_to_end


def _bounds(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end")).drop("w"))


def on_time_pv_uv(events_stream: DataFrame, duration: str = config.MINUTE) -> DataFrame:
    """Watermarked page views and unique visitors per item and tumbling window."""
    per_ip = (events_stream.groupBy(F.window("ts", duration).alias("w"), "cms_type", "cms_id", "ip")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_item = per_ip.groupBy("w", "cms_type", "cms_id").agg(
        F.sum("_n").alias("pv"), F.count(F.lit(1)).alias("uv"))
    return _bounds(per_item).select("window_start", "window_end", "cms_type", "cms_id", "pv", "uv")


def on_time_online_users(events_stream: DataFrame, duration: str = config.FIVE_MINUTES,
                         slide: str | None = config.MINUTE) -> DataFrame:
    """Watermarked site-wide distinct visitors per window."""
    win = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    per_ip = events_stream.groupBy(win.alias("w"), "ip").agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_ip.groupBy("w").agg(F.count(F.lit(1)).alias("online_count"))
    return _bounds(per_window).select("window_start", "window_end", "online_count")


def on_time_sliding_counts(events_stream: DataFrame) -> DataFrame:
    """Watermarked hits per item in 5-minute windows sliding by 1 minute."""
    agg = (events_stream.groupBy(F.window("ts", config.FIVE_MINUTES, config.MINUTE).alias("w"),
                                 "cms_type", "cms_id")
           .agg(F.count(F.lit(1)).alias("access_count")))
    return _bounds(agg).select("window_start", "window_end", "cms_type", "cms_id", "access_count")


def content_events(topic_stream: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Decoded content events; the watermark is set on the decoded stream, before the content filter."""
    decoded = events.decode_clean_events(topic_stream, tz).withWatermark("ts", config.WATERMARK_DELAY)
    return events.select_stream_content(decoded).select("ts", "cms_type", "cms_id", "ip")


def all_events(topic_stream: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Decoded events with the watermark (online users count every event)."""
    decoded = events.decode_clean_events(topic_stream, tz).withWatermark("ts", config.WATERMARK_DELAY)
    return decoded.select("ts", "cms_type", "cms_id", "ip")


def drop_late_events(events_stream: DataFrame, duration: str = config.MINUTE) -> DataFrame:
    """A watermarked stream without the events whose window had closed when they arrived.

    Spark drops late rows only ahead of a stateful step. Here that step keeps the
    first event of each topic position per window, so re-delivered ones go too;
    events pass as they arrive, and a window's positions are forgotten once it closes.
    """
    # Inside a struct the event's own time no longer carries the watermark; its window does.
    windowed = events_stream.select(F.struct("*").alias("event"), F.window("ts", duration).alias("window"), "kafka_partition", "kafka_offset")
    return windowed.dropDuplicates(["window", "kafka_partition", "kafka_offset"]).select("event.*")


def start_append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append closed windows to a Parquet folder."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


FINAL_SIZES = {"1m": config.MINUTE, "5m": config.FIVE_MINUTES}


def run_final_pv_uv(topic_stream: DataFrame, root: str, tz: str = config.LOCAL_TZ) -> dict[str, int]:
    """Publish the page views and visitors of all windows that the topic closes so far.

    Windows of 1 and of 5 minutes run as two streams, each with its checkpoint
    below ``root``; a later run goes on where this one ended. Only content events
    move the watermark. Returns how many late events each stream dropped.
    """
    content = events.select_stream_content(events.decode_clean_events(topic_stream, tz)).select(
        "ts", "cms_type", "cms_id", "ip").withWatermark("ts", config.WATERMARK_DELAY)
    dropped = {}
    for size, duration in FINAL_SIZES.items():
        query = start_append(on_time_pv_uv(content, duration), f"{root}/{size}", f"{root}/checkpoint-{size}", {"availableNow": True})
        run_to_end(query)
        dropped[size] = sum(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"])
    logging.getLogger(__name__).info("late events dropped: %s", dropped)
    return dropped


def read_final_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    """All windows published by ``run_final_pv_uv``."""
    one, five = (spark.read.parquet(f"{root}/{size}").select(F.lit(size).alias("window_size"), "*") for size in FINAL_SIZES)
    return one.unionByName(five)


def start_on_time_hot_content(topic_stream: DataFrame, path: str, checkpoint: str, n: int = config.TOP_N,
                              tz: str = config.LOCAL_TZ, trigger: dict | None = None):
    """Rank each closed sliding window's items and append its top n."""
    counts = on_time_sliding_counts(content_events(topic_stream, tz))

    def rank_closed(batch: DataFrame, batch_id: int) -> None:
        (hot_content_topn(batch, n).withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").parquet(f"{path}/batch={int(batch_id):012d}"))

    writer = (counts.writeStream.outputMode("append").foreachBatch(rank_closed)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
