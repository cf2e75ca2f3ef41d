"""An archive of the cleaned topic: every event once, stored by day."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.timefmt import day_from_ts
from accesslens.operators import events
from accesslens.schemas import EVENT_COLUMNS
from accesslens.sinks import files

ARCHIVE_SCHEMA = "url string, cms_type string, cms_id bigint, traffic bigint, ip string, city string, ts timestamp, day string"


def read_archive(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The archived events; only the folders of ``days`` are read if given."""
    stored = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return stored if days is None else stored.where(F.col("day").isin(days))


def add_to_archive(batch: DataFrame, path: str) -> None:
    """Append the events of a batch that the archive does not hold yet.

    Events are the same if all their columns are. Since only missing events are
    written, a batch can be repeated, also after a failure in which some of its
    files were already in place. Compared are the days that the batch touches.
    """
    spark = batch.sparkSession
    once = batch.distinct().persist(StorageLevel.DISK_ONLY)
    try:
        days = [r["day"] for r in once.select("day").distinct().collect()]
        stored = read_archive(spark, path, days)
        same = reduce(and_, [once[c].eqNullSafe(stored[c]) for c in ["day", *EVENT_COLUMNS]])
        files.by_day(once.join(stored, same, "left_anti")).write.mode("append").option(
            "compression", "zstd").partitionBy("day").parquet(path)
    finally:
        once.unpersist()


def start_archive_job(topic_stream: DataFrame, path: str, checkpoint: str, tz: str = config.LOCAL_TZ,
                      trigger: dict | None = None):
    """Keep the cleaned topic's events in a table by day (of the event, in ``tz``).

    Messages that were sent again add nothing, however late they come; nor does
    reading the topic from its start with a new checkpoint. One job at a time may
    write to an archive.
    """
    spark = topic_stream.sparkSession
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").partitionBy("day").parquet(path)
    decoded = events.decode_clean_events(topic_stream, tz).select(*EVENT_COLUMNS).where(F.col("ts").isNotNull())
    writer = (decoded.withColumn("day", day_from_ts("ts", tz)).writeStream
              .foreachBatch(lambda batch, _: add_to_archive(batch, path)).option("checkpointLocation", checkpoint))
    return (writer.trigger(**trigger) if trigger else writer).start()
