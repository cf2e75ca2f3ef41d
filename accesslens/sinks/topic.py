"""Publishing messages to a topic: Kafka when configured, else a message folder.

A message is a row ``(key, value)`` (key may be null), optionally with
extra header columns, which Kafka gets as message headers (a null one is left
out).  The folder form stores the same rows as Parquet, and
is what file-fed deployments and tests use; ``accesslens.sources.topics``
reads either form back, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _kafka_rows(messages: DataFrame, cols: list[Column], headers: list[str] | None) -> DataFrame:
    if not headers:
        return messages.select(*cols)
    each = [F.struct(F.lit(h).alias("key"), F.col(h).cast("string").cast("binary").alias("value")) for h in headers]
    return messages.select(*cols, F.filter(F.array(*each), lambda h: h["value"].isNotNull()).alias("headers"))


def publish(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None,
            headers: list[str] | None = None) -> None:
    """Publish ``(key, value)`` rows once (batch)."""
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    if kafka_options:
        _kafka_rows(messages, cols, headers).write.format("kafka").options(**kafka_options).save()
    else:
        messages.select(*cols, *(headers or [])).write.mode("append").parquet(path)


def publish_stream(messages: DataFrame, checkpoint: str, path: str | None = None,
                   kafka_options: dict | None = None, headers: list[str] | None = None,
                   trigger: dict | None = None):
    """Start a streaming query publishing ``(key, value)`` rows; returns the query handle.

    The checkpoint makes the publish exactly-once for the folder sink and
    at-least-once for Kafka, as Spark's Kafka sink is.
    """
    cols = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")]
    rows = _kafka_rows(messages, cols, headers) if kafka_options else messages.select(*cols, *(headers or []))
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if kafka_options:
        return writer.format("kafka").options(**kafka_options).start()
    return writer.format("parquet").option("path", path).outputMode("append").start()
