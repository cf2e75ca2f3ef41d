"""Topic and log-folder readers, batch or streaming.

A topic is either Kafka (``kafka_options`` with ``kafka.bootstrap.servers``
and ``subscribe``) or a folder of Parquet message files with the columns
``kafka_partition, kafka_offset, kafka_ts, value`` (plus ``msg_key`` or
``key``).  Both yield the same columns, so every parser and metric runs on
either.  File streams pick up new files only; producers must write whole
files (rename into place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schemas import RAW_TOPIC_SCHEMA

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"), F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"))


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
                      starting_offsets: str = "latest", max_files_per_trigger: int | None = None,
                      schema: T.StructType = RAW_TOPIC_SCHEMA, min_partitions: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame of messages.

    Kafka starts from ``starting_offsets`` (the latest offset by default)
    unless the query's checkpoint says otherwise.  Its offset ranges are split
    into at least ``min_partitions`` tasks per micro-batch (default: the
    cluster's parallelism), so parsing is not limited to one task per topic
    partition.
    """
    if kafka_options:
        parts = min_partitions or spark.sparkContext.defaultParallelism
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("startingOffsets", starting_offsets).option("minPartitions", str(parts)))
        return _from_kafka(reader.load())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_topic(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """A topic's current content as a batch DataFrame."""
    if kafka_options:
        return _from_kafka(spark.read.format("kafka").options(**kafka_options)
                           .option("startingOffsets", "earliest").load())
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_log_dirs_stream(spark: SparkSession, folders: dict[str, str], schema: T.StructType | None = None,
                         fmt: str = "json", max_files_per_trigger: int | None = None) -> DataFrame:
    """New files in each collector folder as one stream, tagged with the folder's log type.

    ``folders`` maps a log type (``nginx``, ``tomcat``, ...) to its folder.
    ``fmt='json'`` reads collector records (one JSON object per line with
    the line's id, file and text); ``fmt='text'`` reads raw log lines.
    """
    streams = []
    for log_type, folder in folders.items():
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if fmt == "text":
            df = reader.text(folder).withColumn("source_file", F.input_file_name())
        else:
            df = reader.schema(schema).json(folder)
        streams.append(df.withColumn("log_type", F.lit(log_type)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
