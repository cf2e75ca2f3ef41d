"""Readers for the warehouse tables.

A warehouse folder holds one Parquet dataset per table, ``{base}/{name}.parquet``.
Readers give fixed schemas where the layout matters (``day`` stays text).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables of raw text lines or messages whose per-row parsing is CPU-heavy.
TEXT_TABLES = frozenset({"weblog_lines", "extracted_tsv", "topic_raw", "clean_topic", "csv_backfill"})


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One warehouse table as a DataFrame (text tables spread for parsing)."""
    df = spark.read.parquet(table_path(base, name))
    return spread_for_parsing(df) if name in TEXT_TABLES else df


def spread_for_parsing(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy per-line parsing at least one partition per core.

    A scan yields one partition per file split; a few large row groups or
    unsplittable compressed files leave most cores idle while lines are
    parsed.  Only then are the rows dealt round-robin to ``min_partitions``
    (default: the cluster's parallelism); a scan that already has that many
    partitions is left alone, so large inputs never pay for a shuffle.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def scan_log_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain log files (or ``part-*`` globs), one row per line, with the file name."""
    return (spark.read.text(paths)
            .select(F.input_file_name().alias("source_file"), "value"))


def log_lines(lines: DataFrame) -> DataFrame:
    """Collected log lines as the parsers receive them: id, file and the raw text."""
    return lines.select("line_id", "source_file", "value")


def scan_clean_parquet(spark: SparkSession, path: str, days: Iterable[str] | None = None) -> DataFrame:
    """The day-partitioned cleaned table with its fixed schema.

    ``day`` is read as text (partition type inference would turn it into an
    int), and a ``days`` list becomes a partition filter that prunes folders.
    """
    df = (spark.read.schema(CLEAN_SCHEMA)
          .option("mergeSchema", "false")
          .parquet(path)
          .select(*CLEAN_COLUMNS))
    if days is not None:
        df = df.where(F.col("day").isin(list(days)))
    return df


def chosen_days(clean: DataFrame, days: Iterable[str] | None) -> DataFrame:
    """Rows of the chosen days; all rows when ``days`` is None."""
    if days is None:
        return clean
    return clean.where(F.col("day").isin(list(days)))
