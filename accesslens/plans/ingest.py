"""Collected log files into the raw topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.entries import ENTRY_START, join_entries
from accesslens.sinks.topic import publish


def multiline_log_ingest_job(lines: DataFrame, order: Sequence[str], topic_path: str | None = None,
                             kafka_options: dict | None = None, opens: str = ENTRY_START) -> None:
    """Publish log lines (``file_name``, ``value`` and the ``order`` columns) as one message per entry.

    The file's name is the key, so a broker keeps a file's entries in one
    partition; ``entry_no`` and ``line_count`` go along as headers.
    """
    entries = join_entries(lines, "file_name", order, "value", opens)
    messages = entries.select(F.col("file_name").alias("key"), F.col("entry").alias("value"), "entry_no", "line_count")
    publish(messages, topic_path, kafka_options, headers=["entry_no", "line_count"])
