"""Input-quality audits over the collected log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import batch_clean, events, quality, reports
from accesslens.session import use_utc
from accesslens.sources import tables


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, base, "weblog_lines").select("line_id", "source_file", "value")


def crawler_addresses(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Per day, client addresses with an outsized share of all raw lines."""
    return quality.crawler_addresses(_lines(spark, base), tz)


def reshipped_line_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per collection file, lines that repeat an earlier line's text under a new id."""
    return quality.reshipped_lines(_lines(spark, base))


def late_file_audit(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Per day, lines that reached a later day's log file and how late the latest was."""
    return quality.late_lines(_lines(spark, base), tz)


def backend_health_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour and backend server: requests, server errors and response times."""
    return quality.backend_health(_lines(spark, base))


def report_store_audit(spark: SparkSession, base: str, n: int = config.TOP_N) -> DataFrame:
    """The stored daily reports checked against those that the cleaned table gives now."""
    use_utc(spark)
    clean = tables.scan_clean_parquet(spark, tables.table_path(base, "access_clean"))
    return quality.report_store_audit(tables.read_table(spark, base, "report_archive"),
                                      reports.daily_report_suite(clean, n=n), clean.select("day").distinct())


def layer_difference_audit(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                           prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Per log type, lines by what the nightly and the real-time cleaning rules make of them.

    Both keep a line and name the same content (``same``) or another
    (``content_differs``), or one keeps it, or neither. Every line is counted
    once; both rule sets run in one pass over the lines.
    """
    use_utc(spark)
    lines = tables.read_table(spark, base, "weblog_lines").select("log_type", "value")
    live = events.message_outcomes(lines, tz, prefix).withColumnsRenamed(
        {"cms_type": "live_type", "cms_id": "live_id", "reason": "live_reason"})
    both = batch_clean.raw_to_clean_outcomes(live, tz, prefix)
    nightly_keeps, live_keeps = F.col("outcome") == batch_clean.KEPT, F.col("live_reason").isNull()
    same_item = ((F.coalesce("cms_type", F.lit("")) == F.coalesce("live_type", F.lit("")))
                 & F.col("cms_id").eqNullSafe(F.col("live_id")))
    outcome = (F.when(nightly_keeps & live_keeps, F.when(same_item, "same").otherwise("content_differs"))
               .when(nightly_keeps, "batch_only").when(live_keeps, "stream_only").otherwise("neither"))
    return both.groupBy("log_type", outcome.alias("outcome")).agg(F.count("*").alias("lines"))
