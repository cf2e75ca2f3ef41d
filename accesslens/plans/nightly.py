"""The nightly batch: raw lines -> extracted log -> cleaned table -> daily reports.

Each job reads the warehouse folder, writes its outputs below ``out_dir``
(a fresh folder under the shared checkpoint root when not given), keeps the
lines it cannot clean apart with their reason, and returns its main rows.

Where one parsed frame feeds several writes, it is persisted to executor
disks (``DISK_ONLY``) for the duration of the job, so the raw text is read
and parsed once; a lost executor only means its blocks are recomputed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import csv_fields, long_or_zero, token
from accesslens.operators import batch_clean, events, reports
from accesslens.operators.stages import materialize
from accesslens.session import scratch_dir, use_utc
from accesslens.sinks import files, report_store, topic
from accesslens.sources import tables


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, name)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, base, "weblog_lines").select("line_id", "source_file", "value")


def batch_format_job(spark: SparkSession, base: str, out_dir: str | None = None,
                     tz: str = config.LOCAL_TZ) -> DataFrame:
    """Step 1: raw Nginx lines -> extracted log text ``{out}/extracted``; rejects in ``{out}/rejects``."""
    out = _out(spark, out_dir, "batch_format_job")
    outcomes = batch_clean.format_fields(_lines(spark, base), tz).persist(StorageLevel.DISK_ONLY)
    try:
        kept = outcomes.where(F.col("outcome") == batch_clean.KEPT)
        files.write_extracted_tsv(kept, f"{out}/extracted")
        files.write_rejects(batch_clean.rejected_rows(outcomes, ["line_id", "source_file"]), f"{out}/rejects")
    finally:
        outcomes.unpersist()
    return batch_clean.extract_access_fields(_lines(spark, base), tz).select(
        "line_id", "time", "url", "traffic", "ip")


def batch_clean_job(spark: SparkSession, base: str, out_dir: str | None = None,
                    prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Step 2: extracted lines -> cleaned table as Parquet and CSV by day; rejects kept apart.

    Returns the cleaned rows as stored (with their source ``line_id``).
    """
    use_utc(spark)
    out = _out(spark, out_dir, "batch_clean_job")
    tsv = tables.read_table(spark, base, "extracted_tsv").select("line_id", "file_name", "value")
    regions = tables.read_table(spark, base, "ip_regions")
    outcomes = batch_clean.tsv_outcomes(tsv, prefix).persist(StorageLevel.DISK_ONLY)
    try:
        clean = batch_clean.clean_rows(outcomes, regions, keep=["line_id"])
        files.write_parquet_by_day(clean, f"{out}/parquet", extra=["line_id"])
        stored = files.read_parquet_by_day(spark, f"{out}/parquet", extra=["line_id"])
        files.write_csv_by_day(stored, f"{out}/csv")
        files.write_rejects(batch_clean.rejected_rows(outcomes, ["line_id", "file_name"]), f"{out}/rejects")
    finally:
        outcomes.unpersist()
    return stored


def raw_to_clean_rows(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                      prefix: str = config.SITE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """(outcomes, cleaned rows with line_id) of the one-pass front end."""
    use_utc(spark)
    outcomes = batch_clean.raw_to_clean_outcomes(_lines(spark, base), tz, prefix)
    regions = tables.read_table(spark, base, "ip_regions")
    return outcomes, batch_clean.clean_rows(outcomes, regions, keep=["line_id"])


def batch_raw_to_clean_job(spark: SparkSession, base: str, out_dir: str | None = None,
                           tz: str = config.LOCAL_TZ, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Front end in one pass: raw lines -> cleaned table ``{out}/parquet`` by day; rejects apart.

    Returns the cleaned rows as stored (with their source ``line_id``).
    """
    out = _out(spark, out_dir, "batch_raw_to_clean_job")
    use_utc(spark)
    outcomes = batch_clean.raw_to_clean_outcomes(_lines(spark, base), tz, prefix).persist(StorageLevel.DISK_ONLY)
    try:
        regions = tables.read_table(spark, base, "ip_regions")
        clean = batch_clean.clean_rows(outcomes, regions, keep=["line_id"])
        files.write_parquet_by_day(clean, f"{out}/parquet", extra=["line_id"])
        files.write_rejects(batch_clean.rejected_rows(outcomes, ["line_id", "source_file"]), f"{out}/rejects")
    finally:
        outcomes.unpersist()
    return files.read_parquet_by_day(spark, f"{out}/parquet", extra=["line_id"])


def split_rejects(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                  prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Raw lines the nightly cleaning rejects, each with the first reason that applies."""
    outcomes, _ = raw_to_clean_rows(spark, base, tz, prefix)
    return batch_clean.rejected_rows(outcomes, ["line_id"])


def reject_counts(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ,
                  prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Rejected raw lines per (source file, reason), to watch input quality."""
    outcomes, _ = raw_to_clean_rows(spark, base, tz, prefix)
    return (batch_clean.rejected_rows(outcomes, ["source_file"])
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines")))


def days_present(clean: DataFrame) -> list[str]:
    """The distinct day keys of a cleaned table (one small row per day)."""
    return sorted(r["day"] for r in clean.select("day").distinct().collect())


def batch_report_job(spark: SparkSession, clean: DataFrame, store_path: str,
                     days: Iterable[str] | None = None, n: int = config.TOP_N) -> DataFrame:
    """Step 3: the six daily reports of the chosen days, replacing those days in the store.

    The chosen days' rows are scanned once: the suite checkpoints one small
    aggregate that all six reports are ranked from.
    """
    chosen = sorted(days) if days is not None else days_present(clean)
    result = reports.daily_report_suite(clean, chosen, n)
    report_store.replace_report_days(spark, store_path, result, chosen)
    return result


def batch_report_job_jdbc(spark: SparkSession, clean: DataFrame, jdbc_url: str, jdbc_properties: dict,
                          days: Iterable[str] | None = None, n: int = config.TOP_N,
                          table_prefix: str = "day_") -> DataFrame:
    """Step 3 against the serving database: delete the chosen days from the six
    report tables in one transaction, then append the new rows in batches."""
    chosen = sorted(days) if days is not None else days_present(clean)
    result = reports.daily_report_suite(clean, chosen, n)
    report_store.delete_days_jdbc(spark, jdbc_url, jdbc_properties, chosen, table_prefix)
    report_store.write_report_tables_jdbc(result, jdbc_url, jdbc_properties, table_prefix)
    return result


def replace_report_day(spark: SparkSession, clean: DataFrame, store_path: str,
                       days: Iterable[str] | None = None, n: int = config.TOP_N) -> DataFrame:
    """Rerun the chosen days into the store and return the store's content afterwards."""
    batch_report_job(spark, clean, store_path, days, n)
    return report_store.read_report_store(spark, store_path)


def batch_daily_end_to_end(spark: SparkSession, base: str, store_path: str, out_dir: str | None = None,
                           tz: str = config.LOCAL_TZ, prefix: str = config.SITE_PREFIX,
                           days: Iterable[str] | None = None, n: int = config.TOP_N) -> DataFrame:
    """The whole night: extracted log text, cleaned Parquet by day, six reports into the store.

    The reports are computed from the cleaned table as written, so the day
    filter prunes its folders.
    """
    out = _out(spark, out_dir, "batch_daily_end_to_end")
    outcomes, _ = raw_to_clean_rows(spark, base, tz, prefix)
    outcomes = outcomes.persist(StorageLevel.DISK_ONLY)
    try:
        # The extracted log holds every line step 1 keeps, including those step 2 rejects.
        extracted = outcomes.where(~F.col("outcome").isin("short_line", batch_clean.FILTERED))
        files.write_extracted_tsv(extracted.withColumn("traffic", F.col("traffic_text")), f"{out}/extracted")
        regions = tables.read_table(spark, base, "ip_regions")
        files.write_parquet_by_day(batch_clean.clean_rows(outcomes, regions), f"{out}/clean")
        files.write_rejects(batch_clean.rejected_rows(outcomes, ["line_id", "source_file"]), f"{out}/rejects")
    finally:
        outcomes.unpersist()
    clean = tables.scan_clean_parquet(spark, f"{out}/clean")
    return batch_report_job(spark, clean, store_path, days, n)


def sink_extracted_tsv(spark: SparkSession, base: str, out_path: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Write the extracted log to ``out_path`` (replacing it) and read the lines back."""
    extracted = batch_clean.extract_access_fields(_lines(spark, base), tz)
    files.write_extracted_tsv(extracted, out_path)
    return files.read_text_lines(spark, out_path)


def sink_csv_by_day(spark: SparkSession, base: str, out_path: str | None = None,
                    prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Write the cleaned rows as CSV by day and read the folder back."""
    use_utc(spark)
    out = out_path or scratch_dir(spark, "sink_csv_by_day")
    tsv = tables.read_table(spark, base, "extracted_tsv").select("line_id", "value")
    clean = batch_clean.clean_access_table(tsv, tables.read_table(spark, base, "ip_regions"), prefix)
    files.write_csv_by_day(clean, out)
    return files.read_csv_by_day(spark, out)


def sink_parquet_by_day(spark: SparkSession, base: str, store_path: str,
                        prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Write the cleaned rows into a day-partitioned Parquet store and read the store back."""
    use_utc(spark)
    tsv = tables.read_table(spark, base, "extracted_tsv").select("line_id", "value")
    clean = batch_clean.clean_access_table(tsv, tables.read_table(spark, base, "ip_regions"), prefix)
    files.write_parquet_by_day(clean, store_path)
    return tables.scan_clean_parquet(spark, store_path)


def sink_reports_jdbc(spark: SparkSession, base: str, out_path: str | None = None,
                      days=None, n: int = config.TOP_N, jdbc_url: str | None = None,
                      jdbc_properties: dict | None = None) -> DataFrame:
    """Append the six daily reports to six tables and read them back as one set.

    With ``jdbc_url`` the tables live in a database (batched JDBC appends);
    otherwise they are six Parquet tables below ``out_path``.
    """
    use_utc(spark)
    clean = tables.scan_clean_parquet(spark, tables.table_path(base, "access_clean"))
    suite = reports.daily_report_suite(clean, days, n)
    if jdbc_url:
        report_store.write_report_tables_jdbc(suite, jdbc_url, jdbc_properties or {})
        result = report_store.read_report_tables_jdbc(spark, jdbc_url, jdbc_properties or {})
    else:
        out = out_path or scratch_dir(spark, "sink_reports")
        report_store.write_report_tables(suite, out)
        result = report_store.read_report_tables(spark, out)
    return result


def csv_replay_rows(spark: SparkSession, base: str, replay_ts=None) -> DataFrame:
    """Stored cleaned CSV lines as replay events stamped with ``replay_ts``.

    Quote-aware split; lines with fewer than 6 fields give no row; numbers
    that are not plain integers become 0; no address, URL or type filter.
    The default stamp is the job's start time, taken once.
    """
    use_utc(spark)
    if replay_ts is None:
        now = dt.datetime.now(dt.timezone.utc)
        replay_ts = now.replace(microsecond=now.microsecond // 1000 * 1000)
    stamp = F.lit(replay_ts).cast("timestamp")
    src = tables.read_table(spark, base, "csv_backfill")
    staged = materialize(src, _f=csv_fields(F.col("value")))
    f = F.col("_f")
    return (staged.where(F.size(f) >= 6)
            .select("line_id", token(f, 4).alias("msg_key"), token(f, 0).alias("url"),
                    token(f, 1).alias("cms_type"), long_or_zero(token(f, 2)).alias("cms_id"),
                    long_or_zero(token(f, 3)).alias("traffic"), token(f, 4).alias("ip"),
                    token(f, 5).alias("city"), stamp.alias("ts")))


def csv_backfill_job(spark: SparkSession, base: str, topic_path: str | None = None, replay_ts=None) -> DataFrame:
    """Replay stored cleaned CSV into the raw topic as JSON keyed by client address."""
    rows = csv_replay_rows(spark, base, replay_ts).persist(StorageLevel.DISK_ONLY)
    out = topic_path or scratch_dir(spark, "raw_topic")
    topic.publish(events.encode_events_json(rows, keep_cols=["msg_key"]).withColumnRenamed("msg_key", "key"),
                  out)
    return rows


def csv_replay_to_clean_topic(spark: SparkSession, base: str, replay_ts=None,
                              raw_topic_path: str | None = None, clean_topic_path: str | None = None) -> DataFrame:
    """Replay stored CSV through the raw topic and the cleaner's checks into the cleaned topic."""
    rows = csv_backfill_job(spark, base, raw_topic_path, replay_ts)
    kept = events.clean_checks(rows)
    out = clean_topic_path or scratch_dir(spark, "clean_topic")
    topic.publish(events.encode_events_json(kept).withColumn("key", F.lit(None).cast("string")), out)
    return kept.select("line_id", *events.EVENT_FIELDS)
