"""The nightly batch on newly collected lines only.

Each night adds the lines collected that day to the stored cleaned table and
recomputes the reports of the days they touch; lines that arrive late touch
earlier days. Below ``root`` lie

* ``clean/collected={run day}/day={day}``: the cleaned rows, readable as one
  table partitioned by day;
* ``rejects/collected={run day}``: the lines that could not be cleaned, with the
  reason;
* ``published/collected={run day}``: the reports as that night's run gave them;
* ``reports``: the report store, with the current reports of every day.

All that a run writes lies in folders of its own run day, which it replaces as a
whole, so a run can be repeated at any time, also after a failure half way.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import batch_clean, reports
from accesslens.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from accesslens.session import scratch_dir, use_utc
from accesslens.sinks import files, report_store
from accesslens.sources import tables


def collection_day(collected_at: Column, tz: str = config.LOCAL_TZ) -> Column:
    """The day (``yyyyMMdd`` in ``tz``) on which a line was collected."""
    return F.date_format(F.from_utc_timestamp(collected_at, tz), "yyyyMMdd")


def collected_on(lines: DataFrame, run_day: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The lines collected on one day.

    The day becomes two bounds on ``collected_at`` itself, which reach the scan,
    so a run reads the new lines and skips what earlier nights have read.
    """
    midnight = F.to_date(F.lit(run_day), "yyyyMMdd")
    start, end = (F.to_utc_timestamp(d.cast("timestamp"), tz) for d in (midnight, F.date_add(midnight, 1)))
    return lines.where((F.col("collected_at") >= start) & (F.col("collected_at") < end))


def _days_stored(spark: SparkSession, folder: str) -> set[str]:
    """The days with cleaned rows in a run day's folder; none if it was never written."""
    try:
        return {r["day"] for r in tables.scan_clean_parquet(spark, folder).select("day").distinct().collect()}
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def add_collected_day(spark: SparkSession, base: str, root: str, run_day: str, tz: str = config.LOCAL_TZ,
                      prefix: str = config.SITE_PREFIX, n: int = config.TOP_N) -> list[str]:
    """One night's run: add the lines collected on ``run_day``, redo the reports they touch.

    Returns the touched days. They include days that an earlier run of the same
    run day had rows for, since those rows are replaced. Reports are computed
    from all rows stored for a day, so repeating an old run never takes later
    lines out of the report store.
    """
    use_utc(spark)
    lines = collected_on(spark.read.parquet(tables.table_path(base, "weblog_lines")), run_day, tz)
    lines = tables.spread_for_parsing(lines.select("line_id", "source_file", "value"))
    outcomes = batch_clean.raw_to_clean_outcomes(lines, tz, prefix).persist(StorageLevel.DISK_ONLY)
    added = f"{root}/clean/collected={run_day}"
    try:
        before = _days_stored(spark, added)
        clean = batch_clean.clean_rows(outcomes, tables.read_table(spark, base, "ip_regions"))
        files.by_day(clean).write.mode("overwrite").option("partitionOverwriteMode", "static").option(
            "compression", "zstd").partitionBy("day").parquet(added)
        files.write_rejects(batch_clean.rejected_rows(outcomes, ["line_id", "source_file"]), f"{root}/rejects/collected={run_day}")
    finally:
        outcomes.unpersist()
    touched = sorted(before | _days_stored(spark, added))
    published = f"{root}/published/collected={run_day}"
    stored = tables.scan_clean_parquet(spark, f"{root}/clean", touched)
    reports.daily_report_suite(stored, touched, n).write.mode("overwrite").parquet(published)
    report_store.replace_report_days(spark, f"{root}/reports", spark.read.schema(REPORT_SCHEMA).parquet(published), touched)
    return touched


def nightly_increment_job(spark: SparkSession, base: str, root: str | None = None, run_days: Iterable[str] | None = None,
                          tz: str = config.LOCAL_TZ, prefix: str = config.SITE_PREFIX, n: int = config.TOP_N) -> DataFrame:
    """Run the chosen nights in order (by default every collection day) into ``root``.

    Returns the reports of each night's touched days as that night gave them,
    with its ``run_day``.
    """
    use_utc(spark)
    root = (root or scratch_dir(spark, "nightly-increment")).rstrip("/")
    if run_days is None:
        lines = spark.read.parquet(tables.table_path(base, "weblog_lines")).where("collected_at is not null")
        run_days = [r["day"] for r in lines.select(collection_day(F.col("collected_at"), tz).alias("day")).distinct().collect()]
    done = sorted(set(run_days))
    for run_day in done:
        add_collected_day(spark, base, root, run_day, tz, prefix, n)
    if not done:
        return spark.createDataFrame([], REPORT_SCHEMA).select(F.lit("").alias("run_day"), *REPORT_COLUMNS)
    published = spark.read.schema("collected string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT_SCHEMA)).parquet(f"{root}/published")
    return published.where(F.col("collected").isin(done)).select(F.col("collected").alias("run_day"), *REPORT_COLUMNS)
