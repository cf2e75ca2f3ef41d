"""Taking client addresses out of the stored cleaned table and its reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators import reports
from accesslens.schemas import CLEAN_COLUMNS
from accesslens.session import use_utc
from accesslens.sinks import files, report_store
from accesslens.sources import tables


def busiest_address(clean: DataFrame) -> list[str]:
    """The address with the most rows (of equals the first by code point); none in an empty table."""
    counts = clean.where(F.col("ip").isNotNull()).groupBy("ip").count()
    return [r["ip"] for r in counts.orderBy(F.col("count").desc(), "ip").limit(1).collect()]


def address_purge_job(spark: SparkSession, clean_path: str, reports_path: str, addresses: Iterable[str],
                      n: int = config.TOP_N) -> list[str]:
    """Remove all rows of ``addresses`` from the cleaned table; returns the days that had any.

    Addresses compare as exact text. Only the days that hold such rows are
    rewritten, in the table and in the report store. The reports come first: if
    the job fails in between, the rows are still there, and running it again
    finds the same days. Once it has succeeded, another run changes nothing.
    """
    use_utc(spark)
    unwanted = F.broadcast(spark.createDataFrame([(a,) for a in sorted(set(addresses))], "ip string"))
    found = tables.scan_clean_parquet(spark, clean_path).join(unwanted, "ip", "left_semi")
    days = sorted(r["day"] for r in found.select("day").distinct().collect())
    if days:
        left = tables.scan_clean_parquet(spark, clean_path, days).join(unwanted, "ip", "left_anti").select(*CLEAN_COLUMNS)
        report_store.replace_report_days(spark, reports_path, reports.daily_report_suite(left, days, n), days)
        files.replace_parquet_days(left, clean_path, days)
    return days
