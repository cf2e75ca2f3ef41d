"""Upkeep of the stored cleaned table when the region ranges change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators.geo6 import with_any_region_label
from accesslens.session import use_utc
from accesslens.sinks import files
from accesslens.sources import tables


def region_relabel_job(spark: SparkSession, clean_path: str, regions: DataFrame, regions6: DataFrame,
                       unknown: str = config.UNKNOWN_REGION) -> list[str]:
    """Work out every stored access's region label anew; returns the days that were rewritten.

    The first pass only finds the days in which a label changes. Those are then
    rewritten, each replaced when all its new files are complete; the files of
    other days are not touched. A second run therefore writes nothing.
    """
    use_utc(spark)

    def relabelled(days: list[str] | None = None) -> DataFrame:
        stored = tables.scan_clean_parquet(spark, clean_path, days).withColumnRenamed("city", "_old")
        return with_any_region_label(stored, regions, regions6, "ip", "city", unknown)

    changed = relabelled().where(~F.col("city").eqNullSafe(F.col("_old"))).select("day").distinct()
    days = sorted(r["day"] for r in changed.collect())
    if days:
        files.write_parquet_by_day(relabelled(days), clean_path)
    return days
