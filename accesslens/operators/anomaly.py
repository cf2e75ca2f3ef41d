"""Traffic anomaly flags: minutes and content items that leave their normal pattern.

Two detectors, both plain aggregates and partitioned windows:

* Minutes: hits per minute for each content type (and for the whole site)
  against a trailing baseline of the previous ``baseline_minutes`` minutes
  (mean and standard deviation over a rows frame).  A minute is flagged when
  its z-score leaves +-``z_threshold`` with enough history behind it.  The
  window is partitioned by series (a content type), ordered by minute.
* Items: hits per day for each content item against the item's own days,
  with a robust centre and spread (median and median absolute deviation,
  via ``percentile_approx`` grouped by item).  A day is flagged when the
  robust z-score exceeds ``robust_threshold``.

Both return one row per flagged (series, period) with the evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config

FLAG_COLUMNS = ["scope", "series", "period_start", "hits", "baseline", "spread", "score"]


def with_silent_minutes(minutes: DataFrame) -> DataFrame:
    """Add the minutes without hits between each series' first and last minute."""
    spans = minutes.groupBy("series").agg(F.min("period_start").alias("_first"), F.max("period_start").alias("_last"))
    every = spans.select("series", F.explode(F.expr("sequence(_first, _last, interval 1 minute)")).alias("period_start"))
    return (every.join(minutes, ["series", "period_start"], "left")
            .select("period_start", "series", F.coalesce("hits", F.lit(0)).alias("hits")))


def minute_anomalies(events: DataFrame, baseline_minutes: int = 30, min_history: int = 10,
                     z_threshold: float = 4.0) -> DataFrame:
    """Minutes whose hits depart from the trailing baseline of their series."""
    per_type = (events.groupBy(F.window("ts", config.MINUTE).start.alias("period_start"),
                               F.when(F.col("cms_type") == "", F.lit("(none)")).otherwise(F.col("cms_type"))
                               .alias("series"))
                .agg(F.count(F.lit(1)).alias("hits")))
    per_type = with_silent_minutes(per_type)
    site = per_type.groupBy("period_start").agg(F.sum("hits").alias("hits")).withColumn("series", F.lit("(site)"))
    series = per_type.unionByName(site)
    trailing = Window.partitionBy("series").orderBy("period_start").rowsBetween(-baseline_minutes, -1)
    scored = (series
              .withColumn("baseline", F.avg("hits").over(trailing))
              .withColumn("spread", F.stddev_samp("hits").over(trailing))
              .withColumn("_n", F.count(F.lit(1)).over(trailing))
              .withColumn("score", (F.col("hits") - F.col("baseline")) / F.greatest(F.col("spread"), F.lit(1.0))))
    return (scored.where((F.col("_n") >= min_history) & (F.abs(F.col("score")) >= z_threshold))
            .withColumn("scope", F.lit("minute")).select(*FLAG_COLUMNS))


def item_day_anomalies(clean: DataFrame, min_days: int = 4, robust_threshold: float = 3.5,
                       min_hits: int = 20) -> DataFrame:
    """Days on which a content item's hits depart from that item's usual days."""
    daily = (clean.where(F.col("cms_id") != 0)
             .groupBy("cms_type", "cms_id", "day").agg(F.count(F.lit(1)).alias("hits")))
    centre = (daily.groupBy("cms_type", "cms_id")
              .agg(F.percentile_approx("hits", 0.5).alias("baseline"), F.count(F.lit(1)).alias("_days")))
    with_centre = daily.join(centre, ["cms_type", "cms_id"]).withColumn(
        "_dev", F.abs(F.col("hits") - F.col("baseline")))
    mad = with_centre.groupBy("cms_type", "cms_id").agg(F.percentile_approx("_dev", 0.5).alias("_mad"))
    scored = (with_centre.join(mad, ["cms_type", "cms_id"])
              .withColumn("spread", F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(1.0)))
              .withColumn("score", (F.col("hits") - F.col("baseline")) / F.col("spread")))
    return (scored.where((F.col("_days") >= min_days) & (F.greatest("hits", "baseline") >= min_hits)
                         & (F.abs(F.col("score")) >= robust_threshold))
            .select(F.lit("item_day").alias("scope"),
                    F.concat_ws(":", "cms_type", F.col("cms_id").cast("string")).alias("series"),
                    F.to_timestamp("day", "yyyyMMdd").alias("period_start"),
                    "hits", F.col("baseline").cast("double").alias("baseline"), "spread", "score"))


def traffic_anomalies(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Flagged minutes (real-time events) and flagged item-days (cleaned table)."""
    return minute_anomalies(events).unionByName(item_day_anomalies(clean))
