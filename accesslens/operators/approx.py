"""Approximate distinct counts and heavy hitters for high-cardinality traffic.

Distinct visitors use Theta sketches (``theta_sketch_agg``): a sketch keeps
every hash until it holds 2^lg_k of them, so small counts are exact, and
beyond that the relative standard error is about 1/sqrt(2^lg_k) (1.6% at the
default lg_k=12).  Sketches merge, so sliding 5-minute counts are unions of
per-minute sketches instead of a 5x copy of every event.

Sketch updates skip the empty string, which is a distinct address of its
own in exact counts, so each estimate adds an exact "saw an empty address"
flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens import config
from accesslens.operators.windows import CONTENT_KEYS

LG_K = 12


def _estimate(sketch_col: str, out: str) -> F.Column:
    return (F.theta_sketch_estimate(F.col(sketch_col)) + F.col("_empty")).cast("double").alias(out)


def _empty_flag() -> F.Column:
    return F.max((F.col("ip") == "").cast("int")).alias("_empty")


def approx_uv_1min(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact page views and sketched unique visitors per item and 1-minute window."""
    agg = (events.groupBy(F.window("ts", config.MINUTE).alias("w"), *CONTENT_KEYS)
           .agg(F.count(F.lit(1)).alias("pv"), F.theta_sketch_agg("ip", lg_k).alias("_sk"), _empty_flag()))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *CONTENT_KEYS, "pv", _estimate("_sk", "uv"))


def minute_visitor_sketches(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One site-wide visitor sketch per minute with events."""
    return (events.groupBy(F.window("ts", config.MINUTE).start.alias("minute"))
            .agg(F.theta_sketch_agg("ip", lg_k).alias("_sk"), _empty_flag()))


def approx_online_users(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Sketched distinct visitors in 5-minute windows sliding by 1 minute.

    Each minute's sketch is listed under the five windows that contain that
    minute, then the sketches of a window are unioned.
    """
    minutes = minute_visitor_sketches(events, lg_k)
    shifted = minutes.select(
        F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_back"), "minute", "_sk", "_empty")
    windows = shifted.select(
        (F.col("minute") - F.make_dt_interval(mins=F.col("_back"))).alias("window_start"), "_sk", "_empty")
    agg = windows.groupBy("window_start").agg(F.theta_union_agg("_sk", lg_k).alias("_u"),
                                              F.max("_empty").alias("_empty"))
    return agg.select("window_start",
                      (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
                      _estimate("_u", "online_count"))


def approx_daily_unique_ips(clean: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Exact hits and sketched distinct addresses per (day, cms_type)."""
    agg = (clean.groupBy("day", "cms_type")
           .agg(F.count(F.lit(1)).alias("hits"), F.theta_sketch_agg("ip", lg_k).alias("_sk"), _empty_flag()))
    return agg.select("day", "cms_type", "hits", _estimate("_sk", "visitors"))


def heavy_hitters(counts: DataFrame, share: float = 0.0075) -> DataFrame:
    """Items whose count is at least ``share`` of their window's events.

    ``counts`` holds per-(window, item) counts produced with partial
    aggregation, so the shuffle carries at most one row per item per task;
    the window total is a second small aggregate joined back.  The returned
    ``est_count`` is the exact count, which meets any error bound, and the
    threshold sits between the must-report share (1%) and the must-not share
    (0.5%).
    """
    totals = counts.groupBy("window_start").agg(F.sum("access_count").alias("_total"))
    return (counts.join(totals, "window_start")
            .where(F.col("access_count") >= F.lit(share) * F.col("_total"))
            .select("window_start", "window_end", *CONTENT_KEYS,
                    F.col("access_count").cast("double").alias("est_count")))
