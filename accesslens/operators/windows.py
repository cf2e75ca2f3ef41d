"""Event-time window metrics over decoded events.

Windows are aligned to the epoch, include their start and exclude their end,
and a window without events gives no row.  The same functions take a batch
DataFrame or, where Spark allows the aggregate, a streaming one.

Distinct visitors use Spark's two-phase distinct aggregation (shuffle on
(window, key, ip) first), so a hot item or a site-wide window is spread over
many tasks.  Site-wide counts group on the window alone, which is one group
per window; that group only ever sees rows already de-duplicated per ip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.timefmt import window_label
from accesslens.operators.reports import top_n_per_group

CONTENT_KEYS = ["cms_type", "cms_id"]


def _bounds(df: DataFrame) -> DataFrame:
    return (df.withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end")).drop("window"))


def pv_uv(events: DataFrame, duration: str = config.MINUTE) -> DataFrame:
    """Page views and exact unique visitors per content item and tumbling window."""
    agg = (events.groupBy(F.window("ts", duration).alias("window"), *CONTENT_KEYS)
           .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv")))
    return _bounds(agg).select("window_start", "window_end", *CONTENT_KEYS, "pv", "uv")


def sliding_content_counts(events: DataFrame, duration: str = config.FIVE_MINUTES,
                           slide: str = config.MINUTE) -> DataFrame:
    """Hits per content item in sliding windows (``duration`` is a multiple of ``slide``).

    Events are counted per slide first, so only those counts are copied into
    each of the windows that hold them.
    """
    steps = (events.groupBy(F.window("ts", slide).start.alias("ts"), *CONTENT_KEYS)
             .agg(F.count(F.lit(1)).alias("hits")))
    agg = (steps.groupBy(F.window("ts", duration, slide).alias("window"), *CONTENT_KEYS)
           .agg(F.sum("hits").alias("access_count")))
    return _bounds(agg).select("window_start", "window_end", *CONTENT_KEYS, "access_count")


def hot_content_topn(counts: DataFrame, n: int = config.TOP_N) -> DataFrame:
    """Top-n items per window across all types, ranked by hits, then type, then id."""
    return (top_n_per_group(counts, ["window_start"], "access_count", CONTENT_KEYS, n)
            .select("window_start", "window_end", *CONTENT_KEYS, "access_count", "rank_num"))


def distinct_visitors(events: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Site-wide exact distinct addresses per window (tumbling when ``slide`` is None).

    Of sliding windows, ``duration`` is a multiple of ``slide``: each address is
    copied into the windows once per slide, not once per event.
    """
    if slide:
        events = events.select(F.window("ts", slide).start.alias("ts"), "ip").distinct()
    win = F.window("ts", duration, slide) if slide else F.window("ts", duration)
    agg = events.groupBy(win.alias("window")).agg(F.count_distinct("ip").alias("online_count"))
    return _bounds(agg).select("window_start", "window_end", "online_count")


def online_users(events: DataFrame) -> DataFrame:
    """Distinct addresses in 5-minute windows sliding by 1 minute."""
    return distinct_visitors(events, config.FIVE_MINUTES, config.MINUTE)


def active_users(events: DataFrame) -> DataFrame:
    """Distinct addresses in 1-minute tumbling windows."""
    return distinct_visitors(events, config.MINUTE)


def label_windows(events: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Each 1-minute window with events: its end and the serving-key label."""
    ends = events.select(F.window("ts", config.MINUTE).end.alias("window_end")).distinct()
    return ends.select("window_end", window_label(F.col("window_end"), tz).alias("label"))


def flag_late_events(events: DataFrame, delay_seconds: int = 5, arrival_col: str = "kafka_ts",
                     duration: str = config.MINUTE, slices: int | None = None,
                     arrivals: DataFrame | None = None) -> DataFrame:
    """Add ``late``: the watermark had passed the event's window end when it arrived.

    The watermark seen by an event is the largest event time among strictly
    earlier arrivals, minus the delay.  That running maximum is a prefix scan
    over arrival order, computed without a global sort into one task: arrival
    times are cut into ``slices`` ranges at their approximate quantiles (so a
    burst of arrivals is split over many slices, while equal arrival times
    stay together), each slice takes its running maximum in a partitioned
    window, and one summary row per slice carries the maximum of all earlier
    slices.  Only the slice bounds (``slices`` numbers) reach the driver.
    Any bounds give the same result; ``arrivals`` (for example the raw
    messages, one cheap column) can supply them instead of the parsed events.
    """
    n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = (events.withColumn("_arr", F.unix_micros(F.col(arrival_col)))
              .withColumn("_ev", F.unix_micros("ts"))
              .withColumn("_wend", F.unix_micros(F.window("ts", duration).end)))
    probs = [i / n for i in range(1, n)]
    source = arrivals if arrivals is not None else events
    bounds = (source.select(F.unix_micros(F.col(arrival_col)).alias("_a"))
              .agg(F.percentile_approx("_a", probs, 10000).alias("b")).first()["b"] or [])
    bounds = sorted(set(bounds))
    slice_of = (F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("_arr")))
                if bounds else F.lit(0))
    staged = staged.withColumn("_slice", slice_of)
    within = Window.partitionBy("_slice").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local_max", F.max("_ev").over(within))
    per_slice = staged.groupBy("_slice").agg(F.max("_ev").alias("_slice_max"))
    across = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.withColumn("_before", F.max("_slice_max").over(across)).select("_slice", "_before")
    seen = local.join(F.broadcast(prefix), "_slice").withColumn("_max_seen", F.greatest("_local_max", "_before"))
    late = (F.col("_max_seen") - F.lit(delay_seconds * 1_000_000)) >= F.col("_wend")
    return (seen.withColumn("late", F.coalesce(late, F.lit(False)))
            .drop("_arr", "_slice", "_ev", "_wend", "_local_max", "_before", "_max_seen"))


def late_event_audit(events: DataFrame, delay_seconds: int = 5, arrival_col: str = "kafka_ts",
                     arrivals: DataFrame | None = None) -> DataFrame:
    """Per 1-minute window: all events and those that arrived after the watermark passed it."""
    flagged = flag_late_events(events, delay_seconds, arrival_col, config.MINUTE, arrivals=arrivals)
    w = F.window("ts", config.MINUTE)
    return (flagged.groupBy(w.start.alias("window_start"), w.end.alias("window_end"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("late"), 1)).alias("late_events")))
