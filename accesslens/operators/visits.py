"""Visits and moves between items, from each visitor's accesses in time order.

A visitor's time is cut into cells as long as the gap that ends a visit. Two
accesses in one cell always belong together, so order matters only inside a cell
and between neighbouring cells: even an address that sends a third of all
accesses never needs one task for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.timefmt import epoch, parse_local_time
from accesslens.operators.reports import top_n_per_group
from accesslens.operators.stages import materialize

ITEM = ["cms_type", "cms_id"]


def _timed(clean: DataFrame, tz: str, gap_minutes: int) -> DataFrame:
    """Accesses with a real time after the epoch, each with its cell."""
    timed = materialize(clean.select("ip", "time", "traffic", *ITEM), ts=parse_local_time(F.col("time"), tz)).drop("time")
    width = F.lit(gap_minutes * 60_000_000)
    return timed.where(F.col("ts") > epoch()).withColumn("cell", F.floor(F.unix_micros("ts") / width))


def _apart(earlier, later, gap_minutes: int):
    return F.unix_micros(later) - F.unix_micros(earlier) >= gap_minutes * 60_000_000


def visitor_sessions(clean: DataFrame, tz: str = config.LOCAL_TZ, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's visits: first and last access, hits, distinct items and bytes.

    A visit ends when the visitor's next access is ``gap_minutes`` or more away.
    """
    items = (_timed(clean, tz, gap_minutes).groupBy("ip", "cell", *ITEM)
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("hits"),
                  F.sum("traffic").alias("traffic")))
    cells = items.groupBy("ip", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    by_time = Window.partitionBy("ip").orderBy("cell")
    before = F.lag("last").over(by_time)
    begins = cells.withColumn("begin", F.when(before.isNull() | _apart(before, F.col("first"), gap_minutes), F.col("first")))
    visits = begins.select("ip", "cell", F.last("begin", ignorenulls=True).over(by_time).alias("session_start"))
    return (items.join(visits, ["ip", "cell"]).groupBy("ip", "session_start", *ITEM)
            .agg(F.max("last").alias("last"), F.sum("hits").alias("hits"), F.sum("traffic").alias("traffic"))
            .groupBy("ip", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("hits").alias("hits"),
                 F.count_if(F.col("cms_id") != 0).alias("items"), F.sum("traffic").alias("traffic")))


def visitor_retention(clean: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Of the visitors first seen on a day, how many are there that day and each later one.

    A visitor has at most one row per day after the first step, so even a
    crawler's accesses never meet in one task.
    """
    timed = materialize(clean.select("ip", "time"), ts=parse_local_time(F.col("time"), tz)).where(F.col("ts") > epoch())
    days = timed.select("ip", F.to_date(F.substring("time", 1, 10)).alias("date")).distinct()
    since = days.withColumn("first", F.min("date").over(Window.partitionBy("ip")))
    counts = (since.groupBy("first", F.date_diff("date", "first").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    new = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return (counts.withColumn("new_visitors", new)
            .select(F.date_format("first", "yyyyMMdd").alias("first_day"), "days_later", "new_visitors", "visitors",
                    (F.col("visitors") / F.col("new_visitors")).alias("share")))


def next_content_topn(clean: DataFrame, tz: str = config.LOCAL_TZ, gap_minutes: int = 30,
                      n: int = config.TOP_N) -> DataFrame:
    """For each item, the ``n`` items that its viewers most often open next.

    A move is two neighbouring accesses of one visitor to different items, less
    than ``gap_minutes`` apart. Accesses of the same second go by type, then id.
    """
    access = _timed(clean.where(F.col("cms_id") != 0), tz, gap_minutes).select(
        "ip", "cell", F.struct("ts", *ITEM).alias("at"))
    inside = access.select("ip", "at", F.lead("at").over(Window.partitionBy("ip", "cell").orderBy("at")).alias("then"))
    cells = access.groupBy("ip", "cell").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    across = cells.select("ip", "at", F.lead("first").over(Window.partitionBy("ip").orderBy("cell")).alias("then"))
    moves = (inside.union(across)
             .where(F.col("then").isNotNull() & ~_apart(F.col("at.ts"), F.col("then.ts"), gap_minutes)
                    & ((F.col("at.cms_type") != F.col("then.cms_type")) | (F.col("at.cms_id") != F.col("then.cms_id"))))
             .select("ip", "at.cms_type", "at.cms_id", F.col("then.cms_type").alias("next_type"),
                     F.col("then.cms_id").alias("next_id")))
    pair = [*ITEM, "next_type", "next_id"]
    counts = (moves.groupBy("ip", *pair).agg(F.count(F.lit(1)).alias("moves"))
              .groupBy(*pair).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("visitors")))
    return (top_n_per_group(counts, ITEM, "moves", ["next_type", "next_id"], n)
            .select(*ITEM, "rank_num", "next_type", "next_id", "moves", "visitors"))
