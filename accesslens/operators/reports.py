"""Daily top-N reports over the cleaned access table.

Every report is: select rows -> hash aggregate (partial aggregation before
the shuffle, so a hot address or item is combined map-side) -> ``row_number``
within the group, filtered on the rank so that Spark plans a
``WindowGroupLimit`` and ships only each partition's top rows.  Ties are
broken by ascending key, so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.schemas import REPORT_COLUMNS
from accesslens.sources.tables import chosen_days


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], measure: str, tiebreak: Sequence[str],
                    n: int, rank_col: str = "rank_num") -> DataFrame:
    """Keep the ``n`` rows with the largest ``measure`` per group, ranked 1..n without ties."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak])
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def select_day_content(clean: DataFrame, days: Iterable[str] | None = None,
                       cms_type: str | None = "video") -> DataFrame:
    """Rows of the chosen days with a non-zero id, of one type (any type when None)."""
    df = chosen_days(clean, days).where(F.col("cms_id") != 0)
    if cms_type is not None:
        df = df.where(F.col("cms_type") == cms_type)
    return df


def content_counts(clean: DataFrame, days: Iterable[str] | None = None, cms_type: str = "video") -> DataFrame:
    """Uncut hits per (day, cms_id) of one type, largest first."""
    return (select_day_content(clean, days, cms_type)
            .groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))
            .orderBy(F.col("times").desc(), F.col("day").asc(), F.col("cms_id").asc()))


def _daily_top_content(clean: DataFrame, days, n: int, cms_type: str) -> DataFrame:
    counts = (select_day_content(clean, days, cms_type)
              .groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    return top_n_per_group(counts, ["day"], "times", ["cms_id"], n).select("day", "cms_id", "times", "rank_num")


def daily_top_videos(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Top-n videos per day by hits."""
    return _daily_top_content(clean, days, n, "video")


def daily_top_articles(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Top-n articles per day by hits."""
    return _daily_top_content(clean, days, n, "article")


def daily_top_code(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Top-n coding exercises per day by hits."""
    return _daily_top_content(clean, days, n, "code")


def daily_top_videos_by_traffic(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Top-n videos per day by bytes served."""
    sums = (select_day_content(clean, days, "video")
            .groupBy("day", "cms_id").agg(F.sum("traffic").cast("bigint").alias("traffics")))
    return top_n_per_group(sums, ["day"], "traffics", ["cms_id"], n).select("day", "cms_id", "traffics", "rank_num")


def daily_top_videos_by_city(clean: DataFrame, days=None, n: int = config.CITY_TOP_N) -> DataFrame:
    """Top-n videos per day and region by hits."""
    counts = (select_day_content(clean, days, "video")
              .groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    return (top_n_per_group(counts, ["day", "city"], "times", ["cms_id"], n, rank_col="times_rank")
            .select("day", "city", "cms_id", "times", "times_rank"))


def daily_top_ips(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Top-n client addresses per day by hits on any content with a non-zero id."""
    counts = (select_day_content(clean, days, None)
              .groupBy("day", "ip").agg(F.count(F.lit(1)).alias("times")))
    return top_n_per_group(counts, ["day"], "times", ["ip"], n).select("day", "ip", "times", "rank_num")


def top_n_per_type(clean: DataFrame, days=None, n: int = config.TOP_N) -> DataFrame:
    """Every content type's daily top-n items (the empty type included)."""
    counts = (select_day_content(clean, days, None)
              .groupBy("day", "cms_type", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    return (top_n_per_group(counts, ["day", "cms_type"], "times", ["cms_id"], n)
            .select("day", "cms_type", "cms_id", "times", "rank_num"))


def _as_report(df: DataFrame, name: str, cms_id: Column | None, city: Column | None,
               ip: Column | None, times: Column, rank: Column) -> DataFrame:
    null_long, null_str = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    return df.select(
        F.lit(name).alias("report"), F.col("day"),
        (cms_id if cms_id is not None else null_long).alias("cms_id"),
        (city if city is not None else null_str).alias("city"),
        (ip if ip is not None else null_str).alias("ip"),
        times.cast("bigint").alias("times"), rank.cast("int").alias("times_rank"))


# Grouping-id values of the two grouping sets below (a bit is set for each of
# day, cms_type, cms_id, city, ip that a set does not group by).
_CONTENT_SET = 0b00001
_ADDRESS_SET = 0b01110


def report_preaggregate(clean: DataFrame, days=None) -> DataFrame:
    """Hits and bytes per (day, cms_type, cms_id, city) and per (day, ip), in one aggregate.

    Both grouping sets come from one scan of the chosen days' rows with a
    non-zero id and one shuffle; ``gid`` tells the sets apart.
    """
    base = select_day_content(clean, days, None)
    return (base.groupingSets([["day", "cms_type", "cms_id", "city"], ["day", "ip"]],
                              "day", "cms_type", "cms_id", "city", "ip")
            .agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").alias("bytes"),
                 F.grouping_id().alias("gid")))


def daily_report_suite(clean: DataFrame, days=None, n: int = config.TOP_N,
                       city_n: int = config.CITY_TOP_N, materialize: bool = True) -> DataFrame:
    """All six daily reports as one table (report, day, cms_id, city, ip, times, times_rank).

    The reports are ranked from ``report_preaggregate``.  With
    ``materialize`` that aggregate is computed once and checkpointed to the
    shared checkpoint folder, so the table is scanned once for all six
    reports; without it each report branch re-reads the table.
    """
    pre = report_preaggregate(clean, days)
    if materialize:
        from accesslens.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(pre.sparkSession)
        pre = pre.checkpoint(eager=True)
    content = pre.where(F.col("gid") == _CONTENT_SET)
    addresses = pre.where(F.col("gid") == _ADDRESS_SET).select("day", "ip", F.col("hits").alias("times"))
    per_item = (content.where(F.col("cms_type").isin("video", "article", "code"))
                .groupBy("day", "cms_type", "cms_id").agg(F.sum("hits").alias("times")))
    ranked = top_n_per_group(per_item, ["day", "cms_type"], "times", ["cms_id"], n)
    # video_hits, article_hits and code_hits: one ranking partitioned by (day, type).
    item_reports = ranked.select(
        F.concat(F.col("cms_type"), F.lit("_hits")).alias("report"), "day", F.col("cms_id").cast("bigint"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("ip"),
        F.col("times").cast("bigint").alias("times"), F.col("rank_num").cast("int").alias("times_rank"))
    video = content.where(F.col("cms_type") == "video")
    traffic = video.groupBy("day", "cms_id").agg(F.sum("bytes").cast("bigint").alias("traffics"))
    by_city = video.select("day", "city", "cms_id", F.col("hits").alias("times"))
    parts = [
        item_reports,
        _as_report(top_n_per_group(traffic, ["day"], "traffics", ["cms_id"], n), "video_traffic",
                   F.col("cms_id"), None, None, F.col("traffics"), F.col("rank_num")),
        _as_report(top_n_per_group(addresses, ["day"], "times", ["ip"], n), "ip_hits",
                   None, None, F.col("ip"), F.col("times"), F.col("rank_num")),
        _as_report(top_n_per_group(by_city, ["day", "city"], "times", ["cms_id"], city_n, rank_col="times_rank"),
                   "city_video_hits", F.col("cms_id"), F.col("city"), None, F.col("times"), F.col("times_rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def report_for_day(reports: DataFrame, report: str = "city_video_hits", day: str | None = None) -> DataFrame:
    """One day of one stored report, sorted for display.

    The default day is the greatest day stored for the report (text order),
    found with an aggregate and a join rather than on the driver.
    """
    rows = reports.where(F.col("report") == report)
    if day is None:
        latest = rows.agg(F.max("day").alias("_d"))
        rows = rows.join(F.broadcast(latest), rows["day"] == latest["_d"]).drop("_d")
    else:
        rows = rows.where(F.col("day") == day)
    return (rows.select(*REPORT_COLUMNS)
            .orderBy(F.col("city").asc_nulls_first(), F.col("times").desc(),
                     F.col("cms_id").asc(), F.col("ip").asc()))
