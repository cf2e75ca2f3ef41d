"""Summary layer between the cleaned detail and the reports, plus sharing helpers.

Exact distinct counts use Spark's two-phase distinct aggregation: rows are
first combined per (group, ip) and shuffled on that pair, so one hot group
is spread over many tasks before its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.addresses import is_internal_ip, mask_ip
from accesslens.functions.timefmt import epoch, parse_local_time
from accesslens.schemas import CLEAN_COLUMNS

def daily_region_totals(clean: DataFrame) -> DataFrame:
    """Per (day, city): hits, distinct visitors, bytes served."""
    return (clean.groupBy("day", "city")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"),
                 F.sum("traffic").cast("bigint").alias("traffic")))


def hourly_traffic_summary(clean: DataFrame) -> DataFrame:
    """Per (day, hour of day): hits, distinct visitors, bytes served.

    The hour is characters 12-13 of the time text; rows without two digits
    there are left out.
    """
    hh = F.substring("time", 12, 2)
    return (clean.where(hh.rlike(r"^[0-9]{2}\z"))
            .withColumn("hour", hh.cast("int"))
            .groupBy("day", "hour")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"),
                 F.sum("traffic").cast("bigint").alias("traffic")))


def daily_type_summary(clean: DataFrame) -> DataFrame:
    """Per (day, cms_type): hits, distinct non-zero items, distinct visitors, bytes."""
    return (clean.groupBy("day", "cms_type")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct(F.when(F.col("cms_id") != 0, F.col("cms_id"))).alias("items"),
                 F.count_distinct("ip").alias("visitors"),
                 F.sum("traffic").cast("bigint").alias("traffic")))


def mask_client_ips(clean: DataFrame) -> DataFrame:
    """The cleaned table with each address masked to its first three groups."""
    return clean.withColumn("ip", mask_ip(F.col("ip"))).select(*CLEAN_COLUMNS)


def validate_clean_rows(clean: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Cleaned rows with an external address, a real url and a valid time after the epoch."""
    ts = parse_local_time(F.col("time"), tz)
    return clean.where(~is_internal_ip(F.col("ip")) & F.col("url").isNotNull() & (F.col("url") != "")
                       & (F.col("url") != "-") & ts.isNotNull() & (ts > epoch()))


def referer_origin(url, prefix: str = config.SITE_PREFIX):
    """Where a hit's Referer points: site, mobile, https, partner, search, other or none.

    ``site`` is a URL starting with the site prefix; ``mobile`` and ``https``
    are the prefix with the mobile host or the https scheme; ``partner`` is a
    page elsewhere that embeds a site URL; ``search`` is a search page
    (a host or path naming search, or a ``q=``/``wd=`` query).
    """
    u = F.col(url) if isinstance(url, str) else url
    mobile = prefix.replace("://www.", "://m.", 1)
    https = prefix.replace("http://", "https://", 1)
    return (F.when(u.isNull() | (u == "") | (u == "-"), F.lit("none"))
            .when(u.startswith(prefix), F.lit("site"))
            .when(u.startswith(mobile), F.lit("mobile"))
            .when(u.startswith(https), F.lit("https"))
            .when(F.instr(u, prefix) > 0, F.lit("partner"))
            .when(u.rlike(r"(?i)^[a-z]+://[^/]*search|/search|[?&](q|wd)="), F.lit("search"))
            .otherwise(F.lit("other")))


def referer_source_summary(clean: DataFrame, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Per (day, origin): hits, distinct visitors and bytes, by where the Referer points."""
    return (clean.withColumn("origin", referer_origin("url", prefix))
            .groupBy("day", "origin")
            .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("visitors"),
                 F.sum("traffic").cast("bigint").alias("traffic")))


def hourly_item_trend(clean: DataFrame) -> DataFrame:
    """Per content item, day and hour: hits, the same hour's hits the day before, and the change.

    Both are null where the table holds nothing at all of the day before.

    The previous day is found with ``lag`` over each (item, hour) series
    ordered by day, and counts only when that row is exactly one day earlier.
    """
    hh = F.substring("time", 12, 2)
    hourly = (clean.where((F.col("cms_id") != 0) & hh.rlike(r"^[0-9]{2}\z"))
              .withColumn("hour", hh.cast("int"))
              .groupBy("cms_type", "cms_id", "day", "hour").agg(F.count(F.lit(1)).alias("hits")))
    series = Window.partitionBy("cms_type", "cms_id", "hour").orderBy("day")
    day_date = F.try_to_timestamp(F.col("day"), F.lit("yyyyMMdd")).cast("date")
    prev_day = F.lag(day_date).over(series)
    prev_hits = F.lag("hits").over(series)
    previous = F.when(F.datediff(day_date, prev_day) == 1, prev_hits)
    followed = clean.select(F.date_format(F.date_add(day_date, 1), "yyyyMMdd").alias("day")).distinct()
    return (hourly.withColumn("previous", previous)
            .join(followed.withColumn("followed", F.lit(0).cast("bigint")), "day", "left")
            .withColumn("prev_day_hits", F.coalesce("previous", "followed"))
            .withColumn("change", F.col("hits") - F.col("prev_day_hits"))
            .select("day", "hour", "cms_type", "cms_id", "hits", "prev_day_hits", "change"))


def visitor_daily_depth(clean: DataFrame) -> DataFrame:
    """Per day, visitors bucketed by distinct content items viewed (1, 2-3, 4-7, 8-15, ...).

    Each bucket reports its visitors and their hits; a crawler lands in a high
    bucket whatever its share of the day.
    """
    per_visitor = (clean.where(F.col("cms_id") != 0)
                   .groupBy("day", "ip")
                   .agg(F.count(F.lit(1)).alias("hits"),
                        F.count_distinct("cms_type", "cms_id").alias("items")))
    low = F.pow(F.lit(2), F.floor(F.log2(F.col("items")))).cast("bigint")
    return (per_visitor.withColumn("items_from", low).withColumn("items_to", low * 2 - 1)
            .groupBy("day", "items_from", "items_to")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum("hits").cast("bigint").alias("hits")))
