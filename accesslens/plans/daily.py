"""Daily report and summary jobs over the cleaned access table.

``days`` defaults to every day present; a list of day keys becomes a
partition filter on the day-partitioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens import config
from accesslens.operators import approx, reports, study, summaries, visits
from accesslens.plans.columns import scan_clean_parquet
from accesslens.session import use_utc
from accesslens.sources import tables


def daily_top_videos(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """For each day, the top-n videos by hits."""
    return reports.daily_top_videos(scan_clean_parquet(spark, base), days, n)


def daily_top_articles(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """For each day, the top-n articles by hits."""
    return reports.daily_top_articles(scan_clean_parquet(spark, base), days, n)


def daily_top_code(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """For each day, the top-n coding exercises by hits."""
    return reports.daily_top_code(scan_clean_parquet(spark, base), days, n)


def daily_top_videos_by_traffic(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """For each day, the top-n videos by bytes served."""
    return reports.daily_top_videos_by_traffic(scan_clean_parquet(spark, base), days, n)


def daily_top_videos_by_city(spark: SparkSession, base: str, days=None, n: int = config.CITY_TOP_N) -> DataFrame:
    """For each day and region, the top-n (3) videos by hits."""
    return reports.daily_top_videos_by_city(scan_clean_parquet(spark, base), days, n)


def daily_top_ips(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """For each day, the top-n client addresses by hits on content with an id."""
    return reports.daily_top_ips(scan_clean_parquet(spark, base), days, n)


def daily_content_counts(spark: SparkSession, base: str, days=None, cms_type: str = "video") -> DataFrame:
    """Uncut daily hit counts of one content type, largest first."""
    return reports.content_counts(scan_clean_parquet(spark, base), days, cms_type)


def daily_report_suite(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """All six daily reports as one table."""
    return reports.daily_report_suite(scan_clean_parquet(spark, base), days, n)


def top_n_per_group(spark: SparkSession, base: str, days=None, n: int = config.TOP_N) -> DataFrame:
    """Every content type's daily top-n items."""
    return reports.top_n_per_type(scan_clean_parquet(spark, base), days, n)


def daily_region_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per day and region: hits, distinct visitors, bytes."""
    return summaries.daily_region_totals(scan_clean_parquet(spark, base))


def hourly_traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per day and hour: hits, distinct visitors, bytes."""
    return summaries.hourly_traffic_summary(scan_clean_parquet(spark, base))


def daily_type_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per day and content type: hits, distinct items, distinct visitors, bytes."""
    return summaries.daily_type_summary(scan_clean_parquet(spark, base))


def referer_source_summary(spark: SparkSession, base: str, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Per day and Referer origin (site, mobile, https, partner, search, other, none): hits, visitors, bytes."""
    return summaries.referer_source_summary(scan_clean_parquet(spark, base), prefix)


def hourly_item_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per item, day and hour: hits against the same hour of the previous day."""
    return summaries.hourly_item_trend(scan_clean_parquet(spark, base))


def visitor_daily_depth(spark: SparkSession, base: str) -> DataFrame:
    """Per day, visitors bucketed by how many distinct items they viewed."""
    return summaries.visitor_daily_depth(scan_clean_parquet(spark, base))


def visitor_sessions(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, gap_minutes: int = 30) -> DataFrame:
    """Each visitor's visits with their hits, items and bytes."""
    use_utc(spark)
    return visits.visitor_sessions(scan_clean_parquet(spark, base), tz, gap_minutes)


def visitor_retention(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Of each day's new visitors, how many come back how many days later."""
    use_utc(spark)
    return visits.visitor_retention(scan_clean_parquet(spark, base), tz)


def study_time_daily(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Per day and lesson: progress reports, learners and seconds studied."""
    use_utc(spark)
    return study.study_time(tables.read_table(spark, base, "weblog_lines"), tz)


def next_content_topn(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ, gap_minutes: int = 30,
                      n: int = config.TOP_N) -> DataFrame:
    """For each item, the items that its viewers most often open next."""
    use_utc(spark)
    return visits.next_content_topn(scan_clean_parquet(spark, base), tz, gap_minutes, n)


def approx_daily_unique_ips(spark: SparkSession, base: str) -> DataFrame:
    """Per day and content type: exact hits and sketched distinct addresses."""
    return approx.approx_daily_unique_ips(scan_clean_parquet(spark, base))


def report_for_day(spark: SparkSession, base: str, report: str = "city_video_hits",
                   day: str | None = None) -> DataFrame:
    """One day of one stored report, sorted for display."""
    use_utc(spark)
    return reports.report_for_day(tables.read_table(spark, base, "report_archive"), report, day)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.  Tests compare each job
# with its statement.

def _top_content_sql(cms_type: str) -> str:
    return f"""
SELECT day, cms_id, times, rank_num FROM (
  SELECT day, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day ORDER BY times DESC, cms_id) AS INTEGER) AS rank_num
  FROM (SELECT day, cms_id, count(*) AS times FROM access_clean
        WHERE cms_type = '{cms_type}' AND cms_id <> 0 GROUP BY day, cms_id))
WHERE rank_num <= 10"""


DAILY_TOP_VIDEOS_SQL = _top_content_sql("video")
DAILY_TOP_ARTICLES_SQL = _top_content_sql("article")
DAILY_TOP_CODE_SQL = _top_content_sql("code")

DAILY_TOP_VIDEOS_BY_TRAFFIC_SQL = """
SELECT day, cms_id, traffics, rank_num FROM (
  SELECT day, cms_id, traffics,
         CAST(row_number() OVER (PARTITION BY day ORDER BY traffics DESC, cms_id) AS INTEGER) AS rank_num
  FROM (SELECT day, cms_id, CAST(sum(traffic) AS BIGINT) AS traffics FROM access_clean
        WHERE cms_type = 'video' AND cms_id <> 0 GROUP BY day, cms_id))
WHERE rank_num <= 10"""

DAILY_TOP_VIDEOS_BY_CITY_SQL = """
SELECT day, city, cms_id, times, times_rank FROM (
  SELECT day, city, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day, city ORDER BY times DESC, cms_id) AS INTEGER) AS times_rank
  FROM (SELECT day, city, cms_id, count(*) AS times FROM access_clean
        WHERE cms_type = 'video' AND cms_id <> 0 GROUP BY day, city, cms_id))
WHERE times_rank <= 3"""

DAILY_TOP_IPS_SQL = """
SELECT day, ip, times, rank_num FROM (
  SELECT day, ip, times,
         CAST(row_number() OVER (PARTITION BY day ORDER BY times DESC, ip) AS INTEGER) AS rank_num
  FROM (SELECT day, ip, count(*) AS times FROM access_clean WHERE cms_id <> 0 GROUP BY day, ip))
WHERE rank_num <= 10"""

DAILY_CONTENT_COUNTS_SQL = """
SELECT day, cms_id, count(*) AS times FROM access_clean
WHERE cms_type = 'video' AND cms_id <> 0
GROUP BY day, cms_id ORDER BY times DESC, day, cms_id"""

TOP_N_PER_GROUP_SQL = """
SELECT day, cms_type, cms_id, times, rank_num FROM (
  SELECT day, cms_type, cms_id, times,
         CAST(row_number() OVER (PARTITION BY day, cms_type ORDER BY times DESC, cms_id) AS INTEGER) AS rank_num
  FROM (SELECT day, cms_type, cms_id, count(*) AS times FROM access_clean
        WHERE cms_id <> 0 GROUP BY day, cms_type, cms_id))
WHERE rank_num <= 10"""

DAILY_REPORT_SUITE_SQL = f"""
SELECT 'video_hits' AS report, day, cms_id, CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS ip,
       times, rank_num AS times_rank FROM ({DAILY_TOP_VIDEOS_SQL})
UNION ALL
SELECT 'article_hits', day, cms_id, NULL, NULL, times, rank_num FROM ({DAILY_TOP_ARTICLES_SQL})
UNION ALL
SELECT 'code_hits', day, cms_id, NULL, NULL, times, rank_num FROM ({DAILY_TOP_CODE_SQL})
UNION ALL
SELECT 'video_traffic', day, cms_id, NULL, NULL, traffics, rank_num FROM ({DAILY_TOP_VIDEOS_BY_TRAFFIC_SQL})
UNION ALL
SELECT 'ip_hits', day, NULL, NULL, ip, times, rank_num FROM ({DAILY_TOP_IPS_SQL})
UNION ALL
SELECT 'city_video_hits', day, cms_id, city, NULL, times, times_rank FROM ({DAILY_TOP_VIDEOS_BY_CITY_SQL})"""

DAILY_REGION_TOTALS_SQL = """
SELECT day, city, count(*) AS hits, count(DISTINCT ip) AS visitors, CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_clean GROUP BY day, city"""

HOURLY_TRAFFIC_SUMMARY_SQL = """
SELECT day, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS hits,
       count(DISTINCT ip) AS visitors, CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_clean WHERE regexp_full_match(substr(time, 12, 2), '[0-9]{2}')
GROUP BY day, CAST(substr(time, 12, 2) AS INTEGER)"""

DAILY_TYPE_SUMMARY_SQL = """
SELECT day, cms_type, count(*) AS hits, count(DISTINCT CASE WHEN cms_id <> 0 THEN cms_id END) AS items,
       count(DISTINCT ip) AS visitors, CAST(sum(traffic) AS BIGINT) AS traffic
FROM access_clean GROUP BY day, cms_type"""

REPORT_FOR_DAY_SQL = """
SELECT report, day, cms_id, city, ip, times, times_rank FROM report_archive
WHERE report = 'city_video_hits'
  AND day = (SELECT max(day) FROM report_archive WHERE report = 'city_video_hits')
ORDER BY city NULLS FIRST, times DESC, cms_id, ip"""

REFERENCE_SQL = {
    "daily_top_videos": DAILY_TOP_VIDEOS_SQL,
    "daily_top_articles": DAILY_TOP_ARTICLES_SQL,
    "daily_top_code": DAILY_TOP_CODE_SQL,
    "daily_top_videos_by_traffic": DAILY_TOP_VIDEOS_BY_TRAFFIC_SQL,
    "daily_top_videos_by_city": DAILY_TOP_VIDEOS_BY_CITY_SQL,
    "daily_top_ips": DAILY_TOP_IPS_SQL,
    "daily_content_counts": DAILY_CONTENT_COUNTS_SQL,
    "top_n_per_group": TOP_N_PER_GROUP_SQL,
    "daily_report_suite": DAILY_REPORT_SUITE_SQL,
    "daily_region_totals": DAILY_REGION_TOTALS_SQL,
    "hourly_traffic_summary": HOURLY_TRAFFIC_SUMMARY_SQL,
    "daily_type_summary": DAILY_TYPE_SUMMARY_SQL,
    "report_for_day": REPORT_FOR_DAY_SQL,
}
