"""Jobs that apply one parsing, coercion, filter or lookup rule to a whole table.

Each function takes the session and the warehouse folder (plus parameters)
and returns a DataFrame keyed by the source row id, so a rule can be
inspected or audited over all of a day's data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.addresses import is_internal_ip, is_valid_ipv4
from accesslens.functions.text import long_or_zero, space_tokens, tab_fields, token
from accesslens.functions.timefmt import epoch, day_from_time_text, format_in_zone, parse_nginx_time
from accesslens.functions.urls import article_id, article_slug, classify_segments, url_segments
from accesslens.operators import batch_clean, geo, summaries
from accesslens.operators.stages import materialize
from accesslens.operators.reports import select_day_content as _select_day_content
from accesslens.session import use_utc
from accesslens.sources import tables


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.read_table(spark, base, name)


def scan_log_text(spark: SparkSession, base: str) -> DataFrame:
    """Every collected log line unchanged: id, source file and text."""
    return tables.log_lines(_read(spark, base, "weblog_lines"))


def scan_clean_parquet(spark: SparkSession, base: str, days=None) -> DataFrame:
    """The cleaned access table with its fixed schema, optionally some days only."""
    use_utc(spark)
    return tables.scan_clean_parquet(spark, tables.table_path(base, "access_clean"), days)


def extract_access_fields(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Batch step 1 without writing: time, url, traffic text and ip of kept raw lines."""
    lines = _read(spark, base, "weblog_lines").select("line_id", "value")
    return batch_clean.extract_access_fields(lines, tz).select("line_id", "time", "url", "traffic", "ip")


def clean_access_table(spark: SparkSession, base: str, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Batch step 2 without writing: extracted lines -> cleaned rows with region."""
    tsv = _read(spark, base, "extracted_tsv").select("line_id", "value")
    regions = _read(spark, base, "ip_regions")
    return batch_clean.clean_access_table(tsv, regions, prefix, keep=["line_id"])


def normalize_log_time(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The bracketed time of every raw line as an instant and as local text (epoch when invalid)."""
    toks = space_tokens("value")
    raw = F.concat(F.coalesce(token(toks, 3), F.lit("")), F.lit(" "), F.coalesce(token(toks, 4), F.lit("")))
    ts = F.coalesce(parse_nginx_time(raw), epoch())
    return (_read(spark, base, "weblog_lines")
            .select("line_id", ts.alias("ts"))
            .withColumn("time", format_in_zone(F.col("ts"), tz)))


def derive_day(spark: SparkSession, base: str) -> DataFrame:
    """The yyyyMMdd day key of every extracted line's time text."""
    time_text = F.substring_index(F.col("value"), "\t", 1)
    return _read(spark, base, "extracted_tsv").select("line_id", day_from_time_text(time_text).alias("day"))


def _classified(df: DataFrame, prefix: str, profile: str) -> DataFrame:
    """Add ``_c`` (cms_type, cms_id, rejected) with the URL split once per row."""
    segs = materialize(df, _segs=url_segments(F.col("url"), prefix))
    return materialize(segs, _c=classify_segments(F.col("_segs"), profile))


def classify_url_batch(spark: SparkSession, base: str, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Content type and id of every extracted line's url by the nightly rules."""
    lines = materialize(_read(spark, base, "extracted_tsv"), _f=tab_fields("value"))
    df = lines.where(F.size("_f") >= 2).select("line_id", token(F.col("_f"), 1).alias("url"))
    return (_classified(df, prefix, "batch").where(~F.col("_c.rejected"))
            .select("line_id", "url", F.col("_c.cms_type").alias("cms_type"), F.col("_c.cms_id").alias("cms_id")))


def classify_url_stream(spark: SparkSession, base: str, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Content type and id of every raw line's Referer by the real-time rules."""
    lines = materialize(_read(spark, base, "weblog_lines"), _t=space_tokens("value"))
    df = (lines.where(F.size("_t") >= 12)
          .select("line_id", F.replace(token(F.col("_t"), 11), F.lit('"'), F.lit("")).alias("url")))
    return (_classified(df, prefix, "stream")
            .select("line_id", "url", F.col("_c.cms_type").alias("cms_type"), F.col("_c.cms_id").alias("cms_id")))


def extract_article_id(spark: SparkSession, base: str, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Article slug and id of every extracted line that links an article."""
    url = token(tab_fields("value"), 1)
    slug = article_slug(url, prefix)
    return (_read(spark, base, "extracted_tsv").select("line_id", slug.alias("slug"))
            .where(F.col("slug").isNotNull())
            .withColumn("article_id", article_id(F.col("slug"))))


def coerce_numeric_fields(spark: SparkSession, base: str) -> DataFrame:
    """Traffic text of every extracted line as a 64-bit number, 0 when not a plain integer."""
    f = tab_fields("value")
    return (_read(spark, base, "extracted_tsv").where(F.size(f) >= 3)
            .select("line_id", token(f, 2).alias("traffic_text"))
            .withColumn("traffic", long_or_zero(F.col("traffic_text"))))


def drop_batch_noise(spark: SparkSession, base: str, blocked_ip: str = config.HEALTH_CHECK_IP) -> DataFrame:
    """Raw lines without the health-check address and without a '-' Referer."""
    toks = space_tokens("value")
    df = (_read(spark, base, "weblog_lines").where(F.size(toks) >= 12)
          .select("line_id", token(toks, 0).alias("ip"),
                  F.replace(token(toks, 11), F.lit('"'), F.lit("")).alias("url")))
    return batch_clean.drop_batch_noise(df, blocked_ip)


def _first_token_ip(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "weblog_lines").select(
        "line_id", F.substring_index(F.col("value"), " ", 1).alias("ip"))


def drop_internal_ips(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines whose client address is not internal, loopback or private."""
    return _first_token_ip(spark, base).where(~is_internal_ip(F.col("ip")))


def keep_valid_ipv4(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines whose client address is a well-formed dotted IPv4 address."""
    return _first_token_ip(spark, base).where(is_valid_ipv4(F.col("ip")))


def validate_events(spark: SparkSession, base: str, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Cleaned rows with an external address, a real url and a time after the epoch."""
    return summaries.validate_clean_rows(scan_clean_parquet(spark, base), tz)


def select_day_content(spark: SparkSession, base: str, days=None, cms_type: str = "video") -> DataFrame:
    """One content type's rows with a non-zero id for the chosen days."""
    return _select_day_content(scan_clean_parquet(spark, base), days, cms_type)


def _tsv_ips(spark: SparkSession, base: str) -> DataFrame:
    f = tab_fields("value")
    return (_read(spark, base, "extracted_tsv").where(F.size(f) >= 4)
            .select("line_id", token(f, 3).alias("ip")))


def geo_region_label(spark: SparkSession, base: str, unknown: str = config.UNKNOWN_REGION) -> DataFrame:
    """Region label of every extracted line's address."""
    regions = _read(spark, base, "ip_regions")
    return geo.with_region_label(_tsv_ips(spark, base), regions, unknown=unknown).select("line_id", "ip", "city")


def geo_full_region(spark: SparkSession, base: str) -> DataFrame:
    """The whole region record of every extracted line's address."""
    regions = _read(spark, base, "ip_regions")
    return geo.with_full_region(_tsv_ips(spark, base), regions).select(
        "line_id", "ip", "country", "area", "province", "region_city", "isp", "region")


def region_ranges_validate(spark: SparkSession, base: str) -> DataFrame:
    """Problems of the region range table: inverted, out of range, overlapping."""
    return geo.validate_ranges(_read(spark, base, "ip_regions"))


def mask_client_ips(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned table with masked client addresses, for sharing."""
    return summaries.mask_client_ips(scan_clean_parquet(spark, base))
