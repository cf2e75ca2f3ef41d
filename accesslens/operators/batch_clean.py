"""Nightly cleaning: raw Nginx lines -> extracted log -> cleaned access table.

Every line gets an ``outcome`` in one pass: ``kept``, ``filtered`` (dropped
on purpose: the health check and lines without a Referer) or a reject reason.
Good rows and rejected rows are then two filters of the same plan, so nothing
is lost silently and the counts always add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import space_tokens, strict_long, tab_fields, token
from accesslens.functions.timefmt import epoch, day_from_time_text, format_in_zone, parse_nginx_time
from accesslens.functions.urls import classify_segments, url_segments
from accesslens.operators.geo import with_region_label
from accesslens.operators.stages import materialize

KEPT = "kept"
FILTERED = "filtered"

EXTRACTED_COLUMNS = ["time", "url", "traffic", "ip"]
CLEAN_ROW_COLUMNS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]


def nginx_time_text(tokens, tz: str):
    """Tokens 3 and 4 as local time text; an unreadable time gives the epoch."""
    raw = F.concat(F.coalesce(token(tokens, 3), F.lit("")), F.lit(" "), F.coalesce(token(tokens, 4), F.lit("")))
    return format_in_zone(F.coalesce(parse_nginx_time(raw), epoch()), tz)


def format_fields(lines: DataFrame, tz: str = config.LOCAL_TZ,
                  blocked_ip: str = config.HEALTH_CHECK_IP) -> DataFrame:
    """Step 1 on every line: time, url, traffic text and ip, plus an outcome.

    Lines with fewer than 12 space-separated tokens are ``short_line``; the
    health-check address and a url of '-' are ``filtered``; an empty url stays.
    The token split is computed once per line (see ``operators.stages``).
    """
    staged = materialize(lines, _toks=space_tokens("value"))
    toks = F.col("_toks")
    short = F.size(toks) < 12
    ip = token(toks, 0)
    url = F.replace(token(toks, 11), F.lit('"'), F.lit(""))
    noise = (ip == blocked_ip) | (url == "-")
    outcome = F.when(short, F.lit("short_line")).when(noise, F.lit(FILTERED)).otherwise(F.lit(KEPT))
    return materialize(
        staged,
        time=F.when(~short, nginx_time_text(toks, tz)),
        url=F.when(~short, url),
        traffic=F.when(~short, token(toks, 9)),
        ip=F.when(~short, ip),
        outcome=outcome,
    ).drop("_toks", "value")


def extract_access_fields(lines: DataFrame, tz: str = config.LOCAL_TZ,
                          blocked_ip: str = config.HEALTH_CHECK_IP) -> DataFrame:
    """Batch step 1: the extracted log rows (time, url, traffic text, ip) of kept lines."""
    return format_fields(lines, tz, blocked_ip).where(F.col("outcome") == KEPT).drop("outcome")


def drop_batch_noise(df: DataFrame, blocked_ip: str = config.HEALTH_CHECK_IP) -> DataFrame:
    """Drop the health-check address and a url of exactly '-' (empty urls stay)."""
    return df.where(~((F.col("ip") == blocked_ip) | (F.col("url") == "-")))


def _classify_and_decide(df: DataFrame, prefix: str, extra_checks: list) -> DataFrame:
    """Add cms_type, cms_id and day; set outcome to the first failing check.

    The URL is split once, then classified, then the outcome decided, each
    stage behind a generator barrier so later filters on ``outcome`` do not
    re-run the classification.
    """
    segs = materialize(df, _segs=url_segments(F.col("url"), prefix))
    classified = materialize(segs, _cms=classify_segments(F.col("_segs"), "batch"))
    checks = extra_checks + [(F.col("_cms.rejected"), "bad_article_id")]
    prior = F.col("_prior")
    decided = None
    for cond, reason in checks:
        decided = F.when(cond, F.lit(reason)) if decided is None else decided.when(cond, F.lit(reason))
    decided = decided.otherwise(prior)
    return (materialize(classified.withColumnRenamed("outcome", "_prior"),
                        outcome=F.when(prior == KEPT, decided).otherwise(prior),
                        cms_type=F.col("_cms.cms_type"),
                        cms_id=F.col("_cms.cms_id"),
                        day=day_from_time_text(F.col("time")))
            .drop("_segs", "_cms", "_prior"))


def raw_to_clean_outcomes(lines: DataFrame, tz: str = config.LOCAL_TZ,
                          prefix: str = config.SITE_PREFIX,
                          blocked_ip: str = config.HEALTH_CHECK_IP) -> DataFrame:
    """Every raw line with its cleaned columns (when kept) and its outcome.

    Reasons, first that applies: short_line, then (after the noise filter)
    bad_traffic, then bad_article_id.
    """
    fields = format_fields(lines, tz, blocked_ip).withColumnRenamed("traffic", "traffic_text")
    fields = materialize(fields, traffic=strict_long(F.col("traffic_text")))
    return _classify_and_decide(fields, prefix, [(F.col("traffic").isNull(), "bad_traffic")])


def tsv_outcomes(tsv: DataFrame, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Every extracted-log line split into its fields, classified, with an outcome.

    Reasons: short_line (under 4 tab fields), bad_traffic (field 2 not an
    integer), short_time (field 0 under 10 characters), bad_article_id.
    """
    staged = materialize(tsv, _f=tab_fields("value"))
    f = F.col("_f")
    base = materialize(
        staged,
        time=token(f, 0),
        url=token(f, 1),
        traffic_text=token(f, 2),
        ip=token(f, 3),
        traffic=strict_long(token(f, 2)),
        outcome=F.when(F.size(f) < 4, F.lit("short_line")).otherwise(F.lit(KEPT)),
    ).drop("_f")
    return _classify_and_decide(base, prefix, [
        (F.col("traffic").isNull(), "bad_traffic"),
        (F.length("time") < 10, "short_time"),
    ])


def with_city(kept: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region label of the client address as ``city``."""
    return with_region_label(kept, regions, ip_col="ip", out_col="city")


def clean_rows(outcomes: DataFrame, regions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kept lines as cleaned-table rows, region attached after the row filter."""
    kept = outcomes.where(F.col("outcome") == KEPT)
    cols = (keep or []) + CLEAN_ROW_COLUMNS
    return with_city(kept, regions).select(*cols)


def rejected_rows(outcomes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that could not be cleaned, with their reason."""
    cols = (keep or []) + [F.col("outcome").alias("reason")]
    return outcomes.where(~F.col("outcome").isin(KEPT, FILTERED)).select(*cols)


def clean_access_table(tsv: DataFrame, regions: DataFrame, prefix: str = config.SITE_PREFIX,
                       keep: list[str] | None = None) -> DataFrame:
    """Batch step 2: extracted log lines -> the eight-column cleaned table."""
    return clean_rows(tsv_outcomes(tsv, prefix), regions, keep)
