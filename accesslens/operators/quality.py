"""Input-quality audits of the collected log lines.

* Crawler addresses: per day, client addresses holding an outsized share of
  all lines, far above the typical address (one crawler can send a tenth of a
  day's traffic and dominates the address report).
* Re-shipped lines: collectors sometimes send a line again under a new id;
  per collection file, how many of its lines repeat the text of an earlier
  line.
* Late lines: lines whose own time falls on an earlier day than the
  collection day in their file name, so a day's reports computed on time
  miss them.

All three are aggregations with partial aggregation before each shuffle.
Duplicate detection first combines per (text, file), so even a text that
repeats millions of times is one row per file when it is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import space_tokens, token
from accesslens.functions.timefmt import day_from_ts, parse_nginx_time
from accesslens.operators.stages import materialize


def line_time(tokens):
    raw = F.concat(F.coalesce(token(tokens, 3), F.lit("")), F.lit(" "), F.coalesce(token(tokens, 4), F.lit("")))
    return parse_nginx_time(raw)


def crawler_addresses(lines: DataFrame, tz: str = config.LOCAL_TZ, min_share: float = 0.01,
                      min_ratio: float = 10.0) -> DataFrame:
    """Per day, addresses with at least ``min_share`` of the day's lines and at least
    ``min_ratio`` times the day's median lines per address.

    Both tests are relative, so the audit means the same on a small day and a
    large one.  The median is a per-day ``percentile_approx`` (the lower
    median), a distributed aggregate.
    """
    staged = materialize(lines, _toks=space_tokens("value"))
    toks = F.col("_toks")
    per_ip = (staged.select(token(toks, 0).alias("ip"), day_from_ts(line_time(toks), tz).alias("day"))
              .where(F.col("day").isNotNull())
              .groupBy("day", "ip").agg(F.count(F.lit(1)).alias("lines")))
    per_day = per_ip.groupBy("day").agg(F.sum("lines").alias("_day_lines"),
                                        F.percentile_approx("lines", 0.5, 1000000).alias("_median"))
    return (per_ip.join(per_day, "day")
            .withColumn("share", F.col("lines") / F.col("_day_lines"))
            .where((F.col("share") >= min_share) & (F.col("lines") >= F.lit(min_ratio) * F.col("_median")))
            .select("day", "ip", "lines", "share"))


def reshipped_lines(lines: DataFrame) -> DataFrame:
    """Per source file: lines, and lines whose exact text appeared earlier (lower line id)."""
    per_file = (lines.groupBy("value", "source_file")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first_here")))
    first = F.min("_first_here").over(Window.partitionBy("value"))
    marked = per_file.withColumn("_copies", F.col("_n") - F.when(F.col("_first_here") == first, 1).otherwise(0))
    return (marked.groupBy("source_file")
            .agg(F.sum("_n").alias("lines"), F.sum("_copies").alias("reshipped_lines")))


def late_lines(lines: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Per event day: lines, lines collected on a later day, and the largest delay in days."""
    staged = materialize(lines, _toks=space_tokens("value"))
    toks = F.col("_toks")
    event_day = F.try_to_timestamp(day_from_ts(line_time(toks), tz), F.lit("yyyyMMdd")).cast("date")
    file_day = F.try_to_timestamp(F.regexp_extract("source_file", r"([0-9]{8})[^0-9]*$", 1), F.lit("yyyyMMdd")).cast("date")
    delay = F.datediff(file_day, event_day)
    staged = staged.select(event_day.alias("event_day"), delay.alias("delay")).where(
        F.col("event_day").isNotNull() & F.col("delay").isNotNull())
    return (staged.groupBy(F.date_format("event_day", "yyyyMMdd").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("delay") >= 1, 1)).alias("late_lines"),
                 F.max("delay").alias("max_delay_days")))


def backend_health(lines: DataFrame) -> DataFrame:
    """Per hour and backend server: requests, server errors and response times.

    Uses lines whose time can be read and whose last four tokens are a backend
    with its port, a status and two times in seconds; the last is the response
    time. Percentiles are approximate to a ten-thousandth of the rank.
    """
    tokens = materialize(lines.select("value"), t=space_tokens(F.col("value")))
    tail = [F.try_element_at("t", F.lit(i)) for i in (-4, -3, -2, -1)]
    patterns = (r"^[\s\S]*:[0-9]+\z", r"^[0-9]{3}\z", *[r"^[0-9]+(\.[0-9]+)?\z"] * 2)
    fits = F.size("t") >= 12
    for part, pattern in zip(tail, patterns):
        fits &= part.rlike(pattern)
    requests = materialize(tokens.where(fits), hour_start=F.date_trunc("hour", line_time(F.col("t"))), backend=tail[0], status=tail[1].cast("int"),
                           seconds=tail[3].cast("double")).where("hour_start is not null")
    return requests.groupBy("hour_start", "backend").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.percentile_approx("seconds", 0.5, 10000).alias("p50_seconds"),
        F.percentile_approx("seconds", 0.95, 10000).alias("p95_seconds"))


def report_store_audit(stored: DataFrame, expected: DataFrame, source_days: DataFrame) -> DataFrame:
    """Which stored daily reports are missing, stale or stored twice.

    Compares ``stored`` with the ``expected`` report rows, without their ranks.
    ``source_days`` has one row for each ``day`` that reports can be computed for.
    """
    row = ["report", "day", "cms_id", "city", "ip", "times"]
    both = (stored.select(*row, F.lit(1).alias("s"), F.lit(0).alias("e"))
            .unionByName(expected.select(*row, F.lit(0).alias("s"), F.lit(1).alias("e")))
            .groupBy(*row).agg(F.sum("s").alias("s"), F.sum("e").alias("e")))
    in_store, wanted = F.col("s") > 0, F.col("e") > 0
    reports = both.groupBy("report", "day").agg(
        F.sum("s").alias("stored_rows"), (F.sum("s") - F.count_if(in_store)).alias("repeated_rows"),
        F.sum("e").alias("expected_rows"), F.count_if(in_store & wanted).alias("matched_rows"),
        F.count_if(in_store != wanted).alias("differing"))
    status = (F.when(F.col("has_source").isNull(), "no_source").when(F.col("stored_rows") == 0, "missing")
              .when(F.col("differing") > 0, "stale").when(F.col("repeated_rows") > 0, "repeated").otherwise("ok"))
    return (reports.join(source_days.withColumn("has_source", F.lit(True)), "day", "left")
            .select("report", "day", "stored_rows", "repeated_rows", "expected_rows", "matched_rows", status.alias("status")))
