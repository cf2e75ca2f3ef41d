"""Window metrics -> key-value serving records, and lookups over the results.

Keys end in the window's end time as ``yyyy-MM-dd_HH:mm`` in the local zone.
The 5-minute page-view hash gets a ``:5m`` suffix so that it never overwrites
the 1-minute hash of the same window end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.timefmt import window_label


def _ttl():
    return F.lit(config.SERVING_TTL_SECONDS).cast("bigint")


def pv_uv_records(pv_uv_rows: DataFrame, tz: str = config.LOCAL_TZ, suffix: str = "") -> DataFrame:
    """Hash records ``realtime:pv:uv:{type}:{id}:{label}{suffix}`` with fields pv and uv."""
    key = F.concat(F.lit("realtime:pv:uv:"), F.col("cms_type"), F.lit(":"), F.col("cms_id").cast("string"),
                   F.lit(":"), window_label(F.col("window_end"), tz), F.lit(suffix))
    both = pv_uv_rows.select(key.alias("key"), F.col("pv").cast("string").alias("pv"),
                             F.col("uv").cast("string").alias("uv"))
    return (both.unpivot("key", ["pv", "uv"], "field", "value")
            .select("key", "field", "value", _ttl().alias("ttl_seconds")))


def hot_content_records(hot_rows: DataFrame, tz: str = config.LOCAL_TZ, keep: list[str] | None = None) -> DataFrame:
    """Sorted-set records ``realtime:topn:{type}:{label}``: member id, score hits."""
    key = F.concat(F.lit("realtime:topn:"), F.col("cms_type"), F.lit(":"),
                   window_label(F.col("window_end"), tz))
    return hot_rows.select(*(keep or []), key.alias("key"), F.col("cms_id").cast("string").alias("member"),
                           F.col("access_count").cast("double").alias("score"), _ttl().alias("ttl_seconds"))


def online_records(online_rows: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """String records ``realtime:online:{label}`` holding the count."""
    key = F.concat(F.lit("realtime:online:"), window_label(F.col("window_end"), tz))
    return online_rows.select(key.alias("key"), F.col("online_count").cast("string").alias("value"),
                              _ttl().alias("ttl_seconds"))


def slot_records(records: DataFrame, kind: str) -> DataFrame:
    """Serving records of any kind in one shape: ``slot, key, kind, field, value, ttl_seconds``.

    A slot is what is recomputed as a whole: a hash, a counter, or the sorted sets
    of all types of one window (``window_end`` must then be a column).
    """
    slot, field, value = {
        "hash": ("key", F.col("field"), "value"),
        "zset": (None, F.col("member"), "score"),
        "string": ("key", F.lit(""), "value"),
    }[kind]
    name = F.col(slot) if slot else F.concat(F.lit("realtime:topn:"), F.unix_millis("window_end").cast("string"))
    return records.select(name.alias("slot"), "key", F.lit(kind).alias("kind"), field.cast("string").alias("field"),
                          F.col(value).cast("bigint").alias("value"), "ttl_seconds")


def latest_pv_uv(pv_uv_rows: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` page-view rows (a distributed top-k, no full sort)."""
    return (pv_uv_rows.orderBy(F.col("window_end").desc(), F.col("cms_type").asc(), F.col("cms_id").asc())
            .limit(n))


def latest_hot_content(hot_rows: DataFrame, limit: int | None = None, max_rank: int = 10) -> DataFrame:
    """Rankings with rank <= max_rank, newest window first, then by rank."""
    out = (hot_rows.where(F.col("rank_num") <= max_rank)
           .orderBy(F.col("window_end").desc(), F.col("rank_num").asc()))
    return out.limit(limit) if limit is not None else out


def online_trend(online_rows: DataFrame, n: int = 60) -> DataFrame:
    """The last ``n`` online counts, newest first."""
    return online_rows.select("window_end", "online_count").orderBy(F.col("window_end").desc()).limit(n)


def window_lookup(zset_records: DataFrame, window_end_df: DataFrame, cms_type: str = "video",
                  tz: str = config.LOCAL_TZ, n: int = 10) -> DataFrame:
    """A content type's leaderboard for one window, read from sorted-set records.

    ``window_end_df`` holds the window end to look up (one row, column
    ``window_end``); it is joined, never collected.
    """
    target = window_end_df.select(
        F.concat(F.lit(f"realtime:topn:{cms_type}:"), window_label(F.col("window_end"), tz)).alias("_key"))
    members = zset_records.join(F.broadcast(target), zset_records["key"] == target["_key"])
    w = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("member").cast("bigint").asc())
    return (members.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
            .select(F.col("position").cast("int"), F.col("member").cast("bigint").alias("cms_id"),
                    F.col("score").cast("bigint").alias("access_count")))


def item_lookup(hash_records: DataFrame, cms_type: str | None, cms_id: int | None, window_end: Column,
                window_size: str = "1m", tz: str = config.LOCAL_TZ) -> DataFrame:
    """One item's page views and visitors in one window; no row if no such key is stored."""
    wanted = F.concat(F.lit("realtime:pv:uv:"), F.lit(cms_type), F.lit(f":{cms_id}:"), window_label(window_end, tz),
                      F.lit("" if window_size == "1m" else f":{window_size}"))
    fields = hash_records.where(F.col("key") == wanted).groupBy("key").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value").cast("bigint"))).alias(f) for f in ("pv", "uv")])
    return fields.select(F.lit(window_size).alias("window_size"), window_end.alias("window_end"),
                         F.lit(cms_type).cast("string").alias("cms_type"), F.lit(cms_id).cast("bigint").alias("cms_id"), "pv", "uv")


def online_lookup(string_records: DataFrame, window_end: Column, tz: str = config.LOCAL_TZ) -> DataFrame:
    """The online count of one window; no row if no such key is stored."""
    wanted = F.concat(F.lit("realtime:online:"), window_label(window_end, tz))
    return string_records.where(F.col("key") == wanted).select(
        window_end.alias("window_end"), F.col("value").cast("bigint").alias("online_count"))
