"""Real-time event parsing: every topic message format to one event record.

One staged parser serves every format: per row it performs the single split
or parse its format needs (space tokens, tab fields, quote-aware CSV fields
or a JSON object), picks the raw fields, classifies the URL, and decides
``keep`` by that format's rules.  The mixed-format parser detects the format
per message with a ``when`` chain, so a topic is parsed in one scan with no
Python in the loop.  Region labels come from one broadcast range join after
the row filters (see ``accesslens.operators.geo``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens import config
from accesslens.functions.addresses import is_internal_ip, is_valid_ipv4
from accesslens.functions.text import (
    col_of,
    csv_fields,
    long_or_zero,
    space_tokens,
    strict_long,
    tab_fields,
    token,
)
from accesslens.functions.timefmt import (
    epoch,
    epoch_millis_to_ts,
    parse_local_time,
    parse_nginx_time,
    ts_to_epoch_millis,
)
from accesslens.functions.urls import classify_segments, url_segments
from accesslens.operators.geo import with_region_label
from accesslens.operators.stages import materialize

EVENT_FIELDS = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "ts"]

# JSON members of an event message; numbers are read as text first so that a
# quoted number and a JSON integer are handled alike.
JSON_MEMBERS = T.StructType([T.StructField(name, T.StringType()) for name in
                             ("url", "cmsType", "cmsId", "traffic", "ip", "city", "time")])

# Formats the staged parser understands.  ``csv`` follows the raw-topic
# rules (type required, time as epoch ms or local text); ``csv_decode`` the
# cleaned-topic decoder (numbers default to 0, checks applied afterwards).
FORMATS = ("json", "nginx", "tsv", "csv", "csv_decode")


def java_trim(text) -> Column:
    """Strip leading and trailing characters at or below U+0020 (spaces, tabs, newlines, controls)."""
    return F.regexp_replace(col_of(text), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def detect_format(trimmed: Column, tab_split: Column) -> Column:
    """Message format, first match wins: json, nginx, tsv, else csv.

    ``tab_split`` is the message's tab fields (trailing empty ones dropped),
    or null when it holds no tab.
    """
    tsv_like = tab_split.isNotNull() & (F.size(tab_split) >= 4)
    return (F.when(trimmed.startswith("{"), F.lit("json"))
            .when((F.instr(trimmed, " - - [") > 0) & (F.instr(trimmed, "HTTP/") > 0), F.lit("nginx"))
            .when(tsv_like, F.lit("tsv"))
            .otherwise(F.lit("csv")))


def json_object(text: Column) -> Column:
    """The members of a text that is one JSON object and nothing else, or null."""
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(JSON_MEMBERS), {"allowSingleQuotes": "false"})
    return F.when(F.rtrim(text).endswith("}") & (F.size(whole) == 1), F.get(whole, F.lit(0)))


def _not_blank_url(url: Column) -> Column:
    return url.isNotNull() & (url != "") & (url != "-")


def _staged_events(df: DataFrame, text: Column, fmt: Column, tz: str, prefix: str,
                   json_missing: str | None = None, every: bool = False) -> DataFrame:
    """Parse ``text`` by the per-row format ``fmt`` into the event columns plus ``keep``.

    Only rows to keep are returned, unless ``every`` asks for the others too.

    Stages: the one expensive split or parse each format needs, then the
    raw fields picked from it, then URL segments, then the typed event; a
    generator barrier before the ``keep`` filter keeps every stage single.
    """
    s1 = df.withColumn("_fmt", fmt).withColumn("_v", text).withColumns({
        "_toks": F.when(F.col("_fmt") == "nginx", space_tokens(F.col("_v"))),
        "_tf": F.when(F.col("_fmt") == "tsv", tab_fields(F.col("_v"))),
        "_cf": F.when(F.col("_fmt").isin("csv", "csv_decode"), csv_fields(F.col("_v"))),
        "_j": F.when(F.col("_fmt") == "json", json_object(F.col("_v"))),
    })
    fmt = F.col("_fmt")
    toks, tf, cf, j = F.col("_toks"), F.col("_tf"), F.col("_cf"), F.col("_j")

    def js(name: str) -> Column:
        v = j[name]
        return v if json_missing is None else F.coalesce(v, F.lit(json_missing))

    def pick(json_v, nginx_v, tsv_v, csv_v) -> Column:
        return (F.when(fmt == "json", json_v).when(fmt == "nginx", nginx_v)
                .when(fmt == "tsv", tsv_v).otherwise(csv_v))

    nginx_raw_time = F.concat(F.coalesce(token(toks, 3), F.lit("")), F.lit(" "),
                              F.coalesce(token(toks, 4), F.lit("")))
    s2 = materialize(
        s1,
        _n=pick(F.lit(7), F.size(toks), F.size(tf), F.size(cf)),
        url=pick(js("url"), F.replace(token(toks, 11), F.lit('"'), F.lit("")), token(tf, 1), token(cf, 0)),
        ip=pick(js("ip"), token(toks, 0), token(tf, 3), token(cf, 4)),
        _type_text=pick(js("cmsType"), F.lit(None), F.lit(None), token(cf, 1)),
        _id_text=pick(j["cmsId"], F.lit(None), F.lit(None), token(cf, 2)),
        _traffic_text=pick(j["traffic"], token(toks, 9), token(tf, 2), token(cf, 3)),
        _given_city=pick(js("city"), F.lit(None), F.lit(None), token(cf, 5)),
        _time_text=pick(j["time"], nginx_raw_time, token(tf, 0), token(cf, 6)),
    )
    time_text = F.col("_time_text")
    millis_ts = epoch_millis_to_ts(strict_long(time_text))
    ts = (F.when(fmt == "json", epoch_millis_to_ts(long_or_zero(time_text)))
          .when(fmt == "nginx", parse_nginx_time(time_text))
          .when(fmt == "tsv", parse_local_time(time_text, tz))
          .when(fmt == "csv", csv_time(time_text, tz))
          .otherwise(F.when(F.instr(time_text, "-") > 0, parse_local_time(time_text, tz)).otherwise(millis_ts)))
    from_url = fmt.isin("nginx", "tsv")
    s3 = s2.withColumn("ts", ts).withColumn(
        "_segs", F.when(from_url, url_segments(F.col("url"), prefix)))
    cms = classify_segments(F.col("_segs"), "stream")
    url, ip, n, ts_c = F.col("url"), F.col("ip"), F.col("_n"), F.col("ts")
    keep = (F.when(fmt == "json", ~is_internal_ip(ip) & _not_blank_url(url) & (ts_c > epoch()))
            .when(fmt == "nginx", (n >= 12) & ~is_internal_ip(ip) & ts_c.isNotNull() & (ts_c > epoch())
                  & _not_blank_url(url))
            .when(fmt == "tsv", (n >= 4) & ~is_internal_ip(ip) & _not_blank_url(url) & ts_c.isNotNull())
            .when(fmt == "csv", (n >= 7) & ~is_internal_ip(ip) & (url != "") & (F.col("_type_text") != "")
                  & ts_c.isNotNull())
            .otherwise((n >= 7) & ts_c.isNotNull()))
    s4 = materialize(
        s3,
        keep=F.coalesce(keep, F.lit(False)),
        cms_type=F.when(from_url, cms["cms_type"]).otherwise(F.col("_type_text")),
        cms_id=F.when(from_url, cms["cms_id"]).otherwise(long_or_zero(F.col("_id_text"))),
        traffic=long_or_zero(F.col("_traffic_text")),
        city=F.when(from_url, F.lit(None).cast("string")).otherwise(F.col("_given_city")),
    )
    return (s4 if every else s4.where(F.col("keep"))).withColumnRenamed("_fmt", "format")


def _events_out(df: DataFrame, keep_cols: list[str], extra: list[str] | None = None) -> DataFrame:
    return df.select(*keep_cols, *(extra or []), *EVENT_FIELDS)


def csv_time(text, tz: str) -> Column:
    """CSV time field: ASCII digits are epoch milliseconds, text with '-' is local time."""
    c = col_of(text)
    millis = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))
    return (F.when(millis.isNotNull(), epoch_millis_to_ts(millis))
            .when(F.instr(c, "-") > 0, parse_local_time(c, tz)))


def _with_geo_city(events: DataFrame, regions: DataFrame, only_formats: tuple | None = None) -> DataFrame:
    """Fill ``city`` from the address for events parsed from Nginx or TSV lines."""
    labelled = with_region_label(events.withColumnRenamed("city", "_given"), regions,
                                 ip_col="ip", out_col="_geo")
    geo_rows = F.col("format").isin(*only_formats) if only_formats else F.lit(True)
    return labelled.withColumn("city", F.when(geo_rows, F.col("_geo")).otherwise(F.col("_given")))


def parse_nginx_events(lines: DataFrame, regions: DataFrame, tz: str = config.LOCAL_TZ,
                       prefix: str = config.SITE_PREFIX, keep_cols: list[str] | None = None) -> DataFrame:
    """Nginx lines by the real-time rules -> events with content and region.

    Rejected: under 12 tokens, internal address, a time that is not a strictly
    valid bracketed time after the epoch, or a url that is empty or '-'.
    Bad traffic becomes 0; invalid but external addresses pass here.
    """
    keep_cols = keep_cols or []
    ev = _staged_events(lines, F.col("value"), F.lit("nginx"), tz, prefix)
    return _events_out(_with_geo_city(ev, regions), keep_cols)


def parse_tsv_events(lines: DataFrame, regions: DataFrame, tz: str = config.LOCAL_TZ,
                     prefix: str = config.SITE_PREFIX, keep_cols: list[str] | None = None) -> DataFrame:
    """Extracted-log lines by the real-time rules -> events with content and region.

    Rejected: under 4 tab fields, internal address, a url that is empty or '-',
    or a time that is not a strictly valid ``yyyy-MM-dd HH:mm:ss`` in ``tz``
    (rejected rather than stamped with the wall clock, so replays repeat).
    """
    keep_cols = keep_cols or []
    ev = _staged_events(lines, F.col("value"), F.lit("tsv"), tz, prefix)
    return _events_out(_with_geo_city(ev, regions), keep_cols)


def parse_csv_events(lines: DataFrame, tz: str = config.LOCAL_TZ,
                     keep_cols: list[str] | None = None) -> DataFrame:
    """Cleaned CSV lines ``url,cmsType,cmsId,traffic,ip,city,time`` -> events.

    Quote-aware split, fields trimmed.  Rejected: under 7 fields, internal
    address, empty url, empty type, or an unreadable time.  Type, id and city
    are trusted as given.
    """
    ev = _staged_events(lines, F.col("value"), F.lit("csv"), tz, config.SITE_PREFIX)
    return _events_out(ev, keep_cols or [])


def parse_json_events(messages: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """JSON messages (trimmed value starting with '{') -> validated events.

    Numbers may be JSON integers or digit strings; anything else gives 0.
    Missing strings stay null.  Rejected: an ip that is null, empty or
    internal, a url that is null, empty or '-', or a time at or before the epoch.
    """
    staged = materialize(messages, _t=java_trim(F.col("value")))
    ev = _staged_events(staged.where(F.col("_t").startswith("{")), F.col("_t"), F.lit("json"),
                        config.LOCAL_TZ, config.SITE_PREFIX)
    return _events_out(ev, keep_cols or [])


def parse_mixed_events(messages: DataFrame, regions: DataFrame, tz: str = config.LOCAL_TZ,
                       prefix: str = config.SITE_PREFIX, keep_cols: list[str] | None = None) -> DataFrame:
    """Raw-topic messages of any format -> events with a ``format`` column.

    Each message is trimmed and its format detected (json, nginx, tsv, else
    csv); each format's rules apply.  Nginx and TSV events get their region
    from the address; JSON and CSV events carry their own city.
    """
    trimmed = materialize(messages, _t=java_trim(F.col("value")))
    ev = _mixed_events(trimmed.where(F.col("_t") != ""), tz, prefix)
    return _events_out(_with_geo_city(ev, regions, ("nginx", "tsv")), keep_cols or [], ["format"])


def _mixed_events(trimmed: DataFrame, tz: str, prefix: str, every: bool = False) -> DataFrame:
    """Messages with their trimmed text ``_t``, each parsed by the format it has."""
    tabbed = materialize(trimmed, _tabs=F.when(F.instr(F.col("_t"), "\t") > 0, tab_fields(F.col("_t"))))
    return _staged_events(tabbed, F.col("_t"), detect_format(F.col("_t"), F.col("_tabs")), tz, prefix, every=every)


def passes_cleaner() -> Column:
    """The real-time cleaner's checks: real url, time after the epoch, external valid IPv4."""
    return (_not_blank_url(F.col("url")) & F.col("ts").isNotNull() & (F.col("ts") > epoch())
            & ~is_internal_ip(F.col("ip")) & is_valid_ipv4(F.col("ip")))


def clean_checks(events: DataFrame) -> DataFrame:
    """Keep the events that pass the real-time cleaner's checks."""
    return events.where(passes_cleaner())


#: Fields that a line of each format has at least.
LEAST_FIELDS = {"nginx": 12, "tsv": 4, "csv": 7}


def message_outcomes(messages: DataFrame, tz: str = config.LOCAL_TZ, prefix: str = config.SITE_PREFIX) -> DataFrame:
    """Every raw-topic message with its event columns and ``reason``: why the cleaner drops it.

    ``reason`` is null exactly for the messages that ``parse_mixed_events`` and
    ``clean_checks`` keep, since it is decided by the same rules. The columns of
    the message stay as they are.
    """
    trimmed = materialize(messages, _t=F.coalesce(java_trim(F.col("value")), F.lit("")))
    parsed = _mixed_events(trimmed, tz, prefix, every=True)
    fmt, ip = F.col("format"), F.col("ip")
    short = F.lit(False)
    for name, least in LEAST_FIELDS.items():
        short = short | ((fmt == name) & (F.coalesce(F.col("_n"), F.lit(0)) < least))
    reason = (F.when(F.coalesce((F.col("_t") != "") & F.col("keep") & passes_cleaner(), F.lit(False)), F.lit(None))
              .when(F.col("_t") == "", F.lit("blank"))
              .when((fmt == "json") & F.col("_j").isNull(), F.lit("broken_json"))
              .when(short, F.lit("too_few_fields"))
              .when(~F.coalesce(_not_blank_url(F.col("url")), F.lit(False)), F.lit("missing_url"))
              .when(F.col("ts").isNull() | (F.col("ts") <= epoch()), F.lit("unreadable_time"))
              .when(is_internal_ip(ip), F.lit("internal_address"))
              .when(~is_valid_ipv4(ip), F.lit("invalid_address"))
              .when((fmt == "csv") & (F.col("cms_type") == ""), F.lit("missing_type"))
              .otherwise(F.lit("rejected")))
    return materialize(parsed, reason=reason).select(
        *[F.col(c) for c in messages.columns], *[F.col(c) for c in ("cms_type", "cms_id", "reason") if c not in messages.columns])


def decode_clean_events(messages: DataFrame, tz: str = config.LOCAL_TZ,
                        keep_cols: list[str] | None = None) -> DataFrame:
    """Cleaned-topic messages (JSON or CSV) -> typed, validated events.

    JSON members that are missing become '' (strings) or 0 (numbers).  CSV
    needs 7 fields; numbers default to 0; time is local text when it holds a
    '-', else epoch milliseconds.  Kept: an external address, a url that is
    not empty or '-', a time after the epoch.  An empty type is allowed and
    the address is not checked as IPv4.
    """
    keep_cols = keep_cols or []
    trimmed = materialize(messages, _t=java_trim(F.col("value")))
    fmt = F.when(F.col("_t").startswith("{"), F.lit("json")).otherwise(F.lit("csv_decode"))
    ev = _staged_events(trimmed.where(F.col("_t") != ""), F.col("_t"), fmt, tz, config.SITE_PREFIX,
                        json_missing="")
    return validate_event_rows(_events_out(ev, keep_cols))


def validate_event_rows(events: DataFrame) -> DataFrame:
    """Keep events with an external address, a real url and a time after the epoch."""
    return events.where(
        ~is_internal_ip(F.col("ip")) & F.col("url").isNotNull() & (F.col("url") != "")
        & (F.col("url") != "-") & F.col("ts").isNotNull() & (F.col("ts") > epoch()))


def select_stream_content(events: DataFrame) -> DataFrame:
    """Events that name a content item: positive id and a non-empty type."""
    return events.where((F.col("cms_id") > 0) & F.col("cms_type").isNotNull() & (F.col("cms_type") != ""))


def encode_events_json(events: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """Events -> one JSON message each: camel-case members, time in epoch milliseconds.

    Null members are left out.
    """
    body = F.struct(
        F.col("url").alias("url"), F.col("cms_type").alias("cmsType"), F.col("cms_id").alias("cmsId"),
        F.col("traffic").alias("traffic"), F.col("ip").alias("ip"), F.col("city").alias("city"),
        ts_to_epoch_millis(F.col("ts")).alias("time"))
    return events.select(*(keep_cols or []), F.to_json(body).alias("value"))


def decode_event_json(messages: DataFrame, keep_cols: list[str] | None = None) -> DataFrame:
    """Inverse of ``encode_events_json`` without validation (for read-backs)."""
    j = F.from_json(F.col("value"), JSON_MEMBERS)
    return messages.select(
        *(keep_cols or []), j["url"].alias("url"), j["cmsType"].alias("cms_type"),
        strict_long(j["cmsId"]).alias("cms_id"), strict_long(j["traffic"]).alias("traffic"),
        j["ip"].alias("ip"), j["city"].alias("city"),
        epoch_millis_to_ts(strict_long(j["time"])).alias("ts"))
