"""Time parsing and rendering.

Timestamps are instants.  Rendering in a zone goes through
``from_utc_timestamp``/``to_utc_timestamp`` with an explicit ``tz``, which is
exact in a UTC session (see ``accesslens.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions.text import col_of

LOCAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyyMMdd"
WINDOW_LABEL_FORMAT = "yyyy-MM-dd_HH:mm"

# English month abbreviations accepted in Nginx times, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# [dd/MMM/yyyy:HH:mm:ss +hhmm], exactly; the date itself is checked by the parser.
NGINX_TIME_PATTERN = (
    r"^\[[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]\z"
)
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def epoch():
    """The epoch instant as a column."""
    return F.timestamp_seconds(F.lit(0))


def parse_nginx_time(raw) -> Column:
    """Bracketed Nginx time with its own offset -> instant, null when invalid.

    Strict: the month must be an English abbreviation with that exact case and
    the date must exist (31 Nov gives null).
    """
    c = col_of(raw)
    inner = F.substring(c, 2, 26)
    return F.when(c.rlike(NGINX_TIME_PATTERN),
                  F.try_to_timestamp(inner, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))


def format_in_zone(ts, tz: str, fmt: str = LOCAL_TIME_FORMAT) -> Column:
    """Render an instant as text in zone ``tz``."""
    return F.date_format(F.from_utc_timestamp(col_of(ts), tz), fmt)


def parse_local_time(text, tz: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``tz`` -> instant, null when invalid."""
    c = col_of(text)
    local = F.when(c.rlike(LOCAL_TIME_PATTERN), F.try_to_timestamp(c, F.lit(LOCAL_TIME_FORMAT)))
    return F.to_utc_timestamp(local, tz)


# A day short of the largest timestamp, so that it can be shown in any zone.
LARGEST_MILLIS = (2**63 - 1) // 1000 - 86_400_000


def epoch_millis_to_ts(ms) -> Column:
    """Epoch milliseconds -> instant, null for a number that no timestamp can hold."""
    c = col_of(ms)
    return F.timestamp_millis(F.when(c.between(-LARGEST_MILLIS, LARGEST_MILLIS), c))


def ts_to_epoch_millis(ts) -> Column:
    """Instant -> epoch milliseconds, truncated."""
    return F.unix_millis(col_of(ts))


def day_from_time_text(time_text) -> Column:
    """Day key yyyyMMdd: the first 10 characters with every '-' removed.

    The text is not checked as a date; shorter text gives null.
    """
    c = col_of(time_text)
    return F.when(F.length(c) >= 10, F.replace(F.substring(c, 1, 10), F.lit("-"), F.lit("")))


def day_from_ts(ts, tz: str) -> Column:
    """Day key yyyyMMdd of an instant in zone ``tz``."""
    return format_in_zone(ts, tz, DAY_FORMAT)


def window_label(ts, tz: str) -> Column:
    """Serving-key suffix yyyy-MM-dd_HH:mm of a window end in zone ``tz``."""
    return format_in_zone(ts, tz, WINDOW_LABEL_FORMAT)
