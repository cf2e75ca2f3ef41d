"""Plain-Python statements of the parsing rules, one row at a time.

They are written independently of the Spark expressions and serve as the
brute-force side of the comparisons in the tests.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re

PREFIX = "http://www.coursehub.test/"
TZ = dt.timezone(dt.timedelta(hours=8))
UNKNOWN = "未知"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
INT_RE = re.compile(r"[+-]?[0-9]+")
IPV4_RE = re.compile(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})")
NGINX_RE = re.compile(r"\[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):"
                      r"([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\]")
LOCAL_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WS = "".join(chr(i) for i in range(33))


def split_drop_trailing(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def strict_long(s):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def long_or_zero(s) -> int:
    v = strict_long(s)
    return 0 if v is None else v


def leading_digits(s):
    m = re.match(r"[0-9]+", s or "")
    if not m:
        return 0
    v = int(m.group(0))
    return v if v < 2 ** 63 else None


def nginx_time(raw: str):
    m = NGINX_RE.fullmatch(raw)
    if not m:
        return None
    d, mon, y, hh, mi, ss, sign, oh, om = m.groups()
    try:
        off = dt.timedelta(hours=int(oh), minutes=int(om))
        tz = dt.timezone(off if sign == "+" else -off)
        return dt.datetime(int(y), MONTHS.index(mon) + 1, int(d), int(hh), int(mi), int(ss), tzinfo=tz)
    except ValueError:
        return None


def local_time(text):
    if text is None:
        return None
    m = LOCAL_RE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()], tzinfo=TZ)
    except ValueError:
        return None


def fmt_local(ts: dt.datetime) -> str:
    return ts.astimezone(TZ).strftime("%Y-%m-%d %H:%M:%S")


def is_internal(ip) -> bool:
    if ip is None or ip == "" or ip in ("10.100.0.1", "127.0.0.1", "0.0.0.0"):
        return True
    if ip.startswith("10.") or ip.startswith("192.168."):
        return True
    return any(ip.startswith(f"172.{k}.") for k in range(16, 32))


def is_valid_ipv4(ip) -> bool:
    m = IPV4_RE.fullmatch(ip or "")
    return bool(m) and all(int(g) <= 255 for g in m.groups())


def ip_number(ip):
    if not is_valid_ipv4(ip):
        return None
    a, b, c, d = (int(g) for g in ip.split("."))
    return a * 2 ** 24 + b * 2 ** 16 + c * 2 ** 8 + d


def segments(url, prefix=PREFIX):
    if not url:
        return None
    pos = url.find(prefix)
    if pos < 0:
        return None
    return split_drop_trailing(url[pos + len(prefix):], "/")


def classify_batch(url, prefix=PREFIX):
    """(cms_type, cms_id) or None when the line is rejected."""
    segs = segments(url, prefix)
    if segs is None or len(segs) < 2:
        return ("", 0)
    t, s1 = segs[0], segs[1]
    if t in ("video", "code", "learn"):
        return (t, long_or_zero(s1))
    if t == "article":
        v = leading_digits(s1)
        return None if v is None else (t, v)
    return (t, 0)


def classify_stream(url, prefix=PREFIX):
    segs = segments(url, prefix)
    if segs is None:
        return ("", 0)
    if len(segs) == 1:
        return (segs[0], 0)
    t, s1 = segs[0], segs[1]
    if t in ("video", "code", "learn"):
        return (t, long_or_zero(re.match(r"[^?#]*", s1).group(0)))
    if t == "article":
        v = leading_digits(s1)
        return ("", 0) if v is None else (t, v)
    return (t, 0)


class Regions:
    def __init__(self, rows):
        rows = sorted(rows, key=lambda r: r["ip_start"])
        self.starts = [r["ip_start"] for r in rows]
        self.rows = rows

    def find(self, ip):
        n = ip_number(ip)
        if n is None:
            return None
        i = bisect.bisect_right(self.starts, n) - 1
        if i >= 0 and self.rows[i]["ip_start"] <= n <= self.rows[i]["ip_end"]:
            return self.rows[i]
        return None

    def label(self, ip):
        r = self.find(ip)
        if r is None:
            return UNKNOWN
        for k in ("province", "city", "country"):
            if r[k] not in (None, "", "0"):
                return r[k]
        return UNKNOWN


def csv_split(s: str) -> list[str]:
    fields, cur, in_q = [], [], False
    for ch in s:
        if ch == '"':
            in_q = not in_q
            cur.append(ch)
        elif ch == "," and not in_q:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip(WS)
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            t = t[1:-1].replace('""', '"').strip(WS)
        out.append(t)
    return out


def json_text(v):
    """A JSON member as Spark's string-typed reader gives it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def json_members(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def ms_to_ts(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)
