"""Visits, next items, server health, the report audit and serving lookups against plain loops."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.operators import quality as audits
from accesslens.operators import visits
from accesslens.plans import daily, quality, realtime
from accesslens.session import scratch_dir
from accesslens.sinks.kv import UpsertLog
from accesslens.streaming.metrics import MinuteStore
from table_rows import pandas_table, rows

GAP = dt.timedelta(minutes=30)


@pytest.fixture(scope="module")
def accesses(warehouse):
    """(ip, time in UTC, type, id, traffic) of the rows whose time is real."""
    out = []
    for r in pandas_table(warehouse, "access_clean").itertuples():
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r.time or "", re.A):
            try:
                ts = dt.datetime.strptime(r.time, "%Y-%m-%d %H:%M:%S") - dt.timedelta(hours=8)
            except ValueError:
                continue
            if ts > dt.datetime(1970, 1, 1):
                out.append((r.ip, ts, r.cms_type, int(r.cms_id), int(r.traffic)))
    return sorted(out)


def test_visitor_sessions(spark, warehouse, accesses):
    found = []
    for ip, ts, kind, item, traffic in accesses:
        if not found or found[-1][0] != ip or ts - found[-1][2] >= GAP:
            found.append([ip, ts, ts, 0, set(), 0])
        s = found[-1]
        s[2], s[3], s[5] = ts, s[3] + 1, s[5] + traffic
        if item:
            s[4].add((kind, item))
    expected = sorted(((a, b, c, n, len(items), t) for a, b, c, n, items, t in found), key=repr)
    assert rows(daily.visitor_sessions(spark, warehouse)) == expected


def test_visitors_who_come_back(spark, warehouse, accesses):
    days = defaultdict(set)
    for ip, ts, *_ in accesses:
        days[ip].add((ts + dt.timedelta(hours=8)).date())
    new = Counter(min(d) for d in days.values())
    back = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    expected = [(f"{first:%Y%m%d}", later, new[first], n, n / new[first]) for (first, later), n in back.items()]
    assert rows(daily.visitor_retention(spark, warehouse)) == sorted(expected, key=repr)


def test_next_items(spark, warehouse, accesses):
    moves, visitors = Counter(), defaultdict(set)
    seen = [a for a in accesses if a[3]]
    for a, b in zip(seen, seen[1:]):
        if a[0] == b[0] and b[1] - a[1] < GAP and a[2:4] != b[2:4]:
            moves[a[2:4], b[2:4]] += 1
            visitors[a[2:4], b[2:4]].add(a[0])
    by_item = defaultdict(list)
    for (a, b), n in moves.items():
        by_item[a].append((-n, b, len(visitors[a, b])))
    expected = [(*a, i, *b, -n, v) for a, found in by_item.items() for i, (n, b, v) in enumerate(sorted(found)[:10], 1)]
    assert rows(daily.next_content_topn(spark, warehouse)) == sorted(expected, key=repr)


def test_a_visit_across_cells(spark):
    """Made-up accesses: the second is less than the gap after the first, the third exactly the gap later."""
    times = ["2024-03-05 10:29:59", "2024-03-05 10:59:58", "2024-03-05 11:29:58", "1970-01-01 08:00:00", "2024-02-30 10:00:00"]
    clean = spark.createDataFrame([("1.1.1.1", t, 5, "video", 1) for t in times], "ip string, time string, traffic long, cms_type string, cms_id long")
    assert sorted(r.hits for r in visits.visitor_sessions(clean).collect()) == [1, 2]


def test_backend_health(spark, warehouse):
    groups = defaultdict(list)
    for value in pandas_table(warehouse, "weblog_lines").value:
        t = (value or "").rstrip(" ").split(" ")
        if len(t) < 12 or not (re.fullmatch(r"[\s\S]*:[0-9]+", t[-4]) and re.fullmatch("[0-9]{3}", t[-3])
                               and all(re.fullmatch(r"[0-9]+(\.[0-9]+)?", x) for x in t[-2:])):
            continue
        try:
            ts = dt.datetime.strptime(f"{t[3]} {t[4]}", "[%d/%b/%Y:%H:%M:%S %z]").astimezone(dt.timezone.utc)
        except ValueError:
            continue
        groups[ts.replace(minute=0, second=0, tzinfo=None), t[-4]].append((int(t[-3]), float(t[-1])))
    found = {(r.hour_start, r.backend): r for r in quality.backend_health_hourly(spark, warehouse).collect()}
    assert groups.keys() == found.keys()
    for key, lines in groups.items():
        r, n = found[key], len(lines)
        assert (r.requests, r.server_errors) == (n, sum(500 <= s < 600 for s, _ in lines))
        for q, value in ((0.5, r.p50_seconds), (0.95, r.p95_seconds)):
            assert sum(s < value for _, s in lines) / n <= q + 0.01 and sum(s <= value for _, s in lines) / n >= q - 0.01


def test_report_store_audit(spark, warehouse):
    """Made-up reports: one of each status, then all days of the warehouse."""
    columns = "report string, day string, cms_id long, city string, ip string, times long"
    stored = spark.createDataFrame([("v", "1", 1, None, None, 5), ("v", "2", 1, None, None, 5), ("v", "2", 1, None, None, 5),
                                    ("v", "3", 1, None, None, 4), ("v", "9", 1, None, None, 4)], columns)
    expected = spark.createDataFrame([("v", d, 1, None, None, 5) for d in "1234"], columns)
    days = spark.createDataFrame([(d,) for d in "1234"], "day string")
    assert {r.day: r.status for r in audits.report_store_audit(stored, expected, days).collect()} == {
        "1": "ok", "2": "repeated", "3": "stale", "4": "missing", "9": "no_source"}
    assert {r.status for r in quality.report_store_audit(spark, warehouse).collect()} <= {"ok", "repeated", "stale", "missing", "no_source"}


def test_lookups(spark, sf001):
    newest = realtime.pv_uv_1min(spark, sf001).collect()
    end = max(r.window_end for r in newest)
    top = min((r for r in newest if r.window_end == end), key=lambda r: (-r.pv, r.cms_type, r.cms_id))
    assert rows(realtime.item_pv_uv_lookup(spark, sf001)) == [("1m", end, top.cms_type, top.cms_id, top.pv, top.uv)]
    assert realtime.item_pv_uv_lookup(spark, sf001, "VIDEO", 1).count() == 0
    last = max(realtime.online_users(spark, sf001).collect(), key=lambda r: r.window_end)
    assert rows(realtime.online_count_lookup(spark, sf001)) == [(last.window_end, last.online_count)]


def test_rewritten_window_replaces_all_its_sets(spark):
    """Made-up leaderboards; the second version of the window has no code item."""
    log = UpsertLog(scratch_dir(spark, "sets"), ["window_end"])
    for batch, found in enumerate((["video", "code"], ["video"])):
        log.append(spark.createDataFrame([(1, f"{t}:1", str(batch)) for t in found], "window_end int, key string, member string"), batch)
    assert rows(log.state(spark)) == [(1, "video:1", "1")]


def test_only_touched_hours_are_read(spark):
    """Made-up partials of five hours; a batch that touches one reads only its files."""
    store, start = MinuteStore(scratch_dir(spark, "minutes")), dt.datetime(2024, 3, 5)
    for batch in (0, 1, 1):  # the last one is a replay
        store.append(spark.createDataFrame(
            [(start + dt.timedelta(hours=h), "video", 1, "1.1.1.1", 1) for h in range(5)],
            "minute timestamp, cms_type string, cms_id long, ip string, hits long")
            .withColumn("hour", F.date_format("minute", "yyyyMMddHH")), batch)
    touched = spark.createDataFrame([(start + dt.timedelta(hours=2),)], "minute timestamp")
    found = store.read_minutes(spark, touched, 4)
    assert found.count() == 2 and all("hour=2024030502" in f for f in found.inputFiles())
