"""On-time stream metrics on a small made-up event stream.

Five video events at seconds 1, 2, 3, 4 and 70 after midnight (items 1, 1, 1,
2, 2; visitors a, a, b, a, c), then a far-future event that advances the
watermark so the earlier windows close.  The expected windows are worked out
by hand.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.schemas import RAW_TOPIC_SCHEMA
from accesslens.sources import topics
from accesslens.streaming import cleaner, ontime

BASE = dt.datetime(2024, 3, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def _message(sec, item, ip):
    # Made-up cleaned-topic message for the test.
    t = int((BASE + dt.timedelta(seconds=sec)).timestamp() * 1000)
    return json.dumps({"url": f"http://www.coursehub.test/video/{item}", "cmsType": "video", "cmsId": item,
                       "traffic": 1, "ip": ip, "city": "x", "time": t})


EVENTS = [(1, 1, "1.0.0.1"), (2, 1, "1.0.0.1"), (3, 1, "1.0.0.2"), (4, 2, "1.0.0.1"), (70, 2, "1.0.0.3")]
FAR = (3600, 9, "1.0.0.9")


def _write_batch(spark, folder, items, offset0):
    rows = [(offset0 + i, 0, BASE, None, _message(*e)) for i, e in enumerate(items)]
    spark.createDataFrame(rows, RAW_TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, rows_fn, folder):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = ontime.start_append(rows_fn(topics.read_topic_stream(spark, path=folder, max_files_per_trigger=1)),
                            f"{out}/rows", f"{out}/ck", trigger={"availableNow": True})
    cleaner.run_to_end(q)
    return spark.read.parquet(f"{out}/rows"), q


@pytest.fixture()
def topic(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    _write_batch(spark, folder, EVENTS, 0)
    _write_batch(spark, folder, [FAR], 100)
    return folder


def _minute(m):
    return (BASE + dt.timedelta(minutes=m)).replace(tzinfo=None)


def test_on_time_pv_uv_closes_windows_once(spark, topic):
    got, _ = _run(spark, lambda s: ontime.on_time_pv_uv(ontime.content_events(s)), topic)
    rows = sorted((r.window_start, r.cms_id, r.pv, r.uv) for r in got.collect())
    assert rows == [(_minute(0), 1, 3, 2), (_minute(0), 2, 1, 1), (_minute(1), 2, 1, 1)]


def test_on_time_online_users(spark, topic):
    got, _ = _run(spark, lambda s: ontime.on_time_online_users(ontime.all_events(s)), topic)
    by_end = {r.window_end: r.online_count for r in got.collect()}
    # Windows ending 00:01 .. 00:06 hold the first five events.
    assert by_end == {_minute(1): 2, _minute(2): 3, _minute(3): 3, _minute(4): 3, _minute(5): 3, _minute(6): 1}


def test_late_event_is_dropped(spark, topic):
    # Made-up late event for minute 0, arriving after the far-future event.
    _write_batch(spark, topic, [(5, 1, "1.0.0.7")], 200)
    got, q = _run(spark, lambda s: ontime.on_time_pv_uv(ontime.content_events(s)), topic)
    rows = sorted((r.window_start, r.cms_id, r.pv, r.uv) for r in got.collect())
    assert rows == [(_minute(0), 1, 3, 2), (_minute(0), 2, 1, 1), (_minute(1), 2, 1, 1)]
    dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                  for p in q.recentProgress for op in p.get("stateOperators", []))
    assert dropped >= 1


def test_on_time_hot_content_ranks_closed_windows(spark, topic):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = ontime.start_on_time_hot_content(topics.read_topic_stream(spark, path=topic, max_files_per_trigger=1),
                                         f"{out}/rows", f"{out}/ck", trigger={"availableNow": True})
    cleaner.run_to_end(q)
    got = spark.read.parquet(f"{out}/rows")
    ranked = {(r.window_end, r.rank_num): (r.cms_id, r.access_count) for r in got.collect()}
    assert ranked[(_minute(1), 1)] == (1, 3) and ranked[(_minute(1), 2)] == (2, 1)
    assert ranked[(_minute(2), 1)] == (1, 3) and ranked[(_minute(2), 2)] == (2, 2)
    assert ranked[(_minute(6), 1)] == (2, 1)
    assert got.where(F.col("cms_id") == 9).count() == 0
