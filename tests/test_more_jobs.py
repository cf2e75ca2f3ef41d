"""Remaining jobs: CSV replay, selections, end-to-end batch, hot-content listing, anomaly flags."""

import datetime as dt
import tempfile

import pandas as pd

import rules as R
from accesslens.operators import anomaly, reports
from accesslens.plans import columns, nightly, realtime
from accesslens.sources import tables
from table_rows import pandas_table, rows

REPLAY = dt.datetime(2024, 5, 1, 12, 0, 0)


def _replay_expected(base):
    df = pandas_table(base, "csv_backfill")
    out = []
    for lid, v in zip(df.line_id, df.value):
        f = R.csv_split(v)
        if len(f) < 6:
            continue
        out.append((lid, f[4], f[0], f[1], R.long_or_zero(f[2]), R.long_or_zero(f[3]), f[4], f[5], REPLAY))
    return sorted(out, key=repr)


def test_csv_backfill_job(spark, warehouse):
    topic = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    got = nightly.csv_backfill_job(spark, warehouse, topic_path=topic, replay_ts=REPLAY)
    assert rows(got) == _replay_expected(warehouse)
    published = spark.read.parquet(topic)
    assert published.count() == len(_replay_expected(warehouse))
    assert rows(published.select("key")) == sorted(((r[1],) for r in _replay_expected(warehouse)), key=repr)


def test_csv_replay_to_clean_topic(spark, warehouse):
    got = nightly.csv_replay_to_clean_topic(spark, warehouse, replay_ts=REPLAY,
                                            raw_topic_path=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/r",
                                            clean_topic_path=tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/c")
    exp = [(lid, url, t, i, tr, ip, c, ts) for lid, _, url, t, i, tr, ip, c, ts in _replay_expected(warehouse)
           if url not in ("", "-") and not R.is_internal(ip) and R.is_valid_ipv4(ip)]
    assert rows(got) == sorted(exp, key=repr)


def test_selections(spark, warehouse):
    clean = pandas_table(warehouse, "access_clean")
    cols = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
    assert rows(columns.scan_clean_parquet(spark, warehouse)) == sorted(
        (tuple(r) for r in clean[cols].itertuples(index=False)), key=repr)
    one_day = sorted(clean.day.unique())[0]
    sel = clean[(clean.day == one_day) & (clean.cms_type == "code") & (clean.cms_id != 0)]
    got = columns.select_day_content(spark, warehouse, days=[one_day], cms_type="code")
    assert rows(got, *cols) == sorted((tuple(r) for r in sel[cols].itertuples(index=False)), key=repr)
    stream = realtime.select_stream_content(spark, warehouse)
    assert stream.where("cms_id <= 0 OR cms_type = ''").count() == 0
    assert stream.count() == realtime.decode_clean_events(spark, warehouse).where(
        "cms_id > 0 AND cms_type <> ''").count()


def test_batch_daily_end_to_end(spark, sf001):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    tables.read_table(spark, sf001, "report_archive").write.partitionBy("day").parquet(store)
    got = nightly.batch_daily_end_to_end(spark, sf001, store, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    _, clean = nightly.raw_to_clean_rows(spark, sf001)
    assert rows(got) == rows(reports.daily_report_suite(clean))


def test_latest_hot_content_is_ordered(spark, sf001):
    got = realtime.latest_hot_content(spark, sf001).collect()
    keys = [(-r.window_end.timestamp(), r.rank_num) for r in got]
    assert keys == sorted(keys) and all(r.rank_num <= 10 for r in got)
    assert len(got) == realtime.hot_content_topn(spark, sf001).count()
    assert len(realtime.latest_hot_content(spark, sf001, limit=7).collect()) == 7


def test_minute_anomalies_flag_a_planted_burst(spark):
    # Made-up minute series: a steady 10 hits per minute with one burst of 60.
    base = dt.datetime(2024, 3, 10, 0, 0)
    rows_ = []
    for m in range(60):
        hits = 60 if m == 45 else 10 + (m % 3)
        rows_ += [(base + dt.timedelta(minutes=m, seconds=s % 60), "video", 1, f"1.1.1.{s % 200}")
                  for s in range(hits)]
    ev = spark.createDataFrame(pd.DataFrame(rows_, columns=["ts", "cms_type", "cms_id", "ip"]))
    flagged = anomaly.minute_anomalies(ev).collect()
    assert {(r.series, r.period_start) for r in flagged} == {
        ("video", base + dt.timedelta(minutes=45)), ("(site)", base + dt.timedelta(minutes=45))}


def test_item_day_anomalies_flag_a_planted_day(spark):
    # Made-up daily hits of one item: about 30 a day, 200 on one day.
    rows_ = []
    for d in range(8):
        hits = 200 if d == 5 else 30 + d
        day = f"2024030{d + 1}"
        rows_ += [("u", "video", 7, 1, "1.1.1.1", "c", "t", day)] * hits
    clean = spark.createDataFrame(rows_, "url string, cms_type string, cms_id long, traffic long, ip string, "
                                         "city string, time string, day string")
    flagged = anomaly.item_day_anomalies(clean).collect()
    assert [(r.series, r.hits) for r in flagged] == [("video:7", 200)]


def test_traffic_anomaly_detect_runs_on_both_tables(spark, sf001):
    got = realtime.traffic_anomaly_detect(spark, sf001)
    assert set(got.columns) == {"scope", "series", "period_start", "hits", "baseline", "spread", "score"}
    assert got.where("abs(score) < 3.5").count() == 0
