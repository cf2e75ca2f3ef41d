"""Window metrics over the cleaned topic against pandas computations.

The decoded events come from the brute-force decoder in the parsing tests,
so both the decoding and the windowing are checked independently.
"""

import datetime as dt

import pandas as pd
import pytest

from accesslens.plans import realtime
from table_rows import pandas_table, rows
from test_parsing_rules import decode_expected

MIN = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def decoded(warehouse):
    cols = ["kafka_partition", "kafka_offset", "url", "cms_type", "cms_id", "traffic", "ip", "city", "ts"]
    return pd.DataFrame(decode_expected(warehouse), columns=cols)


def _content(df):
    return df[(df.cms_id > 0) & (df.cms_type != "")]


def _floor(ts, minutes):
    epoch = dt.datetime(1970, 1, 1)
    n = (ts - epoch) // dt.timedelta(minutes=minutes)
    return epoch + n * dt.timedelta(minutes=minutes)


def _tumbling(df, minutes):
    out = df.copy()
    out["window_start"] = out.ts.map(lambda t: _floor(t, minutes))
    out["window_end"] = out.window_start + dt.timedelta(minutes=minutes)
    return out


def _sliding(df):
    parts = []
    for back in range(5):
        p = df.copy()
        p["window_start"] = p.ts.map(lambda t: _floor(t, 1)) - back * MIN
        parts.append(p)
    out = pd.concat(parts)
    out["window_end"] = out.window_start + 5 * MIN
    return out


def _py(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _naive(r):
    out = []
    for v in r:
        v = _py(v)
        out.append(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v)
    return tuple(out)


def _exp(df):
    return sorted((_naive(r) for r in df.itertuples(index=False)), key=repr)


def _rows(df, *cols):
    return sorted((_naive(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("minutes,job", [(1, realtime.pv_uv_1min), (5, realtime.pv_uv_5min)])
def test_pv_uv(spark, warehouse, decoded, minutes, job):
    w = _tumbling(_content(decoded), minutes)
    exp = (w.groupby(["window_start", "window_end", "cms_type", "cms_id"])
           .agg(pv=("ip", "size"), uv=("ip", "nunique")).reset_index())
    got = _rows(job(spark, warehouse), "window_start", "window_end", "cms_type", "cms_id", "pv", "uv")
    assert got == _exp(exp)


def _sliding_counts(decoded):
    return (_sliding(_content(decoded)).groupby(["window_start", "window_end", "cms_type", "cms_id"])
            .size().rename("access_count").reset_index())


def test_sliding_counts_and_hot_topn(spark, warehouse, decoded):
    counts = _sliding_counts(decoded)
    got = _rows(realtime.sliding_content_counts(spark, warehouse),
                "window_start", "window_end", "cms_type", "cms_id", "access_count")
    assert got == _exp(counts)

    ranked = counts.sort_values(["window_start", "access_count", "cms_type", "cms_id"],
                                ascending=[True, False, True, True])
    ranked["rank_num"] = ranked.groupby("window_start").cumcount() + 1
    top = ranked[ranked.rank_num <= 10]
    got = _rows(realtime.hot_content_topn(spark, warehouse),
                "window_start", "window_end", "cms_type", "cms_id", "access_count", "rank_num")
    assert got == _exp(top)


def test_online_and_active_users(spark, warehouse, decoded):
    s = _sliding(decoded).groupby(["window_start", "window_end"]).ip.nunique().reset_index()
    got = _rows(realtime.online_users(spark, warehouse), "window_start", "window_end", "online_count")
    assert got == _exp(s)
    t = _tumbling(decoded, 1).groupby(["window_start", "window_end"]).ip.nunique().reset_index()
    got = _rows(realtime.active_users(spark, warehouse), "window_start", "window_end", "online_count")
    assert got == _exp(t)


def test_labels_and_serving_records(spark, warehouse, decoded):
    local = dt.timedelta(hours=8)
    ends = sorted(set(_tumbling(decoded, 1).window_end))
    got = _rows(realtime.label_windows(spark, warehouse), "window_end", "label")
    assert got == sorted(((_py(e), (e + local).strftime("%Y-%m-%d_%H:%M")) for e in ends), key=repr)

    online = _sliding(decoded).groupby("window_end").ip.nunique()
    got = rows(realtime.serve_online_users(spark, warehouse))
    assert got == sorted((("realtime:online:" + (e + local).strftime("%Y-%m-%d_%H:%M"), str(c), 86400)
                          for e, c in online.items()), key=repr)

    pv = realtime.serve_pv_uv(spark, warehouse)
    assert pv.groupBy("key", "field").count().where("count > 1").count() == 0
    assert pv.where("key LIKE '%:5m'").count() == 2 * realtime.pv_uv_5min(spark, warehouse).count()


def test_window_lookup_reads_latest_leaderboard(spark, warehouse, decoded):
    counts = _sliding_counts(decoded)
    latest = counts.window_end.max()
    ranked = counts.sort_values(["access_count", "cms_type", "cms_id"], ascending=[False, True, True])
    top = ranked[ranked.window_end == latest].head(10)
    video = top[top.cms_type == "video"].sort_values(["access_count", "cms_id"], ascending=[False, True])
    exp = [(i + 1, _py(cid), _py(cnt)) for i, (cid, cnt) in enumerate(zip(video.cms_id, video.access_count))]
    got = [tuple(r) for r in realtime.window_lookup(spark, warehouse).orderBy("position").collect()]
    assert got == exp


def test_latest_queries_are_ordered_cuts(spark, warehouse):
    got = realtime.latest_pv_uv(spark, warehouse).collect()
    assert len(got) == min(20, realtime.pv_uv_1min(spark, warehouse).count())
    keys = [(-r.window_end.timestamp(), r.cms_type, r.cms_id) for r in got]
    assert keys == sorted(keys)
    trend = realtime.online_trend(spark, warehouse).collect()
    assert [r.window_end for r in trend] == sorted((r.window_end for r in trend), reverse=True)
    assert len(trend) == min(60, realtime.online_users(spark, warehouse).count())


def test_approximate_metrics_within_bounds(spark, warehouse, decoded):
    def check(got, exact):
        for k, v in got.items():
            e = exact[k]
            assert v == e if e <= 100 else abs(v - e) <= 0.1 * e

    w = _tumbling(_content(decoded), 1)
    exact = w.groupby(["window_start", "cms_type", "cms_id"]).agg(pv=("ip", "size"), uv=("ip", "nunique"))
    got = {(_naive([r.window_start])[0], r.cms_type, r.cms_id): (r.pv, r.uv)
           for r in realtime.approx_uv_1min(spark, warehouse).collect()}
    assert set(got) == set(exact.index)
    assert all(got[k][0] == exact.loc[k].pv for k in got)
    check({k: v[1] for k, v in got.items()}, exact.uv.to_dict())

    exact = _sliding(decoded).groupby("window_start").ip.nunique().to_dict()
    got = {_naive([r.window_start])[0]: r.online_count for r in realtime.approx_online_users(spark, warehouse).collect()}
    assert set(got) == set(exact)
    check(got, exact)

    counts = _sliding_counts(decoded)
    totals = counts.groupby("window_start").access_count.sum()
    hh = {(_naive([r.window_start])[0], r.cms_type, r.cms_id): r.est_count
          for r in realtime.approx_hot_content(spark, warehouse).collect()}
    for r in counts.itertuples(index=False):
        e_total = totals[r.window_start]
        key = (r.window_start, r.cms_type, r.cms_id)
        if r.access_count >= 0.01 * e_total:
            assert key in hh
        if r.access_count < 0.005 * e_total:
            assert key not in hh
        if key in hh:
            assert abs(hh[key] - r.access_count) <= 0.0025 * e_total


def test_late_event_audit_matches_arrival_replay(spark, warehouse):
    topic = pandas_table(warehouse, "clean_topic")
    dec = pd.DataFrame(decode_expected(warehouse), columns=["kafka_partition", "kafka_offset", "url", "cms_type",
                                                             "cms_id", "traffic", "ip", "city", "ts"])
    dec = _content(dec).merge(topic[["kafka_partition", "kafka_offset", "kafka_ts"]],
                              on=["kafka_partition", "kafka_offset"])
    dec["kafka_ts"] = dec.kafka_ts.dt.tz_convert(None)
    dec = dec.sort_values("kafka_ts")
    late, max_seen, i = {}, None, 0
    arrivals = list(dec.itertuples(index=False))
    while i < len(arrivals):
        j = i
        while j < len(arrivals) and arrivals[j].kafka_ts == arrivals[i].kafka_ts:
            j += 1
        group = arrivals[i:j]
        for r in group:
            end = _floor(r.ts, 1) + MIN
            late[(r.kafka_partition, r.kafka_offset)] = max_seen is not None and max_seen - dt.timedelta(seconds=5) >= end
        for r in group:
            max_seen = r.ts if max_seen is None else max(max_seen, r.ts)
        i = j
    dec["late"] = [late[(p, o)] for p, o in zip(dec.kafka_partition, dec.kafka_offset)]
    w = _tumbling(dec, 1)
    exp = w.groupby(["window_start", "window_end"]).agg(events=("late", "size"), late_events=("late", "sum"))
    got = _rows(realtime.late_event_audit(spark, warehouse), "window_start", "window_end", "events", "late_events")
    assert got == sorted((_naive((*k, *r)) for k, r in zip(exp.index, exp.itertuples(index=False))), key=repr)
