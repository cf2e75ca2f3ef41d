"""Input-quality audits against pandas over whole warehouses."""

import re

import rules as R
from accesslens.plans import quality
from table_rows import pandas_table, rows


def _events(base):
    df = pandas_table(base, "weblog_lines")
    out = []
    for lid, f, v in zip(df.line_id, df.source_file, df.value):
        t = R.split_drop_trailing(v, " ") + [""] * 5
        ts = R.nginx_time(t[3] + " " + t[4])
        day = ts.astimezone(R.TZ).strftime("%Y%m%d") if ts else None
        out.append((lid, f, v, t[0], day))
    return out


def _lower_median(values):
    v = sorted(values)
    return v[(len(v) + 1) // 2 - 1]


def test_crawler_addresses(spark, warehouse):
    per, totals = {}, {}
    for _, _, _, ip, day in _events(warehouse):
        if day is None:
            continue
        per[(day, ip)] = per.get((day, ip), 0) + 1
        totals[day] = totals.get(day, 0) + 1
    medians = {d: _lower_median([n for (dd, _), n in per.items() if dd == d]) for d in totals}
    exp = sorted(((d, ip, n) for (d, ip), n in per.items()
                  if n / totals[d] >= 0.01 and n >= 10 * medians[d]), key=repr)
    assert exp
    assert rows(quality.crawler_addresses(spark, warehouse), "day", "ip", "lines") == exp


def test_reshipped_line_audit(spark, warehouse):
    first = {}
    for lid, f, v, _, _ in sorted(_events(warehouse)):
        first.setdefault(v, lid)
    agg = {}
    for lid, f, v, _, _ in _events(warehouse):
        n, c = agg.get(f, (0, 0))
        agg[f] = (n + 1, c + (0 if first[v] == lid else 1))
    assert rows(quality.reshipped_line_audit(spark, warehouse)) == sorted(
        ((f, n, c) for f, (n, c) in agg.items()), key=repr)


def test_late_file_audit(spark, warehouse):
    import datetime as dt
    agg = {}
    for _, f, _, _, day in _events(warehouse):
        m = re.search(r"([0-9]{8})[^0-9]*$", f)
        if day is None or not m:
            continue
        delay = (dt.datetime.strptime(m.group(1), "%Y%m%d") - dt.datetime.strptime(day, "%Y%m%d")).days
        n, late, mx = agg.get(day, (0, 0, None))
        agg[day] = (n + 1, late + (delay >= 1), delay if mx is None else max(mx, delay))
    assert rows(quality.late_file_audit(spark, warehouse)) == sorted(
        ((d, n, late, mx) for d, (n, late, mx) in agg.items()), key=repr)


def test_referer_source_summary(spark, warehouse):
    from accesslens.plans import daily
    clean = pandas_table(warehouse, "access_clean")
    p = R.PREFIX

    def origin(u):
        if u in ("", "-") or u is None:
            return "none"
        if u.startswith(p):
            return "site"
        if u.startswith(p.replace("://www.", "://m.")):
            return "mobile"
        if u.startswith(p.replace("http://", "https://")):
            return "https"
        if p in u:
            return "partner"
        if re.search(r"(?i)^[a-z]+://[^/]*search|/search|[?&](q|wd)=", u):
            return "search"
        return "other"

    clean["origin"] = clean.url.map(origin)
    exp = clean.groupby(["day", "origin"]).agg(hits=("ip", "size"), visitors=("ip", "nunique"),
                                               traffic=("traffic", "sum")).reset_index()
    assert rows(daily.referer_source_summary(spark, warehouse)) == sorted(
        (tuple(int(v) if hasattr(v, "item") else v for v in r) for r in exp.itertuples(index=False)), key=repr)


def test_hourly_item_trend(spark, warehouse):
    import datetime as dt
    from accesslens.plans import daily
    clean = pandas_table(warehouse, "access_clean")
    clean = clean[(clean.cms_id != 0) & clean.time.str[11:13].str.fullmatch(r"[0-9]{2}")]
    hourly = clean.assign(hour=clean.time.str[11:13].astype(int)).groupby(
        ["cms_type", "cms_id", "day", "hour"]).size().to_dict()
    exp, days = [], set(pandas_table(warehouse, "access_clean").day)
    for (t, i, d, h), n in hourly.items():
        try:
            prev = (dt.datetime.strptime(d, "%Y%m%d") - dt.timedelta(days=1)).strftime("%Y%m%d")
        except ValueError:
            prev = None
        p = int(hourly.get((t, i, prev, h), 0)) if prev in days else None
        exp.append((d, h, t, int(i), int(n), p, None if p is None else int(n) - p))
    assert rows(daily.hourly_item_trend(spark, warehouse)) == sorted(exp, key=repr)


def test_visitor_daily_depth(spark, warehouse):
    from accesslens.plans import daily
    clean = pandas_table(warehouse, "access_clean")
    clean = clean[clean.cms_id != 0]
    per = clean.groupby(["day", "ip"]).agg(hits=("url", "size"),
                                           items=("cms_id", lambda s: len(set(zip(clean.loc[s.index, "cms_type"], s)))))
    agg = {}
    for (d, _), r in per.iterrows():
        low = 1 << (int(r["items"]).bit_length() - 1)
        v, h = agg.get((d, low), (0, 0))
        agg[(d, low)] = (v + 1, h + int(r["hits"]))
    exp = sorted(((d, low, 2 * low - 1, v, h) for (d, low), (v, h) in agg.items()), key=repr)
    assert rows(daily.visitor_daily_depth(spark, warehouse)) == exp
