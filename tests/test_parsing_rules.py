"""Parsing, coercion, filter and lookup jobs against the brute-force rules.

Each test runs one job over a whole warehouse (sf0.01 and the odd-rows copy)
and compares every output row with the rule applied line by line in Python.
"""

import pandas as pd

import rules as R
from accesslens.plans import columns, realtime
from table_rows import pandas_table, rows


def _weblog(base):
    return pandas_table(base, "weblog_lines")


def _regions(base):
    return R.Regions(pandas_table(base, "ip_regions").to_dict("records"))


def test_extract_access_fields(spark, warehouse):
    exp = []
    for lid, v in zip(*[_weblog(warehouse)[c] for c in ("line_id", "value")]):
        t = R.split_drop_trailing(v, " ")
        if len(t) < 12:
            continue
        ip, url = t[0], t[11].replace('"', "")
        if ip == "10.100.0.1" or url == "-":
            continue
        ts = R.nginx_time(t[3] + " " + t[4]) or R.EPOCH
        exp.append((lid, R.fmt_local(ts), url, t[9], ip))
    got = rows(columns.extract_access_fields(spark, warehouse), "line_id", "time", "url", "traffic", "ip")
    assert got == sorted(exp, key=repr)


def test_normalize_log_time(spark, warehouse):
    exp = []
    for lid, v in zip(*[_weblog(warehouse)[c] for c in ("line_id", "value")]):
        t = R.split_drop_trailing(v, " ") + ["", "", "", "", ""]
        ts = R.nginx_time(t[3] + " " + t[4]) or R.EPOCH
        exp.append((lid, R.fmt_local(ts)))
    got = rows(columns.normalize_log_time(spark, warehouse), "line_id", "time")
    assert got == sorted(exp, key=repr)


def test_ip_filters(spark, warehouse):
    df = _weblog(warehouse)
    ips = [(lid, v.split(" ", 1)[0]) for lid, v in zip(df.line_id, df.value)]
    assert rows(columns.drop_internal_ips(spark, warehouse)) == sorted(
        [r for r in ips if not R.is_internal(r[1])], key=repr)
    assert rows(columns.keep_valid_ipv4(spark, warehouse)) == sorted(
        [r for r in ips if R.is_valid_ipv4(r[1])], key=repr)


def test_drop_batch_noise(spark, warehouse):
    exp = []
    for lid, v in zip(*[_weblog(warehouse)[c] for c in ("line_id", "value")]):
        t = R.split_drop_trailing(v, " ")
        if len(t) >= 12:
            ip, url = t[0], t[11].replace('"', "")
            if not (ip == "10.100.0.1" or url == "-"):
                exp.append((lid, ip, url))
    assert rows(columns.drop_batch_noise(spark, warehouse), "line_id", "ip", "url") == sorted(exp, key=repr)


def test_classify_url_batch_and_stream(spark, warehouse):
    tsv = pandas_table(warehouse, "extracted_tsv")
    exp = []
    for lid, v in zip(tsv.line_id, tsv.value):
        f = R.split_drop_trailing(v, "\t")
        if len(f) >= 2:
            c = R.classify_batch(f[1])
            if c is not None:
                exp.append((lid, f[1], *c))
    assert rows(columns.classify_url_batch(spark, warehouse)) == sorted(exp, key=repr)

    exp = []
    for lid, v in zip(*[_weblog(warehouse)[c] for c in ("line_id", "value")]):
        t = R.split_drop_trailing(v, " ")
        if len(t) >= 12:
            url = t[11].replace('"', "")
            exp.append((lid, url, *R.classify_stream(url)))
    assert rows(columns.classify_url_stream(spark, warehouse)) == sorted(exp, key=repr)


def test_numbers_days_and_article_ids(spark, warehouse):
    tsv = pandas_table(warehouse, "extracted_tsv")
    exp_num, exp_day, exp_art = [], [], []
    marker = R.PREFIX + "article/"
    for lid, v in zip(tsv.line_id, tsv.value):
        f = R.split_drop_trailing(v, "\t")
        if len(f) >= 3:
            exp_num.append((lid, f[2], R.long_or_zero(f[2])))
        time_text = v.split("\t", 1)[0]
        exp_day.append((lid, time_text[:10].replace("-", "") if len(time_text) >= 10 else None))
        if len(f) >= 2 and marker in f[1]:
            slug = f[1][f[1].index(marker) + len(marker):].split("/", 1)[0]
            exp_art.append((lid, slug, R.leading_digits(slug)))
    assert rows(columns.coerce_numeric_fields(spark, warehouse)) == sorted(exp_num, key=repr)
    assert rows(columns.derive_day(spark, warehouse)) == sorted(exp_day, key=repr)
    assert rows(columns.extract_article_id(spark, warehouse)) == sorted(exp_art, key=repr)


def test_geo_region_label_and_full_region(spark, warehouse):
    tsv = pandas_table(warehouse, "extracted_tsv")
    regions = _regions(warehouse)
    exp_label, exp_full = [], []
    for lid, v in zip(tsv.line_id, tsv.value):
        f = R.split_drop_trailing(v, "\t")
        if len(f) >= 4:
            ip = f[3]
            exp_label.append((lid, ip, regions.label(ip)))
            r = regions.find(ip)
            parts = [r[k] for k in ("country", "area", "province", "city", "isp")] if r else [None] * 5
            exp_full.append((lid, ip, *parts, "|".join(parts) if r else ""))
    assert rows(columns.geo_region_label(spark, warehouse)) == sorted(exp_label, key=repr)
    assert rows(columns.geo_full_region(spark, warehouse)) == sorted(exp_full, key=repr)


def _clean_rows_from_tsv(warehouse):
    tsv = pandas_table(warehouse, "extracted_tsv")
    regions = _regions(warehouse)
    out = []
    for lid, v in zip(tsv.line_id, tsv.value):
        f = R.split_drop_trailing(v, "\t")
        if len(f) < 4 or R.strict_long(f[2]) is None or len(f[0]) < 10:
            continue
        c = R.classify_batch(f[1])
        if c is None:
            continue
        out.append((lid, f[1], c[0], c[1], R.strict_long(f[2]), f[3], regions.label(f[3]), f[0],
                    f[0][:10].replace("-", "")))
    return out


def test_clean_access_table(spark, warehouse):
    got = rows(columns.clean_access_table(spark, warehouse))
    assert got == sorted(_clean_rows_from_tsv(warehouse), key=repr)


def _event_rows(df, key):
    return sorted(((*[r[k] for k in key], r.url, r.cms_type, r.cms_id, r.traffic, r.ip, r.city,
                    r.ts.replace(tzinfo=None) if r.ts else None) for r in df.collect()), key=repr)


def _naive_utc(ts):
    return ts.astimezone(R.dt.timezone.utc).replace(tzinfo=None)


def test_parse_nginx_events(spark, warehouse):
    regions = _regions(warehouse)
    exp = []
    for lid, v in zip(*[_weblog(warehouse)[c] for c in ("line_id", "value")]):
        t = R.split_drop_trailing(v, " ")
        if len(t) < 12 or R.is_internal(t[0]):
            continue
        ts = R.nginx_time(t[3] + " " + t[4])
        url = t[11].replace('"', "")
        if ts is None or ts <= R.EPOCH or url in ("", "-"):
            continue
        ct, cid = R.classify_stream(url)
        exp.append((lid, url, ct, cid, R.long_or_zero(t[9]), t[0], regions.label(t[0]), _naive_utc(ts)))
    got = _event_rows(realtime.parse_nginx_events(spark, warehouse), ["line_id"])
    assert got == sorted(exp, key=repr)


def test_parse_tsv_events(spark, warehouse):
    regions = _regions(warehouse)
    tsv = pandas_table(warehouse, "extracted_tsv")
    exp = []
    for lid, v in zip(tsv.line_id, tsv.value):
        f = R.split_drop_trailing(v, "\t")
        if len(f) < 4 or R.is_internal(f[3]) or f[1] in ("", "-"):
            continue
        ts = R.local_time(f[0])
        if ts is None:
            continue
        ct, cid = R.classify_stream(f[1])
        exp.append((lid, f[1], ct, cid, R.long_or_zero(f[2]), f[3], regions.label(f[3]), _naive_utc(ts)))
    got = _event_rows(realtime.parse_tsv_events(spark, warehouse), ["line_id"])
    assert got == sorted(exp, key=repr)


def _csv_time(text):
    if text and R.re.fullmatch(r"[0-9]+", text):
        v = int(text)
        return R.ms_to_ts(v) if v < 2 ** 63 else None
    if text and "-" in text:
        return R.local_time(text)
    return None


def test_parse_csv_events(spark, warehouse):
    df = pandas_table(warehouse, "csv_backfill")
    exp = []
    for lid, v in zip(df.line_id, df.value):
        f = R.csv_split(v)
        if len(f) < 7 or R.is_internal(f[4]) or f[0] == "" or f[1] == "":
            continue
        ts = _csv_time(f[6])
        if ts is None:
            continue
        exp.append((lid, f[0], f[1], R.long_or_zero(f[2]), R.long_or_zero(f[3]), f[4], f[5], _naive_utc(ts)))
    got = _event_rows(realtime.parse_csv_events(spark, warehouse), ["line_id"])
    assert got == sorted(exp, key=repr)


def _json_event(text, missing=None):
    obj = R.json_members(text)
    if obj is None:
        return None

    def s(k):
        v = R.json_text(obj.get(k))
        return missing if v is None else v

    ms = R.long_or_zero(R.json_text(obj.get("time")))
    url, ip = s("url"), s("ip")
    if R.is_internal(ip) or url in (None, "", "-") or ms <= 0:
        return None
    return (url, s("cmsType"), R.long_or_zero(R.json_text(obj.get("cmsId"))),
            R.long_or_zero(R.json_text(obj.get("traffic"))), ip, s("city"), _naive_utc(R.ms_to_ts(ms)))


def test_parse_json_events(spark, warehouse):
    df = pandas_table(warehouse, "clean_topic")
    exp = []
    for p, o, v in zip(df.kafka_partition, df.kafka_offset, df.value):
        t = v.strip(R.WS)
        if t.startswith("{"):
            e = _json_event(t)
            if e:
                exp.append((p, o, *e))
    got = _event_rows(realtime.parse_json_events(spark, warehouse), ["kafka_partition", "kafka_offset"])
    assert got == sorted(exp, key=repr)


def decode_expected(warehouse):
    df = pandas_table(warehouse, "clean_topic")
    exp = []
    for p, o, v in zip(df.kafka_partition, df.kafka_offset, df.value):
        t = v.strip(R.WS)
        if t == "":
            continue
        if t.startswith("{"):
            e = _json_event(t, missing="")
            if e:
                exp.append((p, o, *e))
            continue
        f = R.csv_split(t)
        if len(f) < 7:
            continue
        ts = R.local_time(f[6]) if "-" in f[6] else (
            R.ms_to_ts(R.strict_long(f[6])) if R.strict_long(f[6]) is not None else None)
        if ts is None or R.is_internal(f[4]) or f[0] in ("", "-") or ts <= R.EPOCH:
            continue
        exp.append((p, o, f[0], f[1], R.long_or_zero(f[2]), R.long_or_zero(f[3]), f[4], f[5], _naive_utc(ts)))
    return sorted(exp, key=repr)


def test_decode_clean_events(spark, warehouse):
    got = _event_rows(realtime.decode_clean_events(spark, warehouse), ["kafka_partition", "kafka_offset"])
    assert got == decode_expected(warehouse)


def mixed_expected(warehouse):
    regions = _regions(warehouse)
    df = pandas_table(warehouse, "topic_raw")
    exp = []
    for p, o, v in zip(df.kafka_partition, df.kafka_offset, df.value):
        t = v.strip(R.WS)
        if t == "":
            continue
        tabs = R.split_drop_trailing(t, "\t") if "\t" in t else None
        if t.startswith("{"):
            e = _json_event(t)
            if e:
                exp.append((p, o, "json", *e))
        elif " - - [" in t and "HTTP/" in t:
            k = R.split_drop_trailing(t, " ")
            if len(k) < 12 or R.is_internal(k[0]):
                continue
            ts = R.nginx_time(k[3] + " " + k[4])
            url = k[11].replace('"', "")
            if ts is None or ts <= R.EPOCH or url in ("", "-"):
                continue
            ct, cid = R.classify_stream(url)
            exp.append((p, o, "nginx", url, ct, cid, R.long_or_zero(k[9]), k[0], regions.label(k[0]), _naive_utc(ts)))
        elif tabs is not None and len(tabs) >= 4:
            f = tabs
            ts = R.local_time(f[0])
            if R.is_internal(f[3]) or f[1] in ("", "-") or ts is None:
                continue
            ct, cid = R.classify_stream(f[1])
            exp.append((p, o, "tsv", f[1], ct, cid, R.long_or_zero(f[2]), f[3], regions.label(f[3]), _naive_utc(ts)))
        else:
            f = R.csv_split(t)
            if len(f) < 7 or R.is_internal(f[4]) or f[0] == "" or f[1] == "":
                continue
            ts = _csv_time(f[6])
            if ts is None:
                continue
            exp.append((p, o, "csv", f[0], f[1], R.long_or_zero(f[2]), R.long_or_zero(f[3]), f[4], f[5],
                        _naive_utc(ts)))
    return sorted(exp, key=repr)


def test_parse_mixed_events(spark, warehouse):
    got = _event_rows(realtime.parse_mixed_events(spark, warehouse), ["kafka_partition", "kafka_offset", "format"])
    assert got == mixed_expected(warehouse)


def test_validate_and_mask(spark, warehouse):
    clean = pandas_table(warehouse, "access_clean")
    cols = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
    exp_valid, exp_mask = [], []
    for r in clean[cols].itertuples(index=False):
        ts = R.local_time(r.time)
        if not R.is_internal(r.ip) and r.url not in ("", "-") and ts is not None and ts > R.EPOCH:
            exp_valid.append(tuple(r))
        masked = ".".join(r.ip.split(".")[:3]) + ".*" if R.is_valid_ipv4(r.ip) else "*"
        exp_mask.append(tuple(r._replace(ip=masked)))
    assert rows(columns.validate_events(spark, warehouse), *cols) == sorted(exp_valid, key=repr)
    assert rows(columns.mask_client_ips(spark, warehouse), *cols) == sorted(exp_mask, key=repr)


def test_region_ranges_validate_finds_planted_problems(spark):
    made_up = pd.DataFrame({
        "ip_start": [0, 100, 150, 300, 500, -1, 600, 600],
        "ip_end": [50, 200, 160, 250, 4294967296, 10, 700, 700],
    })
    for k in ("country", "area", "province", "city", "isp"):
        made_up[k] = "x"
    from accesslens.operators.geo import validate_ranges
    got = rows(validate_ranges(spark.createDataFrame(made_up)))
    assert got == sorted([
        (100, 200, "overlap"), (150, 160, "overlap"), (300, 250, "inverted"),
        (500, 4294967296, "out_of_range"), (-1, 10, "out_of_range"), (-1, 10, "overlap"), (0, 50, "overlap"),
        (600, 700, "overlap"), (500, 4294967296, "overlap"),
    ], key=repr)


def test_region_lookup_never_duplicates_on_overlapping_ranges(spark):
    from accesslens.operators.geo import with_region_label
    # Made-up overlapping ranges: a wide one and a nested one, plus an exact duplicate.
    made_up = pd.DataFrame({"ip_start": [0, 256, 256, 1000], "ip_end": [2000, 300, 300, 1100],
                            "country": "c", "area": "a", "province": ["wide", "nested", "nested2", "later"],
                            "city": "0", "isp": "0"})
    regions = spark.createDataFrame(made_up)
    ips = spark.createDataFrame([("0.0.1.10",), ("0.0.0.5",), ("0.0.4.20",), ("0.0.3.1",)], "ip string")
    got = rows(with_region_label(ips, regions), "ip", "city")
    # The range with the greatest start at or below the address decides.
    sorted_ranges = R.Regions(regions.toPandas().to_dict("records"))
    assert got == sorted([(ip, sorted_ranges.label(ip)) for ip in ("0.0.1.10", "0.0.0.5", "0.0.4.20", "0.0.3.1")],
                         key=repr)
    assert len(got) == 4
