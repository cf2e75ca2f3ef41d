"""IPv6 regions, nested ranges, relabelling, and tables that hold both layers against each other."""

import ipaddress
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.functions.addresses import ipv6_network
from accesslens.operators import batch_clean, events, geo
from accesslens.plans import quality, realtime, relabel
from accesslens.session import scratch_dir
from accesslens.sinks import files
from accesslens.sources import tables, topics
from accesslens.streaming import cleaner, metrics, ontime


def test_ipv6_spellings(spark):
    r = random.Random(4)
    texts = ["::", "::1", "1::", "2001:DB8:8F::1", "2001:db8:008f:0:0:0:0:1", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7::",
             "1:2:3:4:5:6:7:8:9", "1::2::3", ":::", "1:2", "", "1.2.3.4", "12345::", "g::", "::1 ", " ::1", "1:2:3:4:5:6:7:8::", ":1:2:3:4:5:6:7", "::1.2.3.256",
             "1:2:3:4:5:6:7:", "::1.2.3", "fe80::1", "::1\n"]
    texts += [ipaddress.IPv6Address(r.getrandbits(127)).exploded for _ in range(20)]
    texts += [str(ipaddress.IPv6Address(r.getrandbits(127) & r.choice([2**127 - 2**64, 2**112 - 1, ~(2**80 - 2**48)]))) for _ in range(40)]

    def expected(text):
        try:
            network = int(ipaddress.IPv6Address(text)) >> 64
        except ValueError:
            return None
        return network if network < 2**63 else None

    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", ipv6_network("t").alias("n")).collect()
    assert {x.t: x.n for x in found} == {t: expected(t) for t in texts}


def test_nested_ranges(spark):
    r = random.Random(9)
    ranges = [(0, 300_000, "all"), (65_536, 131_071, "block"), (65_536, 131_071, "block"), (5, 4, "inverted"), (-1, 7, "outside"), (400_000, 400_000, "one")]
    for i in range(120):
        start = r.randrange(200_000)
        ranges.append((start, start + r.choice([0, 3, 500, 70_000]), f"r{i}"))
    table = spark.createDataFrame([(a, b, name, "", "0", "", "") for a, b, name in ranges],
                                  "ip_start long, ip_end long, country string, area string, province string, city string, isp string")
    owner = {}
    for a, b, name in sorted((x for x in ranges if 0 <= x[0] <= x[1]), key=lambda x: (x[1] - x[0], -x[0], x[2]), reverse=True):
        owner.update(dict.fromkeys(range(a, b + 1), (a, b, name)))
    runs, before = [], None
    for address in sorted(owner):
        if before is not None and address == before + 1 and owner[address] == owner[before]:
            runs[-1][1] = address
        else:
            runs.append([address, address, owner[address][2]])
        before = address
    found = geo.flatten_ranges(table)
    assert sorted((x.ip_start, x.ip_end, x.country) for x in found.collect()) == [tuple(x) for x in runs]
    assert geo.validate_ranges(found).count() == 0


def test_relabelling_rewrites_changed_days_only(spark, sf0001):
    store = scratch_dir(spark, "relabel-test")
    clean = tables.scan_clean_parquet(spark, tables.table_path(sf0001, "access_clean"))
    regions, regions6 = (tables.read_table(spark, sf0001, t) for t in ("ip_regions", "ip6_regions"))
    files.write_parquet_by_day(clean, store)
    assert relabel.region_relabel_job(spark, store, regions, regions6)
    wanted = clean.select("ip").distinct().collect()
    numbers = {}
    for ip in (x.ip for x in wanted):
        try:
            numbers[ip] = int(ipaddress.IPv6Address(ip)) >> 64 if ":" in ip else None
        except ValueError:
            numbers[ip] = None
    ranges6 = regions6.collect()

    def label6(n):
        hit = next((x for x in ranges6 if n is not None and x.net_start <= n <= x.net_end), None)
        return next((v for v in (hit.province, hit.city, hit.country) if v not in ("0", "")), "未知") if hit else "未知"

    after = tables.scan_clean_parquet(spark, store)
    assert {x.ip: x.city for x in after.where("ip like '%:%'").select("ip", "city").distinct().collect()} == {
        ip: label6(n) for ip, n in numbers.items() if ":" in ip}
    v4 = geo.with_region_label(clean.drop("city"), regions).select(clean.columns).where("ip not like '%:%'")
    assert Counter(map(tuple, after.where("ip not like '%:%'").collect())) == Counter(map(tuple, v4.collect()))

    def stored_files():
        return {os.path.join(at, f) for at, _, names in os.walk(store) for f in names if "day=" in at}

    first = stored_files()
    assert relabel.region_relabel_job(spark, store, regions, regions6) == [] and stored_files() == first
    # A range that only one day's addresses are in gets another label.
    lone = after.groupBy("ip").agg(F.count_distinct("day").alias("n"), F.min("day").alias("day")).where("n = 1").join(
        geo.with_full_region(after.select("ip").distinct(), regions).where("region != ''"), "ip").first()
    number = sum(int(g) << s for g, s in zip(lone.ip.split("."), (24, 16, 8, 0)))
    one = spark.createDataFrame([(number, number, "Here", "0", "Newland", "0", "0")], regions.schema)
    days = relabel.region_relabel_job(spark, store, geo.flatten_ranges(regions.unionByName(one)), regions6)
    assert days == [lone.day]
    assert {f for f in stored_files() if f"day={lone.day}" not in f} == {f for f in first if f"day={lone.day}" not in f}
    assert {x.city for x in tables.scan_clean_parquet(spark, store).where(F.col("ip") == lone.ip).collect()} == {"Newland"}


def test_layers_against_each_other(spark, sf0001):
    lines = tables.read_table(spark, sf0001, "weblog_lines")
    regions = tables.read_table(spark, sf0001, "ip_regions")
    nightly = {x.line_id: (x.cms_type or "", x.cms_id) for x in
               batch_clean.clean_rows(batch_clean.raw_to_clean_outcomes(lines), regions, ["line_id"]).collect()}
    live = {x.line_id: (x.cms_type or "", x.cms_id) for x in
            events.clean_checks(events.parse_mixed_events(lines, regions, keep_cols=["line_id"])).collect()}
    expected = Counter()
    for x in lines.select("line_id", "log_type").collect():
        a, b = nightly.get(x.line_id), live.get(x.line_id)
        name = ("same" if a == b else "content_differs") if a and b else "batch_only" if a else "stream_only" if b else "neither"
        expected[x.log_type, name] += 1
    assert {(x.log_type, x.outcome): x.lines for x in quality.layer_difference_audit(spark, sf0001).collect()} == expected


@pytest.mark.parametrize("running_day", [None, "20240309"])
def test_no_day_mixes_stored_and_streamed_traffic(spark, sf0001, running_day):
    stored = tables.scan_clean_parquet(spark, tables.table_path(sf0001, "access_clean")).toPandas()
    live = realtime.decoded_clean_topic(spark, sf0001).withColumn("day", F.date_format(F.from_utc_timestamp("ts", "+08:00"), "yyyyMMdd")).toPandas()
    day = running_day or stored["day"].max()
    expected = {}
    for layer, rows in (("batch", stored[stored["day"] < day]), ("stream", live[live["day"] >= day])):
        rows = rows[(rows.cms_id > 0) & (rows.cms_type != "")]
        for key, own in rows.groupby(["day", "cms_type", "cms_id"]):
            expected[(*key, layer)] = (len(own), own.ip.nunique(), own.traffic.sum())
    found = realtime.combined_item_traffic(spark, sf0001, running_day).collect()
    assert {(x.day, x.cms_type, x.cms_id, x.layer): (x.hits, x.visitors, x.traffic) for x in found} == expected


def test_region_traffic_of_a_stream(spark, sf0001):
    folder, root = scratch_dir(spark, "region-topic"), scratch_dir(spark, "region-job")
    topic = tables.read_table(spark, sf0001, "clean_topic").orderBy("kafka_ts").coalesce(1)
    topic.write.option("maxRecordsPerFile", 150).parquet(folder)
    stream = topics.read_topic_stream(spark, path=folder, max_files_per_trigger=1)
    cleaner.run_to_end(metrics.start_region_traffic_job(stream, root, trigger={"availableNow": True}))
    decoded = realtime.decoded_clean_topic(spark, sf0001)
    rows = decoded.select(F.date_trunc("minute", "ts").alias("m"), "city", "ip").collect()
    views = Counter((x.m, x.city or "未知") for x in rows)
    visitors = Counter((m, c) for m, c, _ in {(x.m, x.city or "未知", x.ip) for x in rows})
    found = metrics.results(spark, root, ["window_start"]).collect()
    assert {(x.window_start, x.city): (x.pv, x.uv) for x in found} == {k: (n, visitors[k]) for k, n in views.items()}


def test_streams_drop_what_comes_after_its_window_closed(spark):
    """Made-up events in four arrivals, each a run of its own; the third also brings late and repeated ones."""
    folder, root = scratch_dir(spark, "late-topic"), scratch_dir(spark, "late-job")
    schema = "ts timestamp, kafka_partition int, kafka_offset long"
    for i, arrival in enumerate((["10:00:30", "10:05:00"], ["10:05:10"], ["10:00:40", "10:05:20", "10:05:20"], ["10:09:00"])):
        rows = spark.createDataFrame([(f"2024-03-10 {t}", len(set(arrival[: j + 1]))) for j, t in enumerate(arrival)], "t string, n long")
        rows.select(F.to_timestamp("t").alias("ts"), F.lit(0).alias("kafka_partition"), (F.col("n") + 10 * i).alias("kafka_offset")).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder).withWatermark("ts", "5 seconds")
        cleaner.run_to_end(ontime.start_append(ontime.drop_late_events(stream), f"{root}/kept", f"{root}/checkpoint", {"availableNow": True}))
    kept = spark.read.parquet(f"{root}/kept").orderBy("ts").collect()
    assert [x.ts.strftime("%H:%M:%S") for x in kept] == ["10:00:30", "10:05:00", "10:05:10", "10:05:20", "10:09:00"]
