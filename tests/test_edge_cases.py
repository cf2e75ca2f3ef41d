"""Edge cases of the URL, address, time and message rules, one small made-up table each."""

import datetime as dt

import pytest

from accesslens.functions.addresses import is_internal_ip, is_valid_ipv4, mask_ip
from accesslens.functions.text import csv_fields, long_or_zero
from accesslens.functions.timefmt import format_in_zone, parse_nginx_time
from accesslens.functions.urls import classify_url
from accesslens.operators import events

P = "http://www.example.com/"
TWENTY_NINES = "9" * 20

# url, batch (type, id, rejected), stream (type, id)
URL_CASES = [
    (P + "code/1852", ("code", 1852, False), ("code", 1852)),
    (P + "video/5915/0", ("video", 5915, False), ("video", 5915)),
    (P + "learn/85/?src=x", ("learn", 85, False), ("learn", 85)),
    (P + "video/3069?t=1", ("video", 0, False), ("video", 3069)),
    (P + "code/12#top", ("code", 0, False), ("code", 12)),
    (P + "article/4779?from=x", ("article", 4779, False), ("article", 4779)),
    (P + "article/publish", ("article", 0, False), ("article", 0)),
    (P + "article", ("", 0, False), ("article", 0)),
    (P + "video/", ("", 0, False), ("video", 0)),
    (P + "course/list?c=x", ("course", 0, False), ("course", 0)),
    (P + "ceping/4191", ("ceping", 0, False), ("ceping", 0)),
    (P, ("", 0, False), ("", 0)),
    ("http://m.example.com/video/2168", ("", 0, False), ("", 0)),
    ("https://www.example.com/video/1", ("", 0, False), ("", 0)),
    ("http://other.test/?u=" + P + "video/7", ("video", 7, False), ("video", 7)),
    (P + "video/-5", ("video", -5, False), ("video", -5)),
    (P + "video/" + TWENTY_NINES, ("video", 0, False), ("video", 0)),
    (P + "article/" + TWENTY_NINES, ("article", 0, True), ("", 0)),
    ("", ("", 0, False), ("", 0)),
]


def test_url_rules(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in URL_CASES], "url string")
    got = {r.url: (tuple(r.b), tuple(r.s)) for r in df.select(
        "url", classify_url("url", P, "batch").alias("b"), classify_url("url", P, "stream").alias("s")).collect()}
    for url, batch, stream in URL_CASES:
        assert got[url][0] == batch, url
        assert got[url][1][:2] == stream, url


# ip, internal (real-time rule), valid IPv4, masked
IP_CASES = [
    ("10.100.0.1", True, True, "10.100.0.*"),
    ("10.1.1.1", True, True, "10.1.1.*"),
    ("192.168.0.7", True, True, "192.168.0.*"),
    ("172.16.0.1", True, True, "172.16.0.*"),
    ("172.31.9.9", True, True, "172.31.9.*"),
    ("127.0.0.1", True, True, "127.0.0.*"),
    ("0.0.0.0", True, True, "0.0.0.*"),
    ("172.15.0.1", False, True, "172.15.0.*"),
    ("172.32.0.1", False, True, "172.32.0.*"),
    ("127.0.0.2", False, True, "127.0.0.*"),
    ("100.1.1.1", False, True, "100.1.1.*"),
    ("060.001.002.003", False, True, "060.001.002.*"),
    ("300.1.1.1", False, False, "*"),
    ("1.2.3", False, False, "*"),
    ("::1", False, False, "*"),
    ("", True, False, "*"),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(ip,) for ip, *_ in IP_CASES], "ip string")
    got = {r.ip: (r.i, r.v, r.m) for r in df.select(
        "ip", is_internal_ip("ip").alias("i"), is_valid_ipv4("ip").alias("v"), mask_ip("ip").alias("m")).collect()}
    for ip, internal, valid, masked in IP_CASES:
        assert got[ip] == (internal, valid, masked), ip


@pytest.mark.parametrize("raw,expected", [
    ("[10/Mar/2024:08:00:02 +0000]", "2024-03-10 16:00:02"),
    ("[10/Mar/2024:08:00:02 +0800]", "2024-03-10 08:00:02"),
    ("[31/Nov/2024:10:11:12 +0800]", None),
    ("[10/mar/2024:08:00:02 +0800]", None),
    ("[10/Mar/2024:24:00:02 +0800]", None),
    ("[10/Mar/2024:08:00:02 +0800]x", None),
    ("10/Mar/2024:08:00:02 +0800", None),
])
def test_nginx_time_is_strict(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "r string").select(
        format_in_zone(parse_nginx_time("r"), "+08:00").alias("t")).first().t
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("+77", 77), ("-12", -12), (" 54", 0), ("1e3", 0), ("12.5", 0), ("-", 0), ("12kb", 0),
    ("99999999999999999999", 0), ("12\n", 0), ("007", 7),
])
def test_numbers_are_plain_integers(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(long_or_zero("t").alias("n")).first().n
    assert got == expected


def test_csv_split_respects_quotes(spark):
    # Made-up CSV lines: a quoted URL holding commas and quotes, padding, an unclosed quote.
    cases = {
        '"http://x.test/a,b",video,1,2,1.2.3.4,c,5': ["http://x.test/a,b", "video", "1", "2", "1.2.3.4", "c", "5"],
        ' a , b ,c': ["a", "b", "c"],
        '"say ""hi""",x': ['say "hi"', "x"],
        'a,"open,b': ["a", '"open,b'],
        'a,b,': ["a", "b", ""],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.f for r in df.select("v", csv_fields("v").alias("f")).collect()}
    for line, fields in cases.items():
        assert got[line] == fields, line


def _ms(sec):
    return int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp() * 1000) + sec * 1000


def test_message_formats(spark):
    # Made-up topic messages of each format.
    messages = [
        (0, '{"url":"%svideo/7","cmsType":"video","cmsId":"7","traffic":3,"ip":"1.2.3.4","city":"c","time":%d}'
         % (P, _ms(1))),
        (1, '  {"url":"%scode/8","cmsType":"code","cmsId":8,"ip":"1.2.3.5","time":"%d"}\n' % (P, _ms(2))),
        (2, '1.2.3.6 - - [10/Mar/2024:08:00:03 +0800] "GET /x HTTP/1.1" 200 99 "h" "%svideo/9?t=1" b a' % P),
        (3, '2024-03-10 08:00:04\t%slearn/3\t-\t1.2.3.7' % P),
        (4, '"%sarticle/5,x",article,5,10,1.2.3.8,c,%d' % (P, _ms(5))),
        (5, '%svideo/1,,1,1,1.2.3.9,c,%d' % (P, _ms(6))),
        (6, '{"url":"%svideo/1","cmsType":"video","cmsId":1,"ip":"1.2.3.4"}' % P),
        (7, '2024-03-10 08:00:04\t%slearn/3\t12\t192.168.0.7' % P),
        (8, "   "),
    ]
    df = spark.createDataFrame([(o, 0, v) for o, v in messages], "kafka_offset long, kafka_partition int, value string")
    regions = spark.createDataFrame([], "ip_start long, ip_end long, country string, area string, "
                                        "province string, city string, isp string")
    got = {r.kafka_offset: r for r in events.parse_mixed_events(df, regions, prefix=P,
                                                                keep_cols=["kafka_offset"]).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    assert (got[0].format, got[0].cms_id, got[0].traffic) == ("json", 7, 3)
    assert (got[1].format, got[1].cms_type, got[1].traffic, got[1].city) == ("json", "code", 0, None)
    assert (got[2].format, got[2].cms_id, got[2].traffic, got[2].city) == ("nginx", 9, 99, "未知")
    assert (got[3].format, got[3].cms_type, got[3].cms_id, got[3].traffic) == ("tsv", "learn", 3, 0)
    assert (got[4].format, got[4].url, got[4].cms_id) == ("csv", P + "article/5,x", 5)
    assert got[2].ts == dt.datetime(2024, 3, 10, 0, 0, 3)


def test_decoder_defaults_missing_strings_to_empty(spark):
    msgs = [(0, '{"url":"%sx","ip":"1.2.3.4","time":%d}' % (P, _ms(1))),
            (1, '%sa,,0,0,1.2.3.4,c,2024-03-10 08:00:00' % P),
            (2, '%sa,,0,0,1.2.3.4,c,1970-01-01 08:00:00' % P),
            (3, '%sa,,0,0,10.0.0.1,c,%d' % (P, _ms(1)))]
    df = spark.createDataFrame([(o, 0, v) for o, v in msgs], "kafka_offset long, kafka_partition int, value string")
    got = {r.kafka_offset: r for r in events.decode_clean_events(df, keep_cols=["kafka_offset"]).collect()}
    assert sorted(got) == [0, 1]
    assert (got[0].cms_type, got[0].city, got[0].cms_id) == ("", "", 0)
    assert got[1].ts == dt.datetime(2024, 3, 10, 0, 0, 0)


def test_encoded_json_leaves_out_nulls(spark):
    df = spark.createDataFrame([("u", "video", 1, 2, "1.2.3.4", None, dt.datetime(2024, 3, 10, 0, 0, 1))],
                               "url string, cms_type string, cms_id long, traffic long, ip string, city string, "
                               "ts timestamp")
    value = events.encode_events_json(df).first().value
    assert '"city"' not in value and '"cmsId":1' in value and '"time":' in value
    back = events.decode_event_json(spark.createDataFrame([(value,)], "value string")).first()
    assert (back.url, back.cms_id, back.ts) == ("u", 1, dt.datetime(2024, 3, 10, 0, 0, 1))


def test_parsers_survive_any_message(spark):
    """Deliberately broken messages around one good event."""
    from pyspark.sql import functions as F

    from accesslens.functions.text import csv_fields
    from accesslens.functions.timefmt import epoch_millis_to_ts
    from accesslens.operators.events import json_object

    good = '{"url":"u","time":"1"}'
    cases = [good, "{'url':'u'}", good + " and more", good + "," + good, "{", None]
    found = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, v string").select("i", json_object(F.col("v"))["url"].alias("url"))
    assert {r.i: r.url for r in found.collect()} == {0: "u", 1: None, 2: None, 3: None, 4: None, 5: None}
    lines = ['"a,b",' * 50_000, "," * 32_000, '"x,""y""",\x01\x02b, z ']
    fields = [r.f for r in spark.createDataFrame([(v,) for v in lines], "v string").select(csv_fields("v").alias("f")).collect()]
    assert fields[0] == ["a,b"] * 50_000 + [""] and len(fields[1]) == 32_001
    assert fields[2][0] == 'x,"y"'
    times = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (1000,)], "ms long").select(epoch_millis_to_ts("ms").alias("t"))
    assert [r.t is None for r in times.collect()] == [True, True, False]
