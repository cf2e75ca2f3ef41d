"""The real-time layer as a whole, and the messages that its cleaner drops."""

import fcntl
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.operators import events, serving, windows
from accesslens.session import scratch_dir
from accesslens.sinks import kv
from accesslens.sources import tables, topics
from accesslens.streaming import cleaner, metrics


def file_client(path):
    """A client factory for a key-value store that is one JSON file, with redis-py's commands."""

    class Client:
        def __init__(self):
            self.todo = []

        def pipeline(self):
            return Client()

        def mget(self, keys):
            stored = json.load(open(path)) if os.path.exists(path) else {}
            return [stored.get(k) for k in keys]

        def __getattr__(self, command):
            return lambda *args: self.todo.append((command, args))

        def execute(self):
            with open(path + ".lock", "w") as lock:
                fcntl.flock(lock, fcntl.LOCK_EX)
                stored = json.load(open(path)) if os.path.exists(path) else {}
                for command, args in self.todo:
                    if command == "delete":
                        for key in args:
                            stored.pop(key, None)
                    elif command == "hset":
                        stored.setdefault(args[0], {})[args[1]] = args[2]
                    elif command == "zadd":
                        stored.setdefault(args[0], {}).update(args[1])
                    elif command == "set":
                        stored[args[0]] = args[1]
                with open(path + ".new", "w") as out:
                    json.dump(stored, out)
                os.replace(path + ".new", path)

    return Client


def live_content(path):
    return {k: v for k, v in json.load(open(path)).items() if not k.endswith(":written")}


def as_content(records):
    out = {}
    for r in records.collect():
        if r.kind == "string":
            out[r.key] = r.value
        else:
            out.setdefault(r.key, {})[r.field] = r.value
    return out


@pytest.fixture
def raw_topic(spark, sf0001):
    """The raw topic as a folder to be filled, and its messages in two parts."""
    messages = tables.read_table(spark, sf0001, "topic_raw")
    middle = messages.agg(F.percentile_approx(F.unix_micros("kafka_ts"), 0.5)).first()[0]
    return scratch_dir(spark, "live-topic"), messages, [messages.where((F.unix_micros("kafka_ts") > middle) == late) for late in (False, True)]


def test_live_layer_after_a_restart_and_a_replay(spark, sf0001, raw_topic, tmp_path):
    folder, messages, parts = raw_topic
    regions = tables.read_table(spark, sf0001, "ip_regions")
    root, store = scratch_dir(spark, "live-layer"), str(tmp_path / "store.json")
    for part in parts:  # a run, and another one that goes on from its checkpoints
        part.coalesce(2).write.mode("append").parquet(folder)
        found = metrics.run_live_layer(topics.read_topic_stream(spark, path=folder), regions, root, client_factory=file_client(store))

    kept = events.clean_checks(events.parse_mixed_events(messages, regions))
    content = events.select_stream_content(kept)
    hot = windows.hot_content_topn(windows.sliding_content_counts(content))
    expected = [serving.slot_records(r, kind) for r, kind in (
        (serving.pv_uv_records(windows.pv_uv(content, "1 minute")), "hash"),
        (serving.pv_uv_records(windows.pv_uv(content, "5 minutes"), suffix=":5m"), "hash"),
        (serving.hot_content_records(hot, keep=["window_end"]), "zset"),
        (serving.online_records(windows.online_users(kept)), "string"))]
    every = expected[0].union(expected[1]).union(expected[2]).union(expected[3]).drop("slot")
    rows = Counter(map(tuple, every.collect()))
    assert Counter(map(tuple, found.select(every.columns).collect())) == rows
    assert live_content(store) == as_content(every)

    # An earlier batch once more, as after a failure before its commit.
    again = kv.UpsertLog(f"{root}/live/serving", ["slot"]).state(spark)
    kv.write_slots(again.withColumn("value", F.lit(-1).cast("bigint")), file_client(store), 0)
    assert live_content(store) == as_content(every)


def test_a_type_that_left_the_top_loses_its_set(spark, tmp_path):
    store = file_client(str(tmp_path / "store.json"))

    def records(*rows):
        return spark.createDataFrame([("w1", k, "zset", f, v, 60) for k, f, v in rows],
                                     "slot string, key string, kind string, field string, value long, ttl_seconds long")

    kv.write_slots(records(("top:video", "1", 5), ("top:code", "2", 4)), store, 0)
    kv.write_slots(records(("top:video", "3", 9)), store, 1)
    kv.write_slots(records(("top:code", "2", 4)), store, 0)  # an older batch
    assert live_content(str(tmp_path / "store.json")) == {"top:video": {"3": 9}}


def test_every_message_is_published_or_kept_aside(spark, sf0001, odd, raw_topic):
    folder, messages, _ = raw_topic
    # Made-up junk, also with control characters, blanks and a very long text.
    junk = [None, "", " \t\n", "\x00\x01", "{", "{}", "null", '{"url": 1}', '"', ",,,,,,", "a\tb\tc\td", "x" * 300_000, "a - - [x] HTTP/ ",
            " {\"url\":\"http://x/\",\"ip\":\"8.8.8.8\",\"time\":5}\r\n", "u,video,1,2,8.8.8.8,c,99999999999999999999", "u,,1,2,8.8.8.8,c,5"]
    made = spark.createDataFrame([(i, 77, v) for i, v in enumerate(junk)], "kafka_offset long, kafka_partition int, value string")
    every = (messages.unionByName(tables.read_table(spark, odd, "topic_raw").withColumn("kafka_partition", F.col("kafka_partition") + 100))
             .unionByName(made, allowMissingColumns=True))
    every.write.parquet(folder)
    regions, root = tables.read_table(spark, sf0001, "ip_regions"), scratch_dir(spark, "dead-letters")
    for start in (lambda s: cleaner.start_stream_clean_job(s, regions, f"{root}/a", clean_topic_path=f"{root}/clean", trigger={"availableNow": True}),
                  lambda s: cleaner.start_dead_letter_job(s, f"{root}/b", f"{root}/dead", trigger={"availableNow": True})):
        for _ in range(2):  # the second run finds nothing new
            cleaner.run_to_end(start(topics.read_topic_stream(spark, path=folder, max_files_per_trigger=3)))
    place = ["kafka_partition", "kafka_offset"]
    published, dead = spark.read.parquet(f"{root}/clean"), spark.read.parquet(f"{root}/dead")
    assert dead.where("reason is null or reason = ''").count() == 0
    assert Counter(map(tuple, published.select(place).union(dead.select(place)).collect())) == Counter(map(tuple, every.select(place).collect()))
    unchanged = every.join(published, place, "left_anti").select(*place, "msg_key", "value")
    assert Counter(map(tuple, dead.select(*place, "key", "value").collect())) == Counter(map(tuple, unchanged.collect()))
    reasons = {r.kafka_offset: r.reason for r in dead.where("kafka_partition = 77").collect()}
    assert 13 not in reasons and reasons[1] == "blank" and reasons[4] == "broken_json" and reasons[15] == "missing_type"
