"""Key-value client writer, plain-text log reading and topic folders."""

import glob
import json
import os
import tempfile
import uuid

from accesslens.plans import realtime
from accesslens.sinks import kv, topic
from accesslens.sources import tables, topics
from table_rows import rows


def recording_client_factory(folder):
    """A factory of made-up stand-ins for a key-value client that append every command to a file.

    The class is defined here so that it travels to the executors by value.
    """

    class RecordingClient:
        def __init__(self):
            self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
            self.commands = []

        def pipeline(self):
            return self

        def hset(self, key, field, value):
            self.commands.append(["HSET", key, field, value])

        def zadd(self, key, mapping):
            for member, score in mapping.items():
                self.commands.append(["ZADD", key, member, score])

        def set(self, key, value):
            self.commands.append(["SET", key, value])

        def expire(self, key, seconds):
            self.commands.append(["EXPIRE", key, seconds])

        def delete(self, key):
            self.commands.append(["DEL", key])

        def execute(self):
            with open(self.path, "w") as f:
                for c in self.commands:
                    f.write(json.dumps(c, ensure_ascii=False) + "\n")

    return RecordingClient


def _commands(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p) as f:
            out.extend(json.loads(line) for line in f)
    return out


def test_client_writer_pushes_every_record_with_expiry(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = realtime.serve_hot_content(spark, sf001)
    kv.write_with_client(records, recording_client_factory(folder), "zset")
    cmds = _commands(folder)
    zadds = sorted((c[1], c[2], c[3]) for c in cmds if c[0] == "ZADD")
    assert zadds == rows(records, "key", "member", "score")
    expires = [c for c in cmds if c[0] == "EXPIRE"]
    assert len(expires) == len(zadds) and all(c[2] == 86400 for c in expires)


def test_client_writer_strings_and_hashes(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    online = realtime.serve_online_users(spark, sf001)
    kv.write_with_client(online, recording_client_factory(folder), "string")
    sets = sorted((c[1], c[2]) for c in _commands(folder) if c[0] == "SET")
    assert sets == rows(online, "key", "value")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pv = realtime.serve_pv_uv(spark, sf001)
    kv.write_with_client(pv, recording_client_factory(folder), "hash")
    hsets = sorted((c[1], c[2], c[3]) for c in _commands(folder) if c[0] == "HSET")
    assert hsets == rows(pv, "key", "field", "value")


def test_plain_text_logs_read_one_row_per_line(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up log lines, including an empty line and padding.
    with open(os.path.join(folder, "access.log-20240304"), "w") as f:
        f.write("1.2.3.4 - - line one\n\n  padded  \n云泽省\n")
    got = tables.scan_log_text(spark, folder).collect()
    assert sorted(r.value for r in got) == sorted(["1.2.3.4 - - line one", "", "  padded  ", "云泽省"])
    assert all(r.source_file.endswith("access.log-20240304") for r in got)


def test_topic_folder_publish_and_read_back(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topic"
    msgs = realtime.encode_events_json(spark, sf001).selectExpr("CAST(NULL AS STRING) AS key", "value")
    topic.publish(msgs, folder)
    back = topics.read_topic(spark, folder)
    assert rows(back, "key", "value") == rows(msgs, "key", "value")


def test_client_writer_replaces_whole_keys(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = realtime.serve_hot_content(spark, sf001)
    kv.write_with_client(records, recording_client_factory(folder), "zset", replace_keys=True)
    by_file = {}
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p) as f:
            by_file[p] = [json.loads(line) for line in f]
    dels = [c[1] for cmds in by_file.values() for c in cmds if c[0] == "DEL"]
    assert sorted(dels) == sorted({r.key for r in records.select("key").collect()})
    for cmds in by_file.values():
        seen = set()
        for c in cmds:
            if c[0] == "DEL":
                seen.add(c[1])
            elif c[0] == "ZADD":
                assert c[1] in seen
