"""Key-value serving: records, a replayable upsert log, and a client writer.

Serving records are plain rows ``(key, field, value, ttl_seconds)`` for hashes,
``(key, member, score, ttl_seconds)`` for sorted sets and ``(key, value,
ttl_seconds)`` for strings.  Two destinations:

* ``UpsertLog``: an append-only log of record batches in a shared folder.
  Each batch is written under its batch id (a replayed batch overwrites its
  own folder, never doubling).  The rows a batch writes for a key group
  replace every earlier row of that group, so a group may hold one record
  (a hash field) or many (a window's whole leaderboard).  The state is
  computed with a window partitioned by the group, a distributed step.
* ``write_with_client``: pushes records to a live store through a client
  made once per partition (for example a Redis client with a pipeline).
* ``write_slots``: the same for streams. The live store remembers which batch
  wrote a slot and under which keys.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class UpsertLog:
    """Folder-backed store: append batches, read the latest batch's rows per key group."""

    def __init__(self, path: str, key_cols: Sequence[str]):
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Write one batch of upserts; writing the same batch id again replaces it."""
        (records.withColumn("_seq", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id):012d}"))

    def state(self, spark: SparkSession) -> DataFrame:
        """Final state: for each key group, the rows of the latest batch that wrote it."""
        log = spark.read.parquet(self.path)
        value_cols = [c for c in log.columns if c not in self.key_cols and c not in ("_seq", "batch")]
        latest = F.max("_seq").over(Window.partitionBy(*self.key_cols))
        return (log.withColumn("_latest", latest).where(F.col("_seq") == F.col("_latest"))
                .select(*self.key_cols, *value_cols))


#: Commands that are sent to a live store in one go.
SENT_AT_ONCE = 1000


def write_with_client(records: DataFrame, client_factory: Callable[[], object], kind: str,
                      replace_keys: bool = False) -> None:
    """Upsert records into a live store, one client per partition, a thousand records at a time.

    ``client_factory`` builds a client with the redis-py interface
    (``pipeline()``, ``hset``, ``zadd``, ``set``, ``expire``, ``delete``); it
    runs on the executors.  ``kind`` is 'hash', 'zset' or 'string'.  With
    ``replace_keys`` every key's records are brought into one partition and
    the key is deleted once before they are written, so members that left a
    recomputed leaderboard disappear.
    """
    if kind not in ("hash", "zset", "string"):
        raise ValueError(f"unknown record kind {kind!r}")
    if replace_keys:
        records = records.repartition("key")

    def push(rows):
        client = client_factory()
        pipe = client.pipeline()
        cleared = set()
        for i, r in enumerate(rows, 1):
            if replace_keys and r["key"] not in cleared:
                pipe.delete(r["key"])
                cleared.add(r["key"])
            if kind == "hash":
                pipe.hset(r["key"], r["field"], r["value"])
            elif kind == "zset":
                pipe.zadd(r["key"], {r["member"]: r["score"]})
            else:
                pipe.set(r["key"], r["value"])
            pipe.expire(r["key"], int(r["ttl_seconds"]))
            if i % SENT_AT_ONCE == 0:
                pipe.execute()
        pipe.execute()

    records.foreachPartition(push)


def write_slots(records: DataFrame, client_factory: Callable[[], object], batch_id: int) -> None:
    """Put a batch's slot records (``serving.slot_records``) into a live store.

    Beside each slot the store keeps a note ``{slot}:written`` with the batch that
    wrote it and its keys. A batch that is not newer than the note changes nothing,
    so replays are harmless; a newer one deletes all the slot's earlier keys first,
    so a leaderboard that is gone does not linger. Slots go out in transactions of
    many, each slot whole. The client needs ``mget`` and a transactional
    ``pipeline()``, as a redis-py client has. The notes expire with the records.
    """

    def push(rows: Iterator) -> None:
        client = client_factory()
        slots = ((slot, list(own)) for slot, own in groupby(rows, lambda r: r["slot"]))
        while some := list(islice(slots, SENT_AT_ONCE)):
            notes = client.mget([f"{slot}:written" for slot, _ in some])
            pipe = client.pipeline()
            for (slot, own), note in zip(some, notes):
                earlier = json.loads(note) if note else {"batch": -1, "keys": []}
                if earlier["batch"] >= batch_id:
                    continue
                keys = sorted({r["key"] for r in own})
                pipe.delete(*sorted({*keys, *earlier["keys"]}))
                for r in own:
                    if r["kind"] == "hash":
                        pipe.hset(r["key"], r["field"], r["value"])
                    elif r["kind"] == "zset":
                        pipe.zadd(r["key"], {r["field"]: r["value"]})
                    else:
                        pipe.set(r["key"], r["value"])
                for key in keys:
                    pipe.expire(key, int(own[0]["ttl_seconds"]))
                pipe.set(f"{slot}:written", json.dumps({"batch": batch_id, "keys": keys}))
                pipe.expire(f"{slot}:written", int(own[0]["ttl_seconds"]))
            pipe.execute()

    records.repartition("slot").sortWithinPartitions("slot").foreachPartition(push)
