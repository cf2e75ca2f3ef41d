"""Importance resampling: draw the documents whose words are most like a target corpus.

Words and short runs of words are counted in a fixed number of hash buckets, once
for all documents and once for the target. A document weighs as much as its runs
are more frequent in the target than in the documents; with Gumbel noise added to
the weights, the highest scores are a random draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from accesslens.llm.common import free_name, staged, with_row_ids

N_BUCKETS = 10_000
#: Words in the longest run that is a feature.
LONGEST_RUN = 2
#: Bytes of a text that are split at once.
SEGMENT = 1 << 20
#: Runs counted apart before they are added up by bucket.
KEPT_RUNS = 1_000_000
#: Lower-cases A-Z and keeps digits, a-z and all bytes of other characters; the rest separates words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def runs(text: bytes) -> Iterator[tuple[int, list[int]]]:
    """CRC-32 of every run of words in a text, in lists, with the words in each run.

    The checksum of a run goes on from that of the run without its last word. A
    long text is split piece by piece; the last words of a piece are carried over.
    """
    plain, start, carried = text.translate(PLAIN), 0, []
    while start < len(plain):
        end = plain.find(b" ", start + SEGMENT)
        end = end if end >= 0 else len(plain)
        words = carried + plain[start:end].split()
        following = [b" " + w for w in words]
        found = list(map(crc32, words))
        for length in range(1, LONGEST_RUN + 1):
            yield length, found[max(0, len(carried) - length + 1):]
            found = list(map(crc32, following[length:], found))
        start, carried = end, words[len(words) - LONGEST_RUN + 1:] if len(words) >= LONGEST_RUN else words


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(N_BUCKETS, np.int64), Counter()

        def add_up() -> None:
            np.add.at(total, np.fromiter(seen.keys(), np.int64, len(seen)) % N_BUCKETS, np.fromiter(seen.values(), np.int64, len(seen)))
            seen.clear()

        for batch in batches:
            for text in batch.column(0):
                for _, found in runs(text.as_py() or b""):
                    seen.update(found)
                    if len(seen) > KEPT_RUNS:
                        add_up()
        add_up()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(N_BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(int)] = found["n"]
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of a bucket's share is higher in the target, rounded down."""
    all_docs, all_target = float(docs.sum() + N_BUCKETS), float(target.sum() + N_BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_docs / ((s + 1.0) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def noise(name: str) -> int:
    """Thousandths of Gumbel noise that belong to a name, rounded down."""
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scored(docs: DataFrame, row: str, target: DataFrame, seed: int) -> DataFrame:
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def weigh(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
        found = []
        for text, name in zip(texts, names):
            words = features = gain = 0
            for length, part in runs(bytes(text) if text is not None else b""):
                words += len(part) * (length == 1)
                features += len(part)
                gain += int(gains[np.array(part, np.int64) % N_BUCKETS].sum())
            weight = gain // features if features else 0
            found.append((words, features, weight, weight + noise(f"{seed}:{name or ''}")))
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight", "score"])

    scores = weigh(F.col("text").cast("binary"), F.col("doc_id").cast("string"))
    return docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), scores.alias("s")).select("row", "doc_id", "s.*")


def _ranked(docs: DataFrame, row: str, target: DataFrame, percent: int, least_words: int, seed: int) -> DataFrame:
    scored = staged(_scored(docs, row, target, seed), "scores").withColumn("open", F.col("n_words") >= least_words)
    drawn = scored.where("open").count() * percent // 100
    order = [F.desc("open"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    # Sorted over all tasks, a row's number tells its task and its place there.
    placed = staged(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranks")
    task = F.shiftright("place", 33)
    before, total = {}, 0
    for found in placed.groupBy(task.alias("task")).count().orderBy("task").collect():  # a row for each task
        before[found["task"]], total = total, total + found["count"]
    offsets = docs.sparkSession.createDataFrame(list(before.items()), "task long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return placed.join(F.broadcast(offsets), task == F.col("task")).select(
        "row", "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """What every document weighs, and its rank in the draw: ``doc_id, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn, rounded down; the others have no rank. Both tables need a column
    ``text``; the documents also need ``doc_id``, on which the noise depends. Null
    texts have no words and weigh 0; a null id counts as an empty one and comes
    last in a tie. Repeated rows are counted, ranked and drawn one by one. An
    empty table gives an empty result, and against an empty target all runs are
    equally rare.
    """
    row = free_name(docs.columns, "row_id")
    return _ranked(docs.withColumn(row, F.monotonically_increasing_id()), row, target, percent, least_words, seed).drop("row")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """The drawn documents, with all their columns; see ``rank_documents``."""
    kept, row = with_row_ids(docs, "documents")
    ranked = _ranked(kept, row, target, percent, least_words, seed).where("rank is not null")
    return kept.join(ranked.select(F.col("row").alias(row)), row, "left_semi").select(docs.columns)
