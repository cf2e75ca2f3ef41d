"""Approximate nearest neighbours by a permutation index.

Every vector is represented by the order in which it sees the same few pivots:
near vectors see them in nearly the same order. An inverted file holds, for each
pivot, the place that it takes with every vector. A query adds up by how much
the places differ from its own (the footrule distance), and only the vectors
that differ least are compared with it in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from accesslens.llm.common import staged
from accesslens.session import scratch_dir

#: The index is fitted on so many vectors at most, all of them pivots; their places fit in a byte.
PIVOTS = 128
#: Of every stretch of the index, such a part is compared in full, and so many vectors at least.
COMPARED, LEAST_COMPARED = 0.25, 1000
#: Queries that are answered in one pass over the index, and vectors of the index that a task reads.
QUERY_BLOCK, TASK_ROWS = 16_384, 32_768
INDEX = "row_id long, vec_id long, vector array<double>, places binary"
FOUND = "query_row long, query_id long, vec_id long, score double"


def matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors of a column, all equally long, as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def seen_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of each pivot when sorted by distance from each vector."""
    distances = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    order = np.argsort(distances, axis=1, kind="stable")
    places = np.empty(order.shape, np.uint8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.uint8)[None], axis=1)
    return places


def usable(vectors: DataFrame) -> DataFrame:
    """Rows ``vec_id, vector`` that can be compared: with an id, finite, not zero, and of the usual length."""
    v = F.col("embedding").cast("array<double>")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = vectors.where(F.col("vec_id").isNotNull() & ~odd & F.exists(v, lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return found.where(F.size("vector") == (usual["n"] if usual else 0))


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of a table with columns ``vec_id`` and ``embedding``, stored in the shared folder.

    Vectors that are null or zero or hold a null or non-finite component take no
    part, nor do rows without an id or of another length than most. Pivots are
    distinct vectors from a sample that depends on ids and vectors alone.
    """
    good = usable(vectors)
    sample = good.orderBy(F.xxhash64("vec_id", "vector"), "vec_id").limit(8 * PIVOTS).collect()
    pivots = np.array(list(dict.fromkeys(tuple(r["vector"]) for r in sample))[:PIVOTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = seen_order(matrix(batch.column("vector")), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([p.tobytes() for p in places], pa.binary())],
                                                 names=["row_id", "vec_id", "vector", "places"])

    return staged(good.select(F.monotonically_increasing_id().alias("row_id"), "vec_id", "vector").mapInArrow(run, INDEX),
                  "permutation-index")


class Nearest:
    """The nearest vectors found so far for each of a block of queries."""

    def __init__(self, queries: pa.Table, k: int):
        self.rows, self.vectors = queries["row_id"].to_numpy(), matrix(queries["vector"].combine_chunks())
        self.places = np.frombuffer(b"".join(queries["places"].to_pylist()), np.uint8).reshape(len(self.rows), -1)
        self.scores = np.full((len(self.rows), k), np.inf)
        self.ids = np.zeros((len(self.rows), k), np.int64)

    def look_through(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, places: np.ndarray) -> None:
        """Search a stretch of the index whose vectors are in order of their ids."""
        files = np.ascontiguousarray(places.T)  # the inverted file of each pivot
        compared = max(LEAST_COMPARED, int(COMPARED * len(ids))) + 1
        k = self.scores.shape[1]
        for q, (row, vector, own) in enumerate(zip(self.rows, self.vectors, self.places)):
            at = np.arange(len(ids))
            if compared < len(ids):
                footrule = (np.maximum(files, own[:, None]) - np.minimum(files, own[:, None])).sum(0, dtype=np.int64)
                at = np.argpartition(footrule * len(ids) + at, compared)[:compared]  # the smaller id first in a tie
            at = at[rows[at] != row]
            distance = np.sqrt(((vectors[at] - vector) ** 2).sum(1))
            scores, names = np.append(self.scores[q], distance), np.append(self.ids[q], ids[at])
            near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
            best = near[np.lexsort((names[near], scores[near]))[:k]]
            self.scores[q], self.ids[q] = scores[best], names[best]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, vec_id, score``.

    ``queries`` are rows of the index; a row is no neighbour of its own, but its
    copies are. ``score`` is the Euclidean distance of the vectors as stored,
    and the smaller ``vec_id`` comes first in a tie. If there are fewer than
    ``k`` other vectors, all are returned. Queries are answered in blocks of
    bounded size, each in one pass over the index; every task keeps only the
    nearest vectors of its own stretches.
    """
    spark, path = index.sparkSession, scratch_dir(index.sparkSession, "neighbours")
    blocks = queries.count() // QUERY_BLOCK * 2 + 1
    tasks = max(spark.sparkContext.defaultParallelism, index.count() // TASK_ROWS + 1)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == block).select("row_id", "vec_id", "vector", "places").toArrow()

        def run(batches: Iterator[pa.RecordBatch], asked: pa.Table = asked) -> Iterator[pa.RecordBatch]:
            nearest = Nearest(asked, k) if asked.num_rows else None
            for batch in batches:
                if nearest and batch.num_rows:
                    batch = batch.sort_by("vec_id")
                    places = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    nearest.look_through(batch.column("row_id").to_numpy(), batch.column("vec_id").to_numpy(),
                                         matrix(batch.column("vector")), places)
            if nearest:
                q, i = np.nonzero(np.isfinite(nearest.scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nearest.rows[q]), asked["vec_id"].combine_chunks().take(pa.array(q)),
                     pa.array(nearest.ids[q, i]), pa.array(nearest.scores[q, i])],
                    names=["query_row", "query_id", "vec_id", "score"])

        index.coalesce(tasks).mapInArrow(run, FOUND).write.mode("append").parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy("score", "vec_id"))
    found = spark.read.schema(FOUND).parquet(path).withColumn("rank", rank)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
