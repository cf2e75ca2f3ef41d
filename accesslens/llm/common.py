"""Helpers shared by the corpus operations: staging, column names, salted joins."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from accesslens.session import scratch_dir

#: A key is hot if it has more than one part in so many of all rows.
HOT_PART = 1000
#: Row numbers that are sent to all tasks at most.
SENT_ROWS = 1_000_000


def read_documents(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    """A corpus table of a warehouse folder."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back.

    Later steps then start from files that survive a lost executor, instead of
    computing the table again for each use.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """Hand texts to Python in batches of few bytes from now on.

    Each running task holds a batch several times over, in Spark and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def release_memory() -> None:
    """Give memory that is no longer in use back to the system.

    Spark keeps its Python workers for later tasks, and allocators keep what was
    freed. Idle workers would so take memory from the running ones.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def free_name(taken: Iterable[str], base: str) -> str:
    """A column name that clashes with none of ``taken`` (case does not count)."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base += "_"
    return base


def with_row_ids(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Stage a table with a unique row number; returns it and that column's name.

    Document ids may be null or repeated, so steps that keep or drop single rows
    use this number. It is stored with the rows and so never changes.
    """
    row = free_name(docs.columns, "row_id")
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def keep_rows(rows: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows of a ``with_row_ids`` table whose numbers are in ``kept``, without the number.

    Only the numbers are shuffled to find the rows that go. If those are few
    enough to be sent to all tasks, the texts stay where they lie.
    """
    gone = staged(rows.select(row).join(kept, row, "left_anti"), "dropped-rows")
    return rows.join(F.broadcast(gone) if gone.count() <= SENT_ROWS else gone, row, "left_anti").drop(row)


def spread_join(large: DataFrame, small: DataFrame, key: str, rows: str) -> DataFrame:
    """Left join with a table that has one row per key, safe for hot keys.

    Column ``rows`` of ``small`` tells how many rows of ``large`` have the key; it
    is not in the result. Keys with more than a thousandth of all rows, of which
    there are fewer than a thousand, are joined by broadcast where the rows lie.
    The others go through a shuffle, in which no key is large.
    """
    most = large.count() // HOT_PART + 1
    hot = free_name([*large.columns, *small.columns], "hot")
    first = large.join(F.broadcast(small.where(F.col(rows) > most).drop(rows).withColumn(hot, F.lit(True))), key, "left")
    rest = first.where(F.col(hot).isNull()).select(large.columns)
    return (first.where(hot).drop(hot)
            .unionByName(rest.join(small.where(F.col(rows) <= most).drop(rows), key, "left")))
