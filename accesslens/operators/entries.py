"""Log entries that run over several lines, such as stack traces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import scratch_dir

#: A line that begins with a date opens an entry.
ENTRY_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def join_entries(lines: DataFrame, file: str = "file_name", order: Sequence[str] = ("line_no",), text: str = "value",
                 opens: str = ENTRY_START) -> DataFrame:
    """One row per entry: ``file``, ``entry_no`` (from 1, in file order), ``line_count``, ``entry``.

    A line that matches ``opens`` starts an entry, every other line continues the
    one before it, and lines ahead of a file's first start form one entry. Lines
    are joined by line feeds and otherwise unchanged; null counts as empty.

    Files may be larger than a task can hold. All lines are therefore sorted into
    slices of similar size, wherever files begin and end. A slice only needs to
    know how many entries its file had before, which is a sum over one row per
    file and slice; only the lines of one entry ever come together.
    """
    spark = lines.sparkSession
    path = scratch_dir(spark, "sorted-lines")
    body = F.coalesce(F.col(text), F.lit(""))
    # Numbers given in sorted order: the slice in the upper bits, the place in it below.
    (lines.select(F.col(file).alias("file"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)], body.alias("text"))
     .repartitionByRange("file", *[f"order{i}" for i in range(len(order))])
     .sortWithinPartitions("file", *[f"order{i}" for i in range(len(order))])
     .select("file", "text", F.monotonically_increasing_id().alias("place"))
     .write.parquet(path))
    placed = spark.read.schema("file string, text string, place bigint").parquet(path).select(
        "*", F.shiftright("place", 33).alias("slice"), F.col("text").rlike(opens).cast("int").alias("starts"))

    by_slice = Window.partitionBy("file").orderBy("slice")
    heads = placed.groupBy("file", "slice").agg(F.sum("starts").alias("n"), F.min_by("starts", "place").alias("first"))
    earlier = F.coalesce(F.sum("n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    headless = 1 - F.first("first").over(by_slice)  # lines ahead of the first start are entry 1
    heads = heads.select(F.col("file").alias("of_file"), F.col("slice").alias("of_slice"), (earlier + headless).alias("before"))

    so_far = F.sum("starts").over(Window.partitionBy("slice", "file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    numbered = (placed.withColumn("so_far", so_far)
                .join(heads, (F.col("slice") == F.col("of_slice")) & F.col("file").eqNullSafe(F.col("of_file")))
                .select("file", (F.col("before") + F.col("so_far")).alias("entry_no"), "place", "text"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "text")))
    return (numbered.groupBy("file", "entry_no").agg(F.count("*").alias("line_count"), in_order.alias("lines"))
            .select(F.col("file").alias(file), "entry_no", "line_count", F.array_join("lines.text", "\n").alias("entry")))
