"""Exact duplicates: sorted runs of text digests merged in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from accesslens.llm.common import keep_rows, spread_join, staged, with_row_ids

# A white-space run that is not already one plain space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def merge_runs(digests: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per digest, from columns ``digest``, ``doc_id``, ``row``.

    Rows start in ``runs`` runs. In each round ``fan_in`` neighbouring runs
    become one: equal digests meet, and the smallest document id stays with the
    size of its group. Copies of one text thus shrink to ``runs`` rows before
    the last rounds, however many there are. Null ids come after all others;
    among equal ids the first stored row stays.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    level = digests.select(
        F.pmod("row", F.lit(runs)).alias("run"), "digest", first.alias("keep"), F.lit(1).cast("long").alias("size"))
    level = level.groupBy("run", "digest").agg(F.min("keep").alias("keep"), F.sum("size").alias("size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest")
                 .agg(F.min("keep").alias("keep"), F.sum("size").alias("size")))
    return level.select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"),
                        F.col("size").alias("group_size"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every document, the group of equal texts it is in and whether it stays.

    Texts are equal when they are the same after each run of ASCII white space
    became one space; null counts as empty. Returns ``doc_id, keep_id,
    group_size, kept, text_sha256``, a row for each input row. Of repeated rows
    exactly one is kept; a group whose ids are all null has ``keep_id`` null.
    An empty table gives an empty result.
    """
    digests = staged(
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                    F.unhex(F.sha2(normal_text(F.col("text")), 256)).alias("digest")), "text-digests")
    groups = staged(merge_runs(digests).withColumn("rows", F.col("group_size")), "text-groups")
    return spread_join(digests, groups, "digest", "rows").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, columns unchanged."""
    rows, row = with_row_ids(docs, "dedup-input")
    digests = rows.select("doc_id", F.col(row).alias("row"),
                          F.unhex(F.sha2(normal_text(F.col("text")), 256)).alias("digest"))
    return keep_rows(rows, row, merge_runs(digests).select(F.col("keep_row").alias(row)))
