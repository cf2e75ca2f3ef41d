"""File sinks: extracted-log text, and the cleaned table as CSV or Parquet by day.

Day-partitioned writes use dynamic partition overwrite: a run replaces the
folders of the days it writes and leaves every other day as it was, so a
rerun of one day is idempotent and never touches the rest of the table.
Rows are rebalanced by day first, so the number of files follows a day's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA

# CSV dialect of the cleaned-table files: RFC-4180 quoting (fields holding a
# comma, quote or line break are quoted; quotes are doubled), surrounding
# spaces kept, an empty string written as "" and a null as nothing.
CSV_WRITE_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Reading that dialect back: records may span lines; only an unquoted empty
# field is null.
CSV_READ_OPTIONS = {
    "header": "false", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0001",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# A file with records over several lines is read by one task, so files stay small.
CSV_FILE_ROWS = 2_000_000


def write_extracted_tsv(extracted: DataFrame, path: str) -> None:
    """Write ``time TAB url TAB traffic TAB ip`` lines, replacing the output folder."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                               ("time", "url", "traffic", "ip")])
    extracted.select(line.alias("value")).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line."""
    return spark.read.text(path)


def by_day(clean: DataFrame) -> DataFrame:
    """Rows brought together by day for writing.

    Small days then get one file, however many tasks produced them, and large
    ones are split by size.
    """
    return clean.hint("rebalance", "day")


def write_csv_by_day(clean: DataFrame, path: str) -> None:
    """Cleaned rows as header-less CSV, one folder per day; only the days written are replaced."""
    (by_day(clean.select(*CLEAN_COLUMNS)).write.option("maxRecordsPerFile", CSV_FILE_ROWS)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS).partitionBy("day").csv(path))


def read_parquet_by_day(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame:
    """The day-partitioned Parquet table with its fixed schema plus ``extra`` columns."""
    fields = [T.StructField(c, T.LongType()) for c in (extra or [])] + list(CLEAN_SCHEMA.fields)
    return spark.read.schema(T.StructType(fields)).parquet(path).select(*(extra or []), *CLEAN_COLUMNS)


def read_csv_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read the day-partitioned CSV back with the fixed schema, day as text."""
    return (spark.read.schema(CLEAN_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
            .select(*CLEAN_COLUMNS))


def write_parquet_by_day(clean: DataFrame, path: str, compression: str = "zstd",
                         extra: list[str] | None = None) -> None:
    """Cleaned rows as compressed Parquet, one folder per day; only the days written are replaced.

    ``extra`` columns (such as the source ``line_id``) are stored beside the
    eight table columns; readers with the fixed schema ignore them.
    """
    (by_day(clean.select(*(extra or []), *CLEAN_COLUMNS)).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy("day").parquet(path))


def replace_parquet_days(clean: DataFrame, path: str, days: list[str]) -> None:
    """Make the day-partitioned table hold exactly ``clean`` for each of ``days``.

    A day without rows left is overwritten with an empty result.
    """
    left = {r["day"] for r in clean.select("day").distinct().collect()}
    write_parquet_by_day(clean, path)
    nothing = clean.sparkSession.createDataFrame([], CLEAN_SCHEMA).drop("day")
    for day in set(days) - left:
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Rejected lines with their reason, replacing the folder of this run's rejects."""
    rejects.write.mode("overwrite").parquet(path)
