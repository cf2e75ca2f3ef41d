"""Stores for the daily reports.

* A day-partitioned Parquet report store (one table of all six reports).
  Replacing days is idempotent: the new rows of the chosen days overwrite
  those days' folders (dynamic partition overwrite), and a chosen day whose
  new result is empty is overwritten with an empty result, so its stale rows
  disappear too.  Days that were not chosen are never touched.
* Six relational tables, one per report, as the serving database keeps
  them: appended through JDBC in batched transactions, or as six Parquet
  tables.  Only ``city_video_hits`` stores its rank.  Write errors propagate.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schemas import REPORT_COLUMNS, REPORT_SCHEMA

# Columns each report table stores.
REPORT_TABLE_COLUMNS = {
    "video_hits": ["day", "cms_id", "times"],
    "article_hits": ["day", "cms_id", "times"],
    "code_hits": ["day", "cms_id", "times"],
    "video_traffic": ["day", "cms_id", "times"],
    "ip_hits": ["day", "ip", "times"],
    "city_video_hits": ["day", "cms_id", "city", "times", "times_rank"],
}


def read_report_store(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned report store, day as text."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def replace_report_days(spark: SparkSession, path: str, new_rows: DataFrame, days: Iterable[str]) -> None:
    """Make the store hold exactly ``new_rows`` for each chosen day, other days unchanged.

    ``days`` is the (short) list of recomputed day keys.  New rows outside
    those days are not written.
    """
    days = sorted(set(days))
    if not days:
        return
    rows = new_rows.select(*REPORT_COLUMNS).where(F.col("day").isin(days))
    present = {r["day"] for r in rows.select("day").distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    empty = spark.createDataFrame([], REPORT_SCHEMA).drop("day")
    for day in days:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")


def _table_rows(reports: DataFrame, report: str) -> DataFrame:
    return reports.where(F.col("report") == report).select(*REPORT_TABLE_COLUMNS[report])


def _as_report_rows(df: DataFrame, report: str) -> DataFrame:
    cols = REPORT_TABLE_COLUMNS[report]
    fields = {f.name: f.dataType for f in REPORT_SCHEMA.fields}
    return df.select(
        F.lit(report).alias("report"),
        *[(F.col(c) if c in cols else F.lit(None)).cast(fields[c]).alias(c) for c in REPORT_COLUMNS[1:]])


def write_report_tables(reports: DataFrame, base_path: str) -> None:
    """Append each report's rows to its own Parquet table ``{base_path}/{report}``."""
    for report in REPORT_TABLE_COLUMNS:
        _table_rows(reports, report).write.mode("append").parquet(f"{base_path.rstrip('/')}/{report}")


def read_report_tables(spark: SparkSession, base_path: str) -> DataFrame:
    """The six Parquet report tables read back as one set of report rows."""
    out = None
    for report in REPORT_TABLE_COLUMNS:
        part = _as_report_rows(spark.read.parquet(f"{base_path.rstrip('/')}/{report}"), report)
        out = part if out is None else out.unionByName(part)
    return out


def write_report_tables_jdbc(reports: DataFrame, url: str, properties: dict,
                             table_prefix: str = "day_", batch_size: int = 1000) -> None:
    """Append each report to table ``{table_prefix}{report}`` over JDBC.

    Each task writes its partition in batched statements inside one
    transaction; any database error fails the job.
    """
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    props.setdefault("isolationLevel", "READ_COMMITTED")
    for report in REPORT_TABLE_COLUMNS:
        _table_rows(reports, report).write.jdbc(url, f"{table_prefix}{report}", mode="append",
                                                properties=props)


def read_report_tables_jdbc(spark: SparkSession, url: str, properties: dict,
                            table_prefix: str = "day_") -> DataFrame:
    """The six JDBC report tables read back as one set of report rows."""
    out = None
    for report in REPORT_TABLE_COLUMNS:
        part = _as_report_rows(spark.read.jdbc(url, f"{table_prefix}{report}", properties=properties), report)
        out = part if out is None else out.unionByName(part)
    return out


def delete_days_jdbc(spark: SparkSession, url: str, properties: dict, days: Iterable[str],
                     table_prefix: str = "day_") -> None:
    """Delete the chosen days from the six JDBC tables in one transaction (parameterised)."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in properties.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        for report in REPORT_TABLE_COLUMNS:
            stmt = conn.prepareStatement(f"DELETE FROM {table_prefix}{report} WHERE day = ?")
            try:
                for day in days:
                    stmt.setString(1, day)
                    stmt.addBatch()
                stmt.executeBatch()
            finally:
                stmt.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
