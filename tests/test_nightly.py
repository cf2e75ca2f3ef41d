"""Nightly jobs and their stores: accounting, round trips and idempotent reruns."""

import tempfile

from pyspark.sql import functions as F

from accesslens.operators import batch_clean
from accesslens.plans import columns, nightly
from accesslens.schemas import CLEAN_COLUMNS, REPORT_SCHEMA
from accesslens.sinks import files, report_store
from accesslens.sinks.kv import UpsertLog
from accesslens.sources import tables
from table_rows import pandas_table, rows


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_raw_line_is_kept_filtered_or_rejected(spark, warehouse):
    outcomes, clean = nightly.raw_to_clean_rows(spark, warehouse)
    counts = {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    total = pandas_table(warehouse, "weblog_lines").shape[0]
    assert sum(counts.values()) == total
    assert clean.count() == counts.get("kept", 0)
    rejects = nightly.split_rejects(spark, warehouse)
    assert rejects.count() == total - counts.get("kept", 0) - counts.get("filtered", 0)
    assert set(r.reason for r in rejects.select("reason").distinct().collect()) <= {
        "short_line", "bad_traffic", "bad_article_id"}
    per_file = nightly.reject_counts(spark, warehouse).agg(F.sum("lines")).first()[0] or 0
    assert per_file == rejects.count()


def test_raw_to_clean_equals_clean_of_extracted(spark, warehouse):
    """One pass from raw lines gives the rows step 2 gives on step 1's output.

    Lines whose fields do not survive tab encoding (an empty last field, or a
    tab inside a field) are left out of the comparison.
    """
    extracted = columns.extract_access_fields(spark, warehouse).where(
        (F.col("ip") != "") & ~F.col("url").contains("\t") & ~F.col("ip").contains("\t"))
    as_tsv = extracted.select("line_id", F.concat_ws("\t", "time", "url", "traffic", "ip").alias("value"))
    regions = tables.read_table(spark, warehouse, "ip_regions")
    two_steps = batch_clean.clean_access_table(as_tsv, regions, keep=["line_id"])
    _, one_pass = nightly.raw_to_clean_rows(spark, warehouse)
    one_pass = one_pass.join(extracted.select("line_id"), "line_id", "left_semi")
    assert rows(one_pass) == rows(two_steps.select(*one_pass.columns))


def test_batch_clean_job_writes_parquet_and_csv_that_read_back(spark, sf001):
    out = fresh()
    returned = nightly.batch_clean_job(spark, sf001, out_dir=out)
    expected = rows(returned.select(*CLEAN_COLUMNS))
    assert rows(tables.scan_clean_parquet(spark, f"{out}/parquet")) == expected
    assert rows(files.read_csv_by_day(spark, f"{out}/csv")) == expected
    rejected = spark.read.parquet(f"{out}/rejects").count()
    assert rejected + returned.count() == pandas_table(sf001, "extracted_tsv").shape[0]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks, empty text and padding.
    made_up = [
        ('http://x.test/a,"b"\nc', "video", 1, 2, "1.2.3.4", "云泽省", "2024-03-04 00:00:01", "20240304"),
        ("", "", 0, -5, " 5.6.7.8 ", "未知", "2024-03-04 00:00:02", "20240304"),
        ("x", "code", 3, 0, "", "a,b", "1970-01-01 08:00:00", "19700101"),
    ]
    df = spark.createDataFrame(made_up, ",".join(f"{c} {t}" for c, t in zip(
        CLEAN_COLUMNS, ["string", "string", "bigint", "bigint", "string", "string", "string", "string"])))
    out = fresh()
    files.write_csv_by_day(df, out)
    assert rows(files.read_csv_by_day(spark, out)) == rows(df)


def test_parquet_by_day_replaces_only_days_written(spark):
    cols = ",".join(f"{c} string" if c not in ("cms_id", "traffic") else f"{c} bigint" for c in CLEAN_COLUMNS)
    old = spark.createDataFrame([("u1", "video", 1, 1, "ip", "c", "t", "20240301"),
                                 ("u2", "video", 2, 1, "ip", "c", "t", "20240302")], cols)
    new = spark.createDataFrame([("u3", "code", 3, 1, "ip", "c", "t", "20240302"),
                                 ("u3", "code", 3, 1, "ip", "c", "t", "20240302")], cols)
    out = fresh()
    files.write_parquet_by_day(old, out)
    files.write_parquet_by_day(new, out)
    after_first = rows(tables.scan_clean_parquet(spark, out))
    assert after_first == sorted([("u1", "video", 1, 1, "ip", "c", "t", "20240301"),
                                  ("u3", "code", 3, 1, "ip", "c", "t", "20240302"),
                                  ("u3", "code", 3, 1, "ip", "c", "t", "20240302")], key=repr)
    files.write_parquet_by_day(new, out)
    assert rows(tables.scan_clean_parquet(spark, out)) == after_first


def test_report_store_replaces_chosen_days_even_when_empty(spark):
    store = fresh() + "/store"
    stored = spark.createDataFrame([
        ("video_hits", "20240301", 1, None, None, 10, 1),
        ("video_hits", "20240301", 1, None, None, 10, 1),
        ("video_hits", "20240302", 2, None, None, 5, 1),
        ("ip_hits", "20240303", None, None, "1.1.1.1", 7, 1),
    ], REPORT_SCHEMA)
    stored.write.partitionBy("day").parquet(store)
    new = spark.createDataFrame([("code_hits", "20240302", 9, None, None, 3, 1)], REPORT_SCHEMA)
    report_store.replace_report_days(spark, store, new, ["20240302", "20240303"])
    expected = sorted([
        ("video_hits", "20240301", 1, None, None, 10, 1),
        ("video_hits", "20240301", 1, None, None, 10, 1),
        ("code_hits", "20240302", 9, None, None, 3, 1),
    ], key=repr)
    assert rows(report_store.read_report_store(spark, store)) == expected
    report_store.replace_report_days(spark, store, new, ["20240302", "20240303"])
    assert rows(report_store.read_report_store(spark, store)) == expected


def test_replace_report_day_job_is_idempotent(spark, sf001):
    store = fresh() + "/store"
    tables.read_table(spark, sf001, "report_archive").write.partitionBy("day").parquet(store)
    clean = tables.scan_clean_parquet(spark, tables.table_path(sf001, "access_clean"))
    first = rows(nightly.replace_report_day(spark, clean, store))
    second = rows(nightly.replace_report_day(spark, clean, store))
    assert first == second
    chosen = set(nightly.days_present(clean))
    archive = pandas_table(sf001, "report_archive")
    untouched = archive[~archive.day.isin(chosen)]
    assert len(first) == len(untouched) + nightly.batch_report_job(spark, clean, fresh() + "/s").count()


def test_report_tables_round_trip(spark, sf001):
    out = fresh()
    got = nightly.sink_reports_jdbc(spark, sf001, out_path=out)
    suite = columns.scan_clean_parquet(spark, sf001)
    from accesslens.operators.reports import daily_report_suite
    expected = daily_report_suite(suite).withColumn(
        "times_rank", F.when(F.col("report") == "city_video_hits", F.col("times_rank")))
    assert rows(got) == rows(expected.select(*got.columns))


def test_upsert_log_replaces_whole_groups(spark):
    log = UpsertLog(fresh() + "/log", ["g"])
    log.append(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "g string, v int"), 0)
    log.append(spark.createDataFrame([("a", 9)], "g string, v int"), 1)
    log.append(spark.createDataFrame([("a", 9)], "g string, v int"), 1)  # replayed batch
    assert rows(log.state(spark)) == [("a", 9), ("b", 3)]


def test_extracted_tsv_sink_replaces_folder(spark, sf001):
    out = fresh() + "/tsv"
    spark.createDataFrame([("stale line",)], "value string").write.text(out)
    got = nightly.sink_extracted_tsv(spark, sf001, out)
    exp = columns.extract_access_fields(spark, sf001).select(
        F.concat_ws("\t", "time", "url", "traffic", "ip").alias("value"))
    assert rows(got) == rows(exp)
