"""Nightly runs on new lines must end where one run over all lines ends."""

from collections import Counter

from pyspark.sql import functions as F

from accesslens.operators import reports
from accesslens.plans import increment, nightly
from accesslens.session import scratch_dir
from accesslens.sinks.report_store import read_report_store
from accesslens.sources import tables


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_nights_add_up_to_one_full_run(spark, sf0001):
    root = scratch_dir(spark, "increment-test")
    published = increment.nightly_increment_job(spark, sf0001, root)
    found = published.collect()
    full = nightly.batch_raw_to_clean_job(spark, sf0001).drop("line_id")
    table = tables.scan_clean_parquet(spark, f"{root}/clean")
    all_rows, all_reports = rows(full), rows(reports.daily_report_suite(full))
    assert rows(table) == all_rows
    assert rows(read_report_store(spark, f"{root}/reports")) == all_reports
    rejected = spark.read.parquet(f"{root}/rejects").select("line_id", "reason")
    assert rows(rejected) == rows(nightly.split_rejects(spark, sf0001))

    # What each night gave: the reports of its days over all lines collected until then.
    lines = tables.read_table(spark, sf0001, "weblog_lines")
    day = increment.collection_day(F.col("collected_at"))
    nights = sorted({r.run_day for r in found})
    assert nights == sorted(r.d for r in lines.select(day.alias("d")).distinct().collect())
    second = max(nights, key=lambda night: len({r.day for r in found if r.run_day == night}))
    until = nightly.batch_raw_to_clean_job(spark, sf0001).join(lines.where(day <= second).select("line_id", day.alias("d")), "line_id")
    touched = [r.day for r in until.where(F.col("d") == second).select("day").distinct().collect()]
    assert len(touched) > 1  # late lines
    assert Counter(tuple(r)[1:] for r in found if r.run_day == second) == rows(reports.daily_report_suite(until, touched))

    # An early night once more, as after a failure: nothing changes.
    increment.add_collected_day(spark, sf0001, root, nights[0])
    assert rows(tables.scan_clean_parquet(spark, f"{root}/clean")) == all_rows
    assert rows(read_report_store(spark, f"{root}/reports")) == all_reports


def test_a_night_reads_only_its_own_lines(spark, sf0001):
    lines = spark.read.parquet(tables.table_path(sf0001, "weblog_lines"))
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = increment.collected_on(lines, "20240306")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(collected_at,2024-03-05 16:00:00.0)" in plan
    assert increment.nightly_increment_job(spark, sf0001, run_days=["19990101"]).count() == 0
