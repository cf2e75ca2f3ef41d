"""Entries over several lines, study time, the event archive and removed addresses."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.operators import events, reports
from accesslens.operators.entries import join_entries
from accesslens.plans import daily, ingest, purge
from accesslens.session import scratch_dir
from accesslens.sinks import files, report_store
from accesslens.sources import tables, topics
from accesslens.streaming import archive, cleaner
from rules import fmt_local, nginx_time
from table_rows import pandas_table


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_entries_join_across_slices(spark):
    """Made-up logs: one long trace, lines ahead of the first date, empty and null lines."""
    trace = ["2024-03-04 failed"] + [f"\tat frame {i}" for i in range(3000)]
    logs = {"a": ["", "left over", *trace, None, "2024-03-05 ok", "2024-03-05 ok"], "b": ["only a continuation"],
            "c": ["2024-3-5 no date", "2024-03-06"], None: ["2024-03-07 x", " y "]}
    lines = [(f, i, t) for f, log in logs.items() for i, t in enumerate(log)]
    table = spark.createDataFrame(lines[::-1], "file_name string, line_no long, value string").repartition(7)
    expected = []
    for f, log in logs.items():
        entries = []
        for t in log:
            if not entries or re.match(r"\d{4}-\d\d-\d\d", t or ""):
                entries.append([])
            entries[-1].append(t or "")
        expected += [(f, n, len(e), "\n".join(e)) for n, e in enumerate(entries, 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several slices
    try:
        assert rows(join_entries(table)) == Counter(expected)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    topic = scratch_dir(spark, "entries-test")
    ingest.multiline_log_ingest_job(table, ["line_no"], topic)
    assert rows(spark.read.parquet(topic).select("key", "entry_no", "line_count", "value")) == Counter(expected)
    assert join_entries(table.limit(0)).count() == 0


def study_times(values):
    """Reports, learners and seconds per (day, lesson)."""
    found = defaultdict(lambda: [0, set(), 0])
    for value in values:
        t = (value or "").split(" ")
        time = nginx_time(" ".join(t[3:5]))
        pairs = [p.partition("=") for p in t[12].split("&")] if len(t) > 12 else []
        mid, spent = ([v for k, eq, v in pairs if eq and k == name] for name in ("mid", "learn_time"))
        if time and len(mid) == len(spent) == 1 and re.fullmatch("[0-9]{1,18}", mid[0]) and re.fullmatch("[0-9]{1,9}", spent[0]):
            one = found[fmt_local(time)[:10].replace("-", ""), int(mid[0])]
            one[0] += 1
            one[1].add(t[0])
            one[2] += int(spent[0])
    return Counter((*key, n, len(who), seconds) for key, (n, who, seconds) in found.items())


def test_study_time(spark, warehouse):
    assert rows(daily.study_time_daily(spark, warehouse)) == study_times(pandas_table(warehouse, "weblog_lines").value)


def test_study_time_needs_one_lesson_and_one_duration(spark):
    bodies = ["mid=007&learn_time=5", "learn_time=0&x=&mid=7", "mid=7", "mid=7&mid=7&learn_time=1", "Mid=7&learn_time=1", "mid=&learn_time=1",
              "mid=7&learn_time=1234567890", "mid=7&learn_time=-1", "amid=7&learn_time=1", "mid=7&learn_time=1=2", "", "-"]
    lines = [f'9.9.9.{i % 2} - - [05/Mar/2024:00:10:00 +0800] "GET / HTTP/1.1" 200 1 "h" "r" {b} "agent"' for i, b in enumerate(bodies)]
    base = scratch_dir(spark, "study-test")
    spark.createDataFrame([(t,) for t in [*lines, lines[0], None]], "value string").write.parquet(f"{base}/weblog_lines.parquet")
    assert rows(daily.study_time_daily(spark, base)) == Counter([("20240305", 7, 3, 2, 10)])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_holds_every_event_once(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], name)
    clean = tables.read_table(spark, base, "clean_topic").withColumn("msg_key", F.lit(None).cast("string"))
    root = scratch_dir(spark, "archive-test")
    decoded = events.decode_clean_events(clean).select(*events.EVENT_FIELDS)
    expected = rows(decoded.distinct())

    def run(checkpoint):
        stream = topics.read_topic_stream(spark, path=f"{root}/topic", max_files_per_trigger=2)
        cleaner.run_to_end(archive.start_archive_job(stream, f"{root}/events", f"{root}/{checkpoint}", trigger={"availableNow": True}))
        return archive.read_archive(spark, f"{root}/events")

    message = ["kafka_offset", "kafka_partition", "kafka_ts", "msg_key", "value"]
    clean.select(message).repartition(4).write.parquet(f"{root}/topic")
    assert rows(run("first").drop("day")) == expected
    # Every message again at new offsets, then the whole topic from its start.
    clean.withColumn("kafka_offset", F.col("kafka_offset") + 10**9).select(message).coalesce(2).write.mode("append").parquet(f"{root}/topic")
    assert rows(run("first").drop("day")) == expected
    again = run("second")
    assert rows(again.drop("day")) == expected
    local = F.date_format(F.col("ts") + F.expr("INTERVAL 8 HOURS"), "yyyyMMdd")
    assert again.where(~F.col("day").eqNullSafe(local)).count() == 0


def test_purged_addresses_leave_table_and_reports(spark, odd):
    clean = tables.scan_clean_parquet(spark, tables.table_path(odd, "access_clean"))
    alone = clean.limit(1).withColumn("day", F.lit("20200101")).withColumn("ip", F.lit("9.9.9.9"))
    table, store = scratch_dir(spark, "purge-test"), scratch_dir(spark, "purge-test-reports")
    files.write_parquet_by_day(clean.unionByName(alone), table)
    before = tables.scan_clean_parquet(spark, table)
    reports.daily_report_suite(before).write.partitionBy("day").parquet(store)
    one = clean.groupBy("ip").agg(F.count_distinct("day").alias("days")).where("days = 1 and ip is not null").orderBy("ip").first().ip
    gone = [one, one, "9.9.9.9", "no such address"]
    stays = rows(before.where(~F.coalesce(F.col("ip").isin(gone), F.lit(False))))
    touched = sorted(r.day for r in before.where(F.col("ip").isin(gone)).select("day").distinct().collect())

    def stored_files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet")}

    old = stored_files()
    assert purge.address_purge_job(spark, table, store, gone) == touched and len(touched) == 2
    new = stored_files()
    assert {f for f in old if not any(f"day={d}" in f for d in touched)} == old & new
    left = tables.scan_clean_parquet(spark, table)
    assert rows(left) == stays
    assert rows(report_store.read_report_store(spark, store)) == rows(reports.daily_report_suite(left))
    assert purge.address_purge_job(spark, table, store, gone) == [] and stored_files() == new
    counts = Counter(r.ip for r in clean.where("ip is not null").select("ip").collect())
    assert purge.busiest_address(clean) == [min(counts, key=lambda a: (-counts[a], a))]
