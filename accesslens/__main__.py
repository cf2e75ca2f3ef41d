"""Command-line entry point for scheduled runs: ``python -m accesslens <job> [options]``.

Batch jobs read a warehouse folder of ``{table}.parquet`` datasets and write
below ``--out`` (or a fresh folder under ``spark.checkpoint.dir``).  Stream
jobs read Kafka (``--kafka-servers`` and ``--topic``) or a message folder
(``--source``) and run until stopped, or until the data present is consumed
with ``--available-now``.
"""

from __future__ import annotations

import argparse
import json

from accesslens import config

BATCH_JOBS = ("extract", "clean-extracted", "clean-raw", "reports", "end-to-end", "rejects")
STREAM_JOBS = ("stream-clean", "stream-pv-uv", "stream-hot", "stream-online")


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="accesslens", description="Access-log analytics jobs on Spark")
    p.add_argument("job", choices=BATCH_JOBS + STREAM_JOBS)
    p.add_argument("--base", help="warehouse folder holding {table}.parquet datasets")
    p.add_argument("--out", help="output folder (batch jobs) or job folder (stream metric jobs)")
    p.add_argument("--store", help="day-partitioned report store (reports, end-to-end)")
    p.add_argument("--clean", help="day-partitioned cleaned table to report on (reports)")
    p.add_argument("--days", nargs="*", help="day keys yyyyMMdd to (re)compute; default: all present")
    p.add_argument("--n", type=int, default=config.TOP_N, help="report cut")
    p.add_argument("--tz", default=config.LOCAL_TZ, help="zone of log times, day keys and labels")
    p.add_argument("--prefix", default=config.SITE_PREFIX, help="site URL prefix")
    p.add_argument("--source", help="message folder to read as a stream")
    p.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    p.add_argument("--topic", help="Kafka topic to read")
    p.add_argument("--sink", help="message folder to publish to (stream-clean)")
    p.add_argument("--sink-topic", help="Kafka topic to publish to (stream-clean)")
    p.add_argument("--checkpoint", help="stream checkpoint folder (stream-clean)")
    p.add_argument("--available-now", action="store_true", help="consume what is present, then stop")
    p.add_argument("--master", help="Spark master, for runs outside a cluster launcher")
    return p


def _kafka(args, topic_key: str = "subscribe", topic: str | None = None) -> dict | None:
    if not args.kafka_servers:
        return None
    return {"kafka.bootstrap.servers": args.kafka_servers, topic_key: topic or args.topic}


def run(args) -> dict:
    """Run one job; returns a small summary (row counts or the query id)."""
    from accesslens.plans import nightly
    from accesslens.session import build_session
    from accesslens.sources import tables, topics
    from accesslens.streaming import cleaner, metrics

    spark = build_session(args.master, app_name=f"accesslens-{args.job}")
    if args.job == "extract":
        return {"rows": nightly.batch_format_job(spark, args.base, args.out, args.tz).count()}
    if args.job == "clean-extracted":
        return {"rows": nightly.batch_clean_job(spark, args.base, args.out, args.prefix).count()}
    if args.job == "clean-raw":
        return {"rows": nightly.batch_raw_to_clean_job(spark, args.base, args.out, args.tz, args.prefix).count()}
    if args.job == "rejects":
        return {r["reason"]: r["lines"] for r in nightly.reject_counts(spark, args.base, args.tz, args.prefix)
                .groupBy("reason").sum("lines").withColumnRenamed("sum(lines)", "lines").collect()}
    if args.job == "reports":
        clean = tables.scan_clean_parquet(spark, args.clean)
        return {"rows": nightly.batch_report_job(spark, clean, args.store, args.days, args.n).count()}
    if args.job == "end-to-end":
        return {"rows": nightly.batch_daily_end_to_end(spark, args.base, args.store, args.out, args.tz,
                                                       args.prefix, args.days, args.n).count()}
    stream = topics.read_topic_stream(spark, path=args.source, kafka_options=_kafka(args))
    trigger = {"availableNow": True} if args.available_now else None
    if args.job == "stream-clean":
        regions = tables.read_table(spark, args.base, "ip_regions")
        sink_kafka = ({"kafka.bootstrap.servers": args.kafka_servers, "topic": args.sink_topic}
                      if args.sink_topic else None)
        query = cleaner.start_stream_clean_job(stream, regions, args.checkpoint, clean_topic_path=args.sink,
                                               kafka_options=sink_kafka, tz=args.tz, prefix=args.prefix,
                                               trigger=trigger)
    else:
        start = {"stream-pv-uv": metrics.start_pv_uv_job, "stream-hot": metrics.start_hot_content_job,
                 "stream-online": metrics.start_online_users_job}[args.job]
        query = start(stream, args.out, tz=args.tz, trigger=trigger)
    cleaner.run_to_end(query)
    return {"query": str(query.id)}


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    print(json.dumps(run(args)))


if __name__ == "__main__":
    main()
