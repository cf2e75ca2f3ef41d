"""accesslens: web access-log analytics on Spark.

One library of DataFrame transformations serves the nightly batch (raw Nginx
lines -> extracted log -> cleaned, day-partitioned table -> daily top-N
reports) and the real-time layer (topic messages -> cleaned events ->
event-time window metrics -> key-value serving records).

Layout:
    functions/  column expressions (tokenising, numbers, times, URLs, addresses)
    sources/    table, log-folder and topic readers
    operators/  DataFrame -> DataFrame transformations (parse, filter, enrich,
                rank, window, summarise)
    sinks/      file, report-store, topic and key-value writers
    plans/      whole jobs over a warehouse folder, one function per job
    streaming/  Structured Streaming jobs with checkpoints
"""

from accesslens import config

__all__ = ["config"]
