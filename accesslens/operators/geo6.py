"""Region lookup for IPv6 addresses, by their networks (the first 64 bits).

As for IPv4, ranges are listed under the blocks of numbers that they touch, so
the range join plans as a hash join. IPv6 ranges differ in width by many orders
of magnitude, so the width of a block follows from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.addresses import ipv6_network
from accesslens.operators import geo

#: Widths of a block, as powers of two, from which the narrowest that fits is taken.
BLOCK_WIDTHS = (8, 16, 24, 32, 40, 48, 56)
#: Rows that listing ranges under blocks may add to the table.
ADDED_ROWS = 65_536


def listed_ranges(regions6: DataFrame) -> tuple[DataFrame, int, int]:
    """Ranges listed under their blocks, the block width, and how many rows that are at most.

    A range ends before the next one starts, so an address never matches twice.
    The table of ranges is small reference data; one task puts it in order.
    """
    valid = regions6.where("net_start >= 0 and net_start <= net_end")
    spread = valid.select(F.count("*").alias("n"), *[
        F.coalesce(F.sum((F.shiftright("net_end", w) - F.shiftright("net_start", w) + 1).cast("double")), F.lit(0.0)).alias(f"w{w}")
        for w in BLOCK_WIDTHS]).first()
    width = next((w for w in BLOCK_WIDTHS if spread[f"w{w}"] <= spread["n"] + ADDED_ROWS), BLOCK_WIDTHS[-1])
    following = F.lead("net_start").over(Window.orderBy("net_start", "net_end"))
    apart = valid.withColumn("_end", F.least("net_end", F.coalesce(following - 1, F.col("net_end")))).where("net_start <= _end")
    blocks = F.sequence(F.shiftright("net_start", width), F.shiftright("_end", width))
    return apart.select(F.explode(blocks).alias("_rg_block"), F.col("net_start").alias("_rg_start"), F.col("_end").alias("_rg_end"),
                        *[F.col(p).alias(f"_rg_{p}") for p in geo.REGION_PARTS]), width, int(spread[f"w{width}"])


def with_any_region_label(df: DataFrame, regions: DataFrame, regions6: DataFrame, ip_col: str = "ip",
                          out_col: str = "city", unknown: str = config.UNKNOWN_REGION) -> DataFrame:
    """Add the region label of each row's IPv4 or IPv6 address as ``out_col``."""
    ranges, width, size = listed_ranges(regions6)
    labelled = geo.with_region_label(df, regions, ip_col, "_label4", unknown).withColumn("_rg_net", ipv6_network(F.col(ip_col)))
    cond = ((F.shiftright("_rg_net", width) == F.col("_rg_block")) & (F.col("_rg_net") >= F.col("_rg_start"))
            & (F.col("_rg_net") <= F.col("_rg_end")))
    joined = labelled.join(F.broadcast(ranges) if size <= geo.BROADCAST_MAX_ROWS else ranges, cond, "left")
    label = F.when(F.col("_rg_net").isNull(), F.col("_label4")).otherwise(geo.region_label_expr(unknown))
    return geo.drop_region_columns(joined.withColumn(out_col, label)).drop("_label4")
