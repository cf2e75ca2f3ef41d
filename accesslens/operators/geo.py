"""Region lookup: an IPv4 range join as a bucketed equi-join.

A bare ``ip BETWEEN ip_start AND ip_end`` condition plans as a nested-loop
join.  Instead each range is listed under every /16 block it touches and the
events join on ``(ip >> 16) = block`` plus the range test, which Spark plans as
a hash join.  Ranges are made disjoint first (``lookup_ranges``), so every
event row appears exactly once even if the table overlaps, and the bucketed
table has at most ``ranges + 65536`` rows whatever the range widths.  Its
size is bounded on the small range table before it is broadcast; a larger
table falls back to a shuffled join on the block (AQE splits a hot block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.addresses import ipv4_to_long

MAX_IPV4 = 4294967295
BLOCK_BITS = 16

# Largest bucketed range table that is broadcast (rows); beyond it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000

REGION_PARTS = ("country", "area", "province", "city", "isp")
_PREFIX = "_rg_"


def valid_ranges(regions: DataFrame) -> DataFrame:
    """Ranges that can be used: ordered bounds inside the IPv4 space."""
    return regions.where(
        F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()
        & (F.col("ip_start") <= F.col("ip_end"))
        & (F.col("ip_start") >= 0) & (F.col("ip_end") <= MAX_IPV4))


def _sweep(ranges: DataFrame) -> DataFrame:
    """Add ``_prev`` (largest end before each range) and ``_next`` (next start) in start order.

    The sweep runs per /16 block of the start (a partitioned window), and the
    block boundaries are bridged with per-block summaries, of which there are
    at most 65,536, so no task ever holds the whole table.
    """
    # Ties are broken by every column, so the order is deterministic.
    ties = [c for c in ranges.columns if c not in ("ip_start", "ip_end")]
    ordered = ranges.withColumn("_blk", F.shiftright("ip_start", BLOCK_BITS))
    in_block = Window.partitionBy("_blk").orderBy("ip_start", "ip_end", *ties)
    local = (ordered
             .withColumn("_prev_max_end", F.max("ip_end").over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_next_start", F.lead("ip_start").over(in_block)))
    blocks = ordered.groupBy("_blk").agg(F.max("ip_end").alias("_blk_max_end"),
                                         F.min("ip_start").alias("_blk_min_start"))
    across = Window.orderBy("_blk")
    bridged = (blocks
               .withColumn("_before_max_end", F.max("_blk_max_end").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_after_min_start", F.lead("_blk_min_start").over(across))
               .select("_blk", "_before_max_end", "_after_min_start"))
    return (local.join(bridged, "_blk")
            .withColumn("_prev", F.greatest("_prev_max_end", "_before_max_end"))
            .withColumn("_next", F.coalesce("_next_start", "_after_min_start"))
            .drop("_blk", "_prev_max_end", "_next_start", "_before_max_end", "_after_min_start"))


def lookup_ranges(regions: DataFrame) -> DataFrame:
    """Valid ranges made disjoint: each ends at most just before the next range starts.

    An address then matches at most one range, the one with the greatest
    start at or below it, so a join never duplicates an event even if the
    table overlaps.  A table without overlaps is unchanged.
    """
    swept = _sweep(valid_ranges(regions))
    clipped = F.least(F.col("ip_end"), F.coalesce(F.col("_next") - 1, F.col("ip_end")))
    return (swept.withColumn("ip_end", clipped).where(F.col("ip_start") <= F.col("ip_end"))
            .drop("_prev", "_next"))


def bucketed_ranges(regions: DataFrame) -> DataFrame:
    """Each lookup range once per /16 block it covers, with prefixed region parts."""
    lo = F.shiftright(F.col("ip_start"), BLOCK_BITS)
    hi = F.shiftright(F.col("ip_end"), BLOCK_BITS)
    return (lookup_ranges(regions)
            .select(F.explode(F.sequence(lo, hi)).alias(_PREFIX + "block"),
                    F.col("ip_start").alias(_PREFIX + "start"),
                    F.col("ip_end").alias(_PREFIX + "end"),
                    *[F.col(p).alias(_PREFIX + p) for p in REGION_PARTS]))


def bucketed_size(regions: DataFrame) -> int:
    """An upper bound of the row count of ``bucketed_ranges`` (one aggregate on the range table).

    Clipping ranges to be disjoint only shrinks them, so the blocks spanned by
    the valid ranges bound the bucketed table; for a table without overlaps
    the bound is exact and at most ranges + 65,536.
    """
    size = (valid_ranges(regions)
            .select(F.sum(F.shiftright("ip_end", BLOCK_BITS) - F.shiftright("ip_start", BLOCK_BITS) + 1))
            .first()[0])
    return int(size or 0)


def prepare_lookup(regions: DataFrame) -> DataFrame:
    """The bucketed lookup table computed once and stored in the shared checkpoint folder.

    A stream-static join re-evaluates its static side every micro-batch;
    long-running streams pass this prepared table instead of the raw ranges.
    """
    from accesslens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(regions.sparkSession)
    return bucketed_ranges(regions).checkpoint(eager=True)


def _is_prepared(regions: DataFrame) -> bool:
    return (_PREFIX + "block") in regions.columns


def attach_region(df: DataFrame, ip_col: str, regions: DataFrame,
                  broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left-join the region record of ``ip_col``; adds ``_rg_*`` columns (null when none).

    ``regions`` is the range table or a ``prepare_lookup`` result.
    """
    if _is_prepared(regions):
        ranges, size = regions, regions.count()
    else:
        ranges, size = bucketed_ranges(regions), bucketed_size(regions)
    if size <= broadcast_max_rows:
        ranges = F.broadcast(ranges)
    ip_num = ipv4_to_long(F.col(ip_col))
    with_num = df.withColumn(_PREFIX + "num", ip_num)
    cond = ((F.shiftright(F.col(_PREFIX + "num"), BLOCK_BITS) == F.col(_PREFIX + "block"))
            & (F.col(_PREFIX + "num") >= F.col(_PREFIX + "start"))
            & (F.col(_PREFIX + "num") <= F.col(_PREFIX + "end")))
    return with_num.join(ranges, cond, "left")


def _usable(c: Column) -> Column:
    return c.isNotNull() & (c != "0") & (c != "")


def region_label_expr(unknown: str = config.UNKNOWN_REGION) -> Column:
    """Province, else city, else country, else the unknown label."""
    p, c, k = (F.col(_PREFIX + x) for x in ("province", "city", "country"))
    return (F.when(_usable(p), p).when(_usable(c), c).when(_usable(k), k)
            .otherwise(F.lit(unknown)))


def drop_region_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_PREFIX)])


def with_region_label(df: DataFrame, regions: DataFrame, ip_col: str = "ip",
                      out_col: str = "city", unknown: str = config.UNKNOWN_REGION) -> DataFrame:
    """Add the region label of each row's address as ``out_col``."""
    joined = attach_region(df, ip_col, regions)
    return drop_region_columns(joined.withColumn(out_col, region_label_expr(unknown)))


def with_full_region(df: DataFrame, regions: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add country, area, province, region_city, isp and their '|'-joined ``region``."""
    joined = attach_region(df, ip_col, regions)
    parts = [F.col(_PREFIX + p) for p in REGION_PARTS]
    matched = F.col(_PREFIX + "start").isNotNull()
    out = (joined
           .withColumn("country", parts[0]).withColumn("area", parts[1])
           .withColumn("province", parts[2]).withColumn("region_city", parts[3])
           .withColumn("isp", parts[4])
           .withColumn("region", F.when(matched, F.concat_ws("|", *parts)).otherwise(F.lit(""))))
    return drop_region_columns(out)


def validate_ranges(regions: DataFrame) -> DataFrame:
    """Problems of a range table: 'inverted', 'out_of_range' and 'overlap' rows.

    Overlaps come from the start-order sweep: a range shares an address with
    an earlier one exactly when its start is at or below the largest end seen
    before it, and with a later one exactly when the next start is at or below
    its own end.
    """
    r = regions.select("ip_start", "ip_end")
    inverted = r.where(F.col("ip_start") > F.col("ip_end")).withColumn("problem", F.lit("inverted"))
    out_of_range = (r.where((F.col("ip_start") < 0) | (F.col("ip_start") > MAX_IPV4)
                            | (F.col("ip_end") < 0) | (F.col("ip_end") > MAX_IPV4))
                    .withColumn("problem", F.lit("out_of_range")))

    swept = _sweep(r.where(F.col("ip_start") <= F.col("ip_end")))
    overlap = (swept
               .where((F.col("ip_start") <= F.col("_prev")) | (F.col("_next") <= F.col("ip_end")))
               .select("ip_start", "ip_end").withColumn("problem", F.lit("overlap")))
    return inverted.unionByName(out_of_range).unionByName(overlap).distinct()


def flatten_ranges(regions: DataFrame) -> DataFrame:
    """Nested and overlapping ranges as ranges that do not overlap.

    Every address goes to the smallest range that holds it, of equally large ones
    to that with the greater start; so a small range takes its addresses out of
    the large one around it, which keeps the rest. One row per longest run of
    consecutive addresses of the same range, with that range's region fields.
    Inverted ranges and those outside IPv4 are left out.

    Ranges are first cut at the edges of /16 blocks. In each block, every stretch
    between two bounds is given to its innermost range; stretches that meet at an
    edge or at a bound of no effect are then joined again.
    """
    size = 1 << BLOCK_BITS
    block_start = F.col("block") * size
    ranges = valid_ranges(regions).select(
        F.struct((F.col("ip_end") - F.col("ip_start")).alias("size"), (-F.col("ip_start")).alias("order"),
                 *REGION_PARTS).alias("range"), "ip_start", "ip_end")
    parts = (ranges.select("*", F.explode(F.sequence(F.shiftright("ip_start", BLOCK_BITS), F.shiftright("ip_end", BLOCK_BITS))).alias("block"))
             .select("block", "range", F.greatest("ip_start", block_start).alias("first"),
                     F.least("ip_end", block_start + (size - 1)).alias("last")))
    bounds = (parts.select("block", F.explode(F.array("first", F.col("last") + 1)).alias("start"))
              .where(F.col("start") < block_start + size).distinct())
    following = F.lead("start").over(Window.partitionBy("block").orderBy("start"))
    stretches = bounds.withColumn("end", F.coalesce(following, block_start + size) - 1).alias("s")
    inside = (F.col("s.block") == F.col("p.block")) & (F.col("first") <= F.col("start")) & (F.col("start") <= F.col("last"))
    owned = stretches.join(parts.alias("p"), inside).groupBy("start", "end").agg(F.min("range").alias("range"))
    own = Window.partitionBy("range").orderBy("start")
    begins = F.coalesce((F.lag("end").over(own) + 1 != F.col("start")).cast("int"), F.lit(1))
    runs = owned.withColumn("begins", begins).withColumn("run", F.sum("begins").over(own))
    return (runs.groupBy("range", "run").agg(F.min("start").alias("ip_start"), F.max("end").alias("ip_end"))
            .select("ip_start", "ip_end", *[F.col(f"range.{p}").alias(p) for p in REGION_PARTS]))
