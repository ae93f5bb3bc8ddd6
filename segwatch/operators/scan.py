"""Ordered scans (running max, running sum and minimum, previous value) that stay parallel.

A window partitioned only by sensor or plate would put every row of that key
into one task. These scans split each group into chunks that follow the sort
order, scan inside each chunk with a window partitioned by (group, chunk),
and carry the result of all earlier chunks in from a per-chunk table.

``balanced_chunks`` makes the chunks: it counts rows per (group, coarse time
bucket) and cuts every busy bucket into sub-buckets of equal time width, each
expected to hold about ``max_rows`` rows. The cut depends only on the data,
not on row order or partitioning, so every use of a chunk id agrees, and a
burst of rows (a backlog flushed at once, a very frequent plate) is spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_running_max(
    df: DataFrame,
    group_cols: list[str],
    chunk: Column,
    order_cols: list,
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same group
    strictly earlier in ``order_cols`` (null for the first row). ``chunk`` must
    not decrease along ``order_cols``."""
    rows = df.withColumn("_chunk", chunk)
    before_in_chunk = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = rows.withColumn("_local_max", F.max(value_col).over(before_in_chunk))
    earlier_chunks = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy(*group_cols, "_chunk")
        .agg(F.max(value_col).alias("_chunk_max"))
        .select(*group_cols, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_carry_max"))
    )
    return (
        local.join(carry, [*group_cols, "_chunk"], "left")
        .withColumn(out_col, F.greatest("_local_max", "_carry_max"))
        .drop("_chunk", "_local_max", "_carry_max")
    )


def previous_value(
    df: DataFrame,
    group_cols: list[str],
    chunk: Column,
    order_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the previous ``order_col`` value of the same group in
    ascending order (null for the first). ``chunk`` must not decrease with
    ``order_col``."""
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*group_cols, "_chunk").orderBy(order_col)
    local = rows.withColumn("_local_prev", F.lag(order_col).over(in_chunk))
    by_chunk = Window.partitionBy(*group_cols).orderBy("_chunk")
    carry = (
        rows.groupBy(*group_cols, "_chunk")
        .agg(F.max(order_col).alias("_chunk_last"))
        .select(*group_cols, "_chunk", F.lag("_chunk_last").over(by_chunk).alias("_carry_prev"))
    )
    return (
        local.join(carry, [*group_cols, "_chunk"], "left")
        .withColumn(out_col, F.coalesce("_local_prev", "_carry_prev"))
        .drop("_chunk", "_local_prev", "_carry_prev")
    )


def balanced_chunks(
    df: DataFrame,
    group_cols: list[str],
    time_ms: Column,
    coarse_ms: int,
    max_rows: int = 1_000_000,
    out_col: str = "_chunk",
) -> DataFrame:
    """Add ``out_col``: the start (ms) of the row's chunk. Chunks never decrease
    with ``time_ms``; a coarse bucket holding n rows is cut into about
    n / max_rows sub-buckets of equal width (at least 1 ms)."""
    rows = df.withColumn("_t", time_ms).withColumn("_coarse", F.floor(F.col("_t") / coarse_ms))
    sizes = rows.groupBy(*group_cols, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    width = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(coarse_ms).cast("long") * F.lit(max_rows).cast("long") / F.col("_n")))
    sizes = sizes.select(*group_cols, "_coarse", width.cast("long").alias("_width"))
    offset = F.col("_t") - F.col("_coarse") * coarse_ms
    return (
        rows.join(sizes, [*group_cols, "_coarse"])
        .withColumn(out_col, (F.col("_coarse") * coarse_ms + F.floor(offset / F.col("_width")) * F.col("_width")).cast("long"))
        .drop("_t", "_coarse", "_width")
    )



def most_within(rows: DataFrame, time_ms: str, spans_ms: list[int], piece_ms: int = 600_000) -> DataFrame:
    """For each span: the largest number of rows whose times lie in one interval of
    that length (start included, end excluded), wherever it begins.

    Columns: span_ms, most. A fullest interval may begin at one of the times. Time
    is cut into pieces; the rows in whole pieces are counted from sums, and
    only those of the piece in which an interval ends are looked up one by one.
    """
    moments = rows.groupBy(F.col(time_ms).alias("t")).agg(F.count(F.lit(1)).alias("n")).withColumn("piece", F.floor(F.col("t") / piece_ms))
    sizes = moments.groupBy("piece").agg(F.sum("n").alias("held"))
    before = sizes.select("piece", (F.sum("held").over(Window.orderBy("piece")) - F.col("held")).alias("before"), "held")
    inside = Window.partitionBy("piece").orderBy("t")
    # Rows up to each moment, over all time, without the moment itself.
    earlier = moments.join(before, "piece").select("t", (F.col("before") + F.sum("n").over(inside) - F.col("n")).alias("earlier"))
    # After the last moment, an interval has seen all rows.
    last = sizes.agg(F.lit(1 << 62).alias("t"), F.sum("held").alias("earlier"))

    # An interval's end falls between two moments: it sees as many rows as the next moment does.
    ends = earlier.select(F.explode(F.array(*(F.lit(s).cast("long") for s in spans_ms))).alias("span_ms"), "t", "earlier")
    asks = ends.select("span_ms", (F.col("t") + F.col("span_ms")).alias("t"), F.col("earlier").alias("from"), F.lit(None).cast("long").alias("earlier"))
    known = earlier.unionByName(last).select(F.lit(None).cast("long").alias("span_ms"), "t", F.lit(None).cast("long").alias("from"), "earlier")
    line = asks.unionByName(known).withColumn("piece", F.floor(F.col("t") / piece_ms))
    following = Window.partitionBy("piece").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    next_here = F.min("earlier").over(following)
    firsts = line.groupBy("piece").agg(F.min("earlier").alias("_first"))
    later = firsts.select("piece", F.min("_first").over(Window.orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))
    seen = line.withColumn("_here", next_here).where("span_ms IS NOT NULL").join(later, "piece")
    return seen.groupBy("span_ms").agg(F.max(F.coalesce("_here", "_later") - F.col("from")).alias("most"))
