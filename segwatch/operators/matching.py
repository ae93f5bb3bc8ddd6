"""One-to-one matching of entries to exits per plate.

Exits are taken in ascending time; each takes the latest still-unmatched
entry of the same plate that lies within ``(ts_b - W, ts_b)``, which is then
used up. This is last-in-first-out matching, i.e. bracket matching with an
entry as an opening and an exit as a closing bracket, and it is computed here
with window functions instead of a sequential loop:

* Time is cut into chunks of ``W``. Inside a chunk every entry is within
  ``W`` of every later exit, so the chunk's own brackets match exactly as in
  bracket matching: the depth after each event is the running sum of +1/-1
  clamped at zero (running sum minus the running minimum), and an exit at
  pre-depth ``L > 0`` closes the most recent entry pushed to depth ``L``.
* An exit that finds its chunk's stack empty ("residual") reaches into the
  previous chunk, whose unmatched entries remain on the stack; older chunks
  are more than ``W`` away. The r-th residual exit takes the r-th unmatched
  entry from the top of the previous chunk's stack, when within ``W``.

Windows are partitioned by (plate, chunk) for the depth and by (plate,
chunk, depth level) for the pairing, so the work spreads over plates and
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.session import stored


def lifo_matches(entries: DataFrame, exits: DataFrame, max_transit_ms: int) -> DataFrame:
    """entries (plate, ts_ms_a) and exits (plate, ts_ms_b), each without
    repeated (plate, time) -> matched (plate, ts_ms_a, ts_ms_b)."""
    w = max_transit_ms
    events = entries.select("plate", F.col("ts_ms_a").alias("t"), F.lit(1).alias("step")).unionByName(
        exits.select("plate", F.col("ts_ms_b").alias("t"), F.lit(-1).alias("step"))
    )
    events = events.withColumn("chunk", F.floor(F.col("t") / w))
    # Exits sort before entries at the same time: an entry cannot serve an exit of the same millisecond.
    order = [F.col("t"), F.col("step")]
    in_chunk = Window.partitionBy("plate", "chunk").orderBy(*order)
    events = events.withColumn("s", F.sum("step").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    prev_min = F.least(
        F.lit(0), F.coalesce(F.min("s").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    run_min = F.least(F.lit(0), F.min("s").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    events = events.withColumn(
        "level",
        # entries: depth after the push; exits: depth before the pop (0 = stack empty).
        F.when(F.col("step") == 1, F.col("s") - run_min).otherwise(F.col("s") + 1 - prev_min),
    )

    by_level = Window.partitionBy("plate", "chunk", "level").orderBy(*order)
    leveled = events.withColumn("prev_t", F.lag("t").over(by_level)).withColumn(
        "next_step", F.lead("step").over(by_level)
    )
    leveled = stored(leveled.select("plate", "chunk", "t", "step", "level", "prev_t", "next_step"), "levels")

    local = leveled.where((F.col("step") == -1) & (F.col("level") > 0)).select(
        "plate", F.col("prev_t").alias("ts_ms_a"), F.col("t").alias("ts_ms_b")
    )

    # Entries still on the stack at the end of their chunk, numbered from the top.
    stack = leveled.where((F.col("step") == 1) & F.col("next_step").isNull())
    stack = stack.withColumn("depth", F.max("level").over(Window.partitionBy("plate", "chunk"))).select(
        "plate",
        (F.col("chunk") + 1).alias("chunk"),
        (F.col("depth") - F.col("level") + 1).alias("r"),
        F.col("t").alias("ts_ms_a"),
    )
    residual = (
        leveled.where((F.col("step") == -1) & (F.col("level") == 0))
        .withColumn("r", F.row_number().over(Window.partitionBy("plate", "chunk").orderBy("t")))
        .select("plate", "chunk", "r", F.col("t").alias("ts_ms_b"))
    )
    carried = residual.join(stack, ["plate", "chunk", "r"]).where(
        F.col("ts_ms_b") - F.col("ts_ms_a") <= w
    ).select("plate", "ts_ms_a", "ts_ms_b")
    return local.unionByName(carried)
