"""Places of rows in order, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.llm.shared import stored


def same(a: DataFrame, b: DataFrame, columns: list[str]) -> F.Column:
    """All the columns are equal, nulls included."""
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in columns))


def ranked(rows: DataFrame, group: list[str], order: list[str], rank: str, size: str) -> DataFrame:
    """Add ``rank``, each row's place from 0 by ascending ``order`` in its group, and ``size``, the number of rows there.

    Nulls come first. Rows are dealt into pieces of consecutive rows, which are
    stored; each piece is numbered by itself and starts where the ones before it
    end. So a group that holds most rows is spread over many tasks.
    """
    pieces = stored(rows.repartitionByRange(*group, *order).withColumn("_piece", F.spark_partition_id()), "pieces-in-order")
    held = pieces.groupBy(*group, "_piece").agg(F.count(F.lit(1)).alias("_held"))
    inside = Window.partitionBy(*group)
    before = F.sum("_held").over(inside.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    starts = held.select(*group, "_piece", F.coalesce(before, F.lit(0)).alias("_start"), F.sum("_held").over(inside).alias(size))
    own = F.row_number().over(Window.partitionBy(*group, "_piece").orderBy(*order)) - 1
    placed = pieces.withColumn("_own", own)
    found = placed.join(starts, same(placed, starts, [*group, "_piece"]))
    return found.select(*(placed[c] for c in rows.columns), (F.col("_start") + F.col("_own")).alias(rank), size)
