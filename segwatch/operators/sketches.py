"""Bounded-memory frequency sketch.

``frequent_items`` keeps at most ``k`` counters per task (Misra-Gries summary,
fed with the exact counts of each Arrow batch), then adds the task summaries
up by item. Every estimate is below the true count by at most N / (k + 1),
where N is the number of input rows, and never above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "item string, estimate long, rows long"


def _summarize(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = counts.add(pdf[column].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        items = pd.DataFrame({"item": counts.index.astype(object), "estimate": counts.values, "rows": 0})
        total = pd.DataFrame({"item": [None], "estimate": [0], "rows": [rows]})
        yield pd.concat([items, total], ignore_index=True).astype({"estimate": "int64", "rows": "int64"})

    return run


def frequent_item_summaries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-task summaries: (item, estimate, 0) rows plus one (null, 0, rows) row."""
    return df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull()).mapInPandas(
        _summarize(column, k), SUMMARY_SCHEMA
    )


def frequent_items(df: DataFrame, column: str, min_share: float, error_share: float) -> DataFrame:
    """Items whose estimated count exceeds ``min_share`` of all rows, with the
    estimate; estimates are at most ``error_share`` of all rows too low.

    Returns (item, estimate). Two small aggregations run over the summaries:
    the total row count (one number) and the per-item sums.
    """
    k = int(1.0 / error_share)
    summaries = frequent_item_summaries(df, column, k).cache()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    return (
        summaries.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("estimate").alias("estimate"))
        .where(F.col("estimate") > F.lit(min_share * total))
    )
