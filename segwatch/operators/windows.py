"""Traffic counts in epoch-aligned tumbling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.config import DEFAULT_SEGMENT, WINDOW_MS, Segment
from segwatch.functions.time import floor_to, utc_text


def entry_detections(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Detections of the entry sensor (exact id) with a usable event time, any plate."""
    return dets.where((F.col("radar_id") == F.lit(segment.entry_sensor)) & F.col("event_time").isNotNull())


def window_counts(dets: DataFrame, segment: Segment = DEFAULT_SEGMENT, window_ms: int = WINDOW_MS) -> DataFrame:
    """Entry messages (not distinct plates) per [start, start + window) window;
    empty windows give no row. Columns: window_start_ms, vehicles_at_a.

    The count is aggregated partially on each map task before the shuffle, so
    even one very busy window moves only one partial count per task.
    """
    return (
        entry_detections(dets, segment)
        .groupBy(floor_to("ts_ms", window_ms).alias("window_start_ms"))
        .agg(F.count(F.lit(1)).alias("vehicles_at_a"))
    )


def with_window_text(counts: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Render window bounds as UTC 'yyyy-MM-dd HH:mm:ss' text."""
    return counts.select(
        utc_text("window_start_ms").alias("window_start"),
        utc_text(F.col("window_start_ms") + window_ms).alias("window_end"),
        "vehicles_at_a",
        *[c for c in counts.columns if c not in ("window_start_ms", "vehicles_at_a")],
    )
