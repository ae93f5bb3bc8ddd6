"""Continuous ingest: the detections table and the quarantine, appended from the live topic.

Each micro-batch is appended exactly once (the Parquet sink keeps its own
commit log next to the data, and the checkpoint remembers the source
offsets), so a restart neither loses nor repeats rows. Both tables are
partitioned by UTC day of the message's event time, so readers prune days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segwatch.config import DEFAULT_SEGMENT, Segment
from segwatch.functions.time import utc_day
from segwatch.operators.decode import decode_detections, rejection_reason
from segwatch.streaming.sinks import started, with_trigger

UNKNOWN_DAY = "unknown"


def _day_partition(ts_ms: F.Column) -> F.Column:
    return F.coalesce(utc_day(ts_ms).cast("string"), F.lit(UNKNOWN_DAY))


def start_detection_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str | None = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append decoded detections (partition, offset, timestamp, plate, radar_id,
    ts_ms, event_time) to the table at ``table``."""
    rows = decode_detections(messages).withColumn("day", _day_partition(F.col("ts_ms")))
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
        .queryName("detection_ingest")
    )
    return started(messages.sparkSession, with_trigger(writer, trigger, available_now), checkpoint)


def start_quarantine(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    segment: Segment = DEFAULT_SEGMENT,
    trigger: str | None = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append rejected messages (partition, offset, reason, value text) to the
    quarantine table, partitioned by reason."""
    rows = (
        rejection_reason(messages, (segment.entry_sensor, segment.exit_sensor))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "reason", F.col("value").cast("string").alias("value"))
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .partitionBy("reason")
        .outputMode("append")
        .queryName("quarantine")
    )
    return started(messages.sparkSession, with_trigger(writer, trigger, available_now), checkpoint)
