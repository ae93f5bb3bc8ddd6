"""The enforcement service: pair, violation and window-count streams together.

Each stream is its own query with its own checkpoint folder under one root,
so each resumes its offsets and state independently after a restart. The
service returns when any query stops (a failure or a bounded run ending).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segwatch.config import DEFAULT_SEGMENT, Segment, StreamSettings
from segwatch.streaming.pairs import start_vehicle_stream, start_violation_stream
from segwatch.streaming.sinks import TopicSink
from segwatch.streaming.windows import WindowCountTable, start_window_stream


@dataclass(frozen=True)
class ServiceLayout:
    """Checkpoint root and, without Kafka, the folders standing in for the topics."""

    checkpoint_root: str
    output_root: str | None = None
    servers: str | None = None

    def sink(self, topic: str) -> TopicSink:
        folder = f"{self.output_root.rstrip('/')}/{topic}" if self.output_root else None
        return TopicSink(topic=topic, folder=folder, servers=self.servers)

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"


def start_service(
    spark: SparkSession,
    source: Callable[[], DataFrame],
    layout: ServiceLayout,
    segment: Segment = DEFAULT_SEGMENT,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the three live queries, each on its own read of the detection topic."""
    topics = settings.topics
    table = None
    if layout.output_root:
        table = WindowCountTable(spark, f"{layout.output_root.rstrip('/')}/window_counts")
    return [
        start_vehicle_stream(
            source(), layout.sink(topics["pairs"]), layout.checkpoint(topics["pairs"]), segment, settings, available_now
        ),
        start_violation_stream(
            source(),
            layout.sink(topics["violations"]),
            layout.checkpoint(topics["violations"]),
            segment,
            settings,
            available_now,
        ),
        start_window_stream(
            source(),
            layout.sink(topics["windows"]),
            layout.checkpoint(topics["windows"]),
            table,
            segment,
            settings,
            available_now,
        ),
    ]


def wait_for_first(queries: list[StreamingQuery]) -> None:
    """Wait until one of the queries stops, whatever else runs or has ended in the session; then stop the others and raise its failure."""
    try:
        while all(q.isActive for q in queries):
            time.sleep(0.5)
    finally:
        stop_all(queries)


def stop_all(queries: list[StreamingQuery]) -> None:
    """Stop what still runs, and raise the failure of a query that had ended by itself."""
    failures = [q.exception() for q in queries if not q.isActive]
    for q in queries:
        if q.isActive:
            q.stop()
    for failure in failures:
        if failure is not None:
            raise failure


def run_service(
    spark: SparkSession,
    source: Callable[[], DataFrame],
    layout: ServiceLayout,
    segment: Segment = DEFAULT_SEGMENT,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Run until one query stops; then stop the others and re-raise a failure.
    With ``available_now`` every query drains what is available and the call
    returns once all have finished."""
    queries = start_service(spark, source, layout, segment, settings, available_now)
    if not available_now:
        wait_for_first(queries)
        return queries
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        stop_all(queries)
    return queries


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, summed over the
    progress reports Spark still holds for it (see ``late_pairs_backfill`` to
    recover the pairs those rows would have formed)."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            total += int(value or 0)
    return total
