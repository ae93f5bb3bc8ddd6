"""The window-count stream and the table its changelog is merged into.

Counts run in update mode: a window's cumulative count is re-emitted whenever
it changes, until the 1-minute watermark passes the window's end. Each
micro-batch of changes is published and upserted into ``WindowCountTable``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from segwatch.config import DEFAULT_SEGMENT, Segment, StreamSettings
from segwatch.functions.time import to_millis, utc_text
from segwatch.operators.decode import decode_detections
from segwatch.operators.windows import entry_detections
from segwatch.schemas import WINDOW_COUNT
from segwatch.sources.topics import encode_for_topic
from segwatch.streaming.sinks import TopicSink, started, with_trigger


def window_count_stream(
    messages: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    size: str = StreamSettings.window_size,
    lateness: str = StreamSettings.window_lateness,
) -> DataFrame:
    """(window_start, window_end, vehicles_at_a) per epoch-aligned window of entries."""
    entries = entry_detections(decode_detections(messages), segment).withWatermark("event_time", lateness)
    counts = entries.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("vehicles_at_a"))
    return counts.select(
        utc_text(to_millis("w.start")).alias("window_start"),
        utc_text(to_millis("w.end")).alias("window_end"),
        "vehicles_at_a",
    )


class WindowCountTable:
    """Final window counts, keyed by window_start, kept in a Parquet folder.

    ``upsert`` adds the batch's rows as a part of their own; ``read`` takes the
    largest count and the largest end of each window over all parts. Updates only
    raise counts, so batches may come in any order, again, or from a query with
    a new checkpoint. ``compact`` replaces the parts that this object wrote by a
    single one, so that reads stay proportional to the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.written: list[str] = []

    def _add(self, rows: DataFrame) -> str:
        part = f"{self.folder}/part={uuid.uuid4().hex}"
        largest_per_window(rows).write.parquet(part)
        return part

    def upsert(self, updates: DataFrame) -> None:
        self.written.append(self._add(updates.where(F.col("window_start").isNotNull())))

    def read(self) -> DataFrame:
        try:
            parts = self.spark.read.parquet(self.folder)
        except AnalysisException:
            return self.spark.createDataFrame([], WINDOW_COUNT)
        return largest_per_window(parts)

    def compact(self) -> None:
        """Merge this object's parts. The merged part is complete before the others
        go, so that a failure in between leaves rows twice, which changes nothing."""
        if len(self.written) < 2:
            return
        merged = self._add(self.spark.read.parquet(*self.written))
        context = self.spark.sparkContext
        for part in self.written:
            path = context._jvm.org.apache.hadoop.fs.Path(part)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self.written = [merged]


def largest_per_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(F.max("window_end").alias("window_end"), F.max("vehicles_at_a").alias("vehicles_at_a"))


class ChangelogWriter:
    """foreachBatch body: publish the batch's changed windows and upsert them,
    compacting the table every ``compact_every`` batches."""

    def __init__(self, sink: TopicSink, table: WindowCountTable | None, compact_every: int = 100):
        self.sink = sink
        self.table = table
        self.compact_every = compact_every

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            self.sink.write_batch(encode_for_topic(changed, None, [f.name for f in WINDOW_COUNT.fields]), batch_id)
            if self.table is not None:
                self.table.upsert(changed)
                if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
                    self.table.compact()
        finally:
            changed.unpersist()


def start_window_stream(
    messages: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    table: WindowCountTable | None = None,
    segment: Segment = DEFAULT_SEGMENT,
    settings: StreamSettings = StreamSettings(),
    available_now: bool = False,
) -> StreamingQuery:
    """Publish changed window counts to traffic_stats (update mode)."""
    counts = window_count_stream(messages, segment, settings.window_size, settings.window_lateness)
    name = f"{sink.topic}_stream"
    if sink.servers:
        out = encode_for_topic(counts, None, [f.name for f in WINDOW_COUNT.fields])
        writer = sink.writer(out, checkpoint, "update").queryName(name)
    else:
        writer = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(ChangelogWriter(sink, table))
            .queryName(name)
        )
    return started(messages.sparkSession, with_trigger(writer, settings.windows_trigger, available_now), checkpoint)


def read_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog rows written by a folder sink: batch_id, window_start, window_end, vehicles_at_a."""
    msgs = spark.read.parquet(folder)
    d = F.from_json("value", WINDOW_COUNT).alias("d")
    return msgs.select("batch_id", d).select("batch_id", "d.*")
