"""Where live results go: a Kafka topic, or a folder that plays the topic's role.

A folder sink holds message rows (key, value) as Parquet. Append-mode folder
sinks are committed exactly once per micro-batch through the sink's own log;
per-batch writers overwrite one ``query=<id>/batch_id=<n>`` folder per batch, so a
replayed batch replaces its earlier attempt instead of adding to it. The id belongs to
the checkpoint: a query with a new one counts its batches anew and adds to what is there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
FILE_CHECKSUMS = "spark.sql.streaming.checkpoint.fileChecksum.enabled"
FILE_MANAGERS = "org.apache.spark.sql.execution.streaming.checkpointing"


@dataclass(frozen=True)
class TopicSink:
    """``servers`` set: publish to the Kafka topic ``topic``; otherwise write
    message files under ``folder``."""

    topic: str
    folder: str | None = None
    servers: str | None = None

    def writer(self, messages: DataFrame, checkpoint: str, output_mode: str = "append") -> DataStreamWriter:
        w = messages.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
        if self.servers:
            return w.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", self.topic)
        if not self.folder:
            raise ValueError("a folder or Kafka servers are required")
        return w.format("parquet").option("path", self.folder)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Write one micro-batch (for update-mode queries via foreachBatch)."""
        if self.servers:
            (
                messages.select("key", "value")
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.topic)
                .save()
            )
            return
        query = messages.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        messages.write.mode("overwrite").parquet(f"{self.folder}/query={query}/batch_id={batch_id}")


def read_folder_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Committed message rows of a folder sink (key, value, and batch_id for per-batch writers)."""
    return spark.read.parquet(folder)


def with_trigger(writer: DataStreamWriter, trigger: str | None, available_now: bool) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def started(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, clean_at_once: bool = True) -> StreamingQuery:
    """Start a query with settings of its own; those of the session stay as they are.

    On a plain file system, Spark's usual way to write checkpoint files runs a
    system command for each; with four state files per task and batch, these take
    most of the time of a small batch. Writing through the file system's own
    interface avoids that. Such a file system keeps a checksum of each file already;
    Spark's own would double the number of files. Without ``clean_at_once``, expired state goes with the next batch that
    has data, not in a batch of its own; for bounded runs of queries that report nothing when state expires.
    """
    settings = {} if clean_at_once else {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if path.getFileSystem(context._jsc.hadoopConfiguration()).getUri().getScheme() == "file":
        settings[FILE_MANAGER] = f"{FILE_MANAGERS}.FileSystemBasedCheckpointFileManager"
        settings[FILE_CHECKSUMS] = "false"
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
