"""Topic transports: Kafka when a broker is configured, files otherwise.

Both give the same columns (key, value, topic, partition, offset, timestamp,
timestampType), so every operator downstream is transport-agnostic. The Kafka
connector (spark-sql-kafka-0-10 matching the Spark version) must be on the
classpath for the Kafka paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.schemas import MESSAGE


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str | list[str],
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one or more topics. Defaults mirror a live deployment that
    starts from the newest offset and tolerates expired offsets."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def kafka_batch(spark: SparkSession, servers: str, topics: str | list[str]) -> DataFrame:
    """Replay topics from the earliest to the latest offset as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files in a folder, read as a stream in file order."""
    reader = spark.readStream.schema(MESSAGE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def encode_for_topic(df: DataFrame, key: str | None, value_columns: list[str]) -> DataFrame:
    """(key, value) strings: the key column (or null) and a compact JSON object of
    the value columns in order."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.to_json(F.struct(*value_columns)).alias("value"))


def write_kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, output_mode: str, trigger: str):
    """Publish (key, value) rows to a topic; at-least-once delivery."""
    return (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(processingTime=trigger)
        .start()
    )
