"""Archived tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RADAR_MESSAGES = "radar_messages"
RESULT_MESSAGES = "result_messages"
FINE_BANDS = "fine_bands"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one archived table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base_dir, name))


def radar_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detection topic as a reader received it (key, value, topic, partition, offset, timestamp, ...)."""
    return read_table(spark, base_dir, RADAR_MESSAGES)


def result_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three result topics as one subscribed reader received them."""
    return read_table(spark, base_dir, RESULT_MESSAGES)


def fine_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fine tariff (band, excess_above_kmh, fine_eur)."""
    return read_table(spark, base_dir, FINE_BANDS)


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """A detections table written by ``write_detections`` or the ingest stream
    (partitioned by day; filters on ``day`` prune folders)."""
    return spark.read.parquet(path)
