"""Shards by jump consistent hashing: a stable key alone decides the shard, and
appending a shard moves only the rows that the new shard takes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.shared import documents, numbered, settled

SHARDS = 16

# The multiplier of the 64-bit linear congruential generator that the published algorithm uses.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to shards - 1) of each 64-bit key.

    Every key draws increasing jumps; its shard is the last jump target below
    ``shards``, so a larger number of shards either keeps it or moves it to a new one.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = np.asarray(keys).astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * JUMP_MULTIPLIER + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(keys: list[str | Column], shards: int) -> Column:
    """The shard of a row by its key columns; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(key: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(key.to_numpy(), shards), dtype="int32")

    return jump(F.xxhash64(*keys))


def write_shards(rows: DataFrame, keys: list[str], shards: int, path: str) -> None:
    """Write rows as Parquet, one folder ``shard=N`` for each shard."""
    rows.withColumn("shard", shard_of(keys, shards)).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard if a 17th were added.

    The shard follows from doc_id alone. Slots count from 0 without gaps in each
    shard. A null text has size 1 (0 bytes plus 1); repeated doc_ids share a
    shard and get slots of their own; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(["doc_id"], SHARDS).alias("shard"),
        shard_of(["doc_id"], SHARDS + 1).alias("grown_shard"),
    )
    placed = numbered(settled(rows), ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
